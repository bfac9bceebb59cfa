"""Order analytics: counts, the priciest items, units and exact revenue by category, customer,
country and month, and the top customers.

Revenue is price_per_unit times quantity as an exact decimal, counted where both are non-NULL.
Strings compare exactly (case and spaces count); NULL is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import REVENUE_TYPE, revenue_sum
from ..functions.text import fold_key, fold_name
from ..operators.topk import top_per_group, top_rows, top_rows_by_key
from ..sources.tables import orders
from .people import count_rows

_REVENUE_SQL = "CAST(SUM(price_per_unit * quantity) AS DECIMAL(31,2))"


def orders_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of order rows, repeated orders and rows with NULLs included."""
    return count_rows(orders(spark, root))


ORDERS_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM orders_big"


def orders_preview(spark: SparkSession, root: str) -> DataFrame:
    """The ten order rows with the smallest id, all columns."""
    return top_rows_by_key(orders(spark, root), [F.col("id").asc()], 10, "id", ["id"])


ORDERS_PREVIEW_SQL = "SELECT * FROM orders_big ORDER BY id LIMIT 10"


def priciest_item(spark: SparkSession, root: str) -> DataFrame:
    """The order row with the highest unit price; NULL prices lowest, ties to the smaller id."""
    return top_rows_by_key(orders(spark, root),
                           [F.col("price_per_unit").desc_nulls_last(), F.col("id").asc()], 1, "id",
                           ["price_per_unit"])


PRICIEST_ITEM_SQL = """
SELECT * FROM orders_big ORDER BY price_per_unit DESC NULLS LAST, id ASC LIMIT 1
"""


def priciest_item_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Per product category (NULL one group), its order row with the highest unit price.

    The winner is the max of (price, -id, name) per category: a decomposable aggregate, so
    each task sends one row per category and no sort is needed. A NULL price ranks lowest, as
    NULL fields order first in a struct; equal prices go to the smaller id.
    """
    best = orders(spark, root).groupBy("product_category").agg(F.max(F.struct(
        F.col("price_per_unit").alias("p"), (-F.col("id")).alias("neg_id"),
        F.col("customer_name").alias("name"))).alias("_best"))
    return best.select("product_category", (-F.col("_best.neg_id")).alias("id"),
                       F.col("_best.p").alias("price_per_unit"), F.col("_best.name").alias("customer_name"))


PRICIEST_ITEM_PER_CATEGORY_SQL = """
SELECT product_category, id, price_per_unit, customer_name FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_category
                               ORDER BY price_per_unit DESC NULLS LAST, id) AS rn
  FROM orders_big) r
WHERE rn = 1
"""


def top_categories_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    """The three categories with the most units sold (returns included)."""
    totals = orders(spark, root).groupBy("product_category").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"))
    return top_rows(totals, [F.col("total_quantity").desc_nulls_last(),
                             F.col("product_category").asc_nulls_last()], 3)


TOP_CATEGORIES_BY_QUANTITY_SQL = """
SELECT product_category, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM orders_big GROUP BY product_category
ORDER BY total_quantity DESC NULLS LAST, product_category ASC NULLS LAST LIMIT 3
"""


def category_revenue(df: DataFrame) -> DataFrame:
    return df.groupBy("product_category").agg(revenue_sum().alias("total_revenue"))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Exact revenue of every category, highest first, ties by category."""
    return category_revenue(orders(spark, root)).orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("product_category").asc_nulls_last())


REVENUE_BY_CATEGORY_SQL = f"""
SELECT product_category, {_REVENUE_SQL} AS total_revenue
FROM orders_big GROUP BY product_category
ORDER BY total_revenue DESC NULLS LAST, product_category ASC NULLS LAST
"""


def customer_revenue(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_name").agg(revenue_sum().alias("total_spending"))


def top_customers_by_spending(spark: SparkSession, root: str) -> DataFrame:
    """The ten customer names with the highest exact spending, ties by name."""
    return top_rows(customer_revenue(orders(spark, root)),
                    [F.col("total_spending").desc_nulls_last(), F.col("customer_name").asc_nulls_last()], 10)


TOP_CUSTOMERS_BY_SPENDING_SQL = f"""
SELECT customer_name, {_REVENUE_SQL} AS total_spending
FROM orders_big GROUP BY customer_name
ORDER BY total_spending DESC NULLS LAST, customer_name ASC NULLS LAST LIMIT 10
"""


def orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Four questions in one report: A the priciest item, B the categories with most units sold, C
    revenue by category and D the customers who spent most.

    Each row answers ``question``, ranked from 1; ``value`` is the unit price, the units, or the
    exact amount.
    """
    def answer(question: str, df: DataFrame, name: str, value: str, item: Column | None = None) -> DataFrame:
        return df.select(F.lit(question).alias("question"),
                         (F.lit(None) if item is None else item).cast("bigint").alias("item_id"),
                         F.col(name).alias("name"), F.col(value).cast(REVENUE_TYPE).alias("value"))

    rows = answer("A", priciest_item(spark, root), "product_category", "price_per_unit", F.col("id")) \
        .unionByName(answer("B", top_categories_by_quantity(spark, root), "product_category", "total_quantity")) \
        .unionByName(answer("C", category_revenue(orders(spark, root)), "product_category", "total_revenue")) \
        .unionByName(answer("D", top_customers_by_spending(spark, root), "customer_name", "total_spending"))
    # A question has as many rows as there are categories, or ten at most.
    order = Window.partitionBy("question").orderBy(F.col("value").desc_nulls_last(),
                                                   F.col("name").asc_nulls_last())
    return rows.select("question", F.row_number().over(order).alias("rank"), "item_id", "name", "value")


ORDERS_REPORT_SQL = f"""
WITH a AS ({PRICIEST_ITEM_SQL}), b AS ({TOP_CATEGORIES_BY_QUANTITY_SQL}), c AS ({REVENUE_BY_CATEGORY_SQL}),
     d AS ({TOP_CUSTOMERS_BY_SPENDING_SQL}),
     r AS (SELECT 'A' AS question, id AS item_id, product_category AS name,
                  CAST(price_per_unit AS DECIMAL(31,2)) AS value FROM a
           UNION ALL SELECT 'B', NULL, product_category, CAST(total_quantity AS DECIMAL(31,2)) FROM b
           UNION ALL SELECT 'C', NULL, product_category, total_revenue FROM c
           UNION ALL SELECT 'D', NULL, customer_name, total_spending FROM d)
SELECT question, CAST(ROW_NUMBER() OVER (PARTITION BY question ORDER BY value DESC NULLS LAST,
                                         name NULLS LAST) AS INT) AS rank, item_id, name, value
FROM r
"""


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per shipping country: order lines and exact revenue, highest revenue first."""
    g = orders(spark, root).groupBy("country").agg(
        F.count(F.lit(1)).alias("order_rows"), revenue_sum().alias("total_revenue"))
    return g.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("country").asc_nulls_last())


REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, COUNT(*) AS order_rows, {_REVENUE_SQL} AS total_revenue
FROM orders_big GROUP BY country
ORDER BY total_revenue DESC NULLS LAST, country ASC NULLS LAST
"""


def monthly_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month of order date and category: order lines and exact revenue."""
    df = orders(spark, root).withColumn("month", F.trunc("order_date", "month"))
    return df.groupBy("month", "product_category").agg(
        F.count(F.lit(1)).alias("order_rows"), revenue_sum().alias("total_revenue"))


MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_category,
       COUNT(*) AS order_rows, {_REVENUE_SQL} AS total_revenue
FROM orders_big GROUP BY 1, 2
"""


def customer_spending(spark: SparkSession, root: str) -> DataFrame:
    """Every customer name: order lines, units and exact spending."""
    return orders(spark, root).groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        revenue_sum().alias("total_spending"))


CUSTOMER_SPENDING_SQL = f"""
SELECT customer_name, COUNT(*) AS order_rows, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       {_REVENUE_SQL} AS total_spending
FROM orders_big GROUP BY customer_name
"""


def top_customers_per_country(spark: SparkSession, root: str) -> DataFrame:
    """In each country, the three names that spent most there, ranked 1 to 3."""
    spend = orders(spark, root).groupBy("country", "customer_name").agg(
        revenue_sum().alias("total_spending"))
    ranked = top_per_group(spend, ["country"], [F.col("total_spending").desc_nulls_last(),
                                                F.col("customer_name").asc_nulls_last()], 3)
    return ranked.select("country", F.col("rank").cast("int"), "customer_name", "total_spending")


TOP_CUSTOMERS_PER_COUNTRY_SQL = f"""
SELECT country, CAST(rank AS INTEGER) AS rank, customer_name, total_spending FROM (
  SELECT country, customer_name, total_spending,
         ROW_NUMBER() OVER (PARTITION BY country ORDER BY total_spending DESC NULLS LAST,
                            customer_name ASC NULLS LAST) AS rank
  FROM (SELECT country, customer_name, {_REVENUE_SQL} AS total_spending
        FROM orders_big GROUP BY country, customer_name) s) r
WHERE rank <= 3
"""


def customer_multi_country(spark: SparkSession, root: str) -> DataFrame:
    """Customer names that ordered into two or more distinct non-NULL countries."""
    g = orders(spark, root).where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        F.countDistinct("country").alias("countries"), F.count(F.lit(1)).alias("order_rows"))
    return g.where(F.col("countries") >= 2)


CUSTOMER_MULTI_COUNTRY_SQL = """
SELECT customer_name, COUNT(DISTINCT country) AS countries, COUNT(*) AS order_rows
FROM orders_big WHERE customer_name IS NOT NULL
GROUP BY customer_name HAVING COUNT(DISTINCT country) >= 2
"""


def revenue_by_category_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Exact revenue per category after trimming and lower-casing, with the raw spellings merged."""
    df = orders(spark, root).withColumn("category_key", fold_key(F.col("product_category")))
    return df.groupBy("category_key").agg(
        F.countDistinct("product_category").alias("spellings"), revenue_sum().alias("total_revenue"))


REVENUE_BY_CATEGORY_NORMALIZED_SQL = f"""
SELECT lower(regexp_replace(product_category, '^\\s+|\\s+$', '', 'g')) AS category_key,
       COUNT(DISTINCT product_category) AS spellings, {_REVENUE_SQL} AS total_revenue
FROM orders_big GROUP BY 1
"""


def customer_spending_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Exact spending per customer after folding case and white space in names."""
    df = orders(spark, root).withColumn("name_key", fold_name(F.col("customer_name")))
    return df.groupBy("name_key").agg(
        F.countDistinct("customer_name").alias("spellings"),
        F.count(F.lit(1)).alias("order_rows"), revenue_sum().alias("total_spending"))


CUSTOMER_SPENDING_NORMALIZED_SQL = f"""
SELECT lower(regexp_replace(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
         AS name_key,
       COUNT(DISTINCT customer_name) AS spellings, COUNT(*) AS order_rows,
       {_REVENUE_SQL} AS total_spending
FROM orders_big GROUP BY 1
"""


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Exact revenue summed by category, by customer, by country and over all rows, in one scan.

    One grouping-sets aggregate computes the four groupings together; the group totals are
    then added up per grouping. balanced is true when all four agree.
    """
    df = orders(spark, root).select("product_category", "customer_name", "country",
                                    "price_per_unit", "quantity")
    sets = df.groupingSets([["product_category"], ["customer_name"], ["country"], []],
                           "product_category", "customer_name", "country") \
             .agg(F.grouping_id().alias("_g"), revenue_sum().alias("_total"))
    # grouping_id bits are (product_category, customer_name, country); a set bit means rolled up.
    zero = F.lit(0).cast("decimal(38,2)")

    def total_for(gid: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("_g") == gid, F.col("_total"))), zero).cast("decimal(38,2)")

    totals = sets.agg(total_for(0b011).alias("by_category"), total_for(0b101).alias("by_customer"),
                      total_for(0b110).alias("by_country"), total_for(0b111).alias("overall"))
    return totals.withColumn("balanced", (F.col("by_category") == F.col("by_customer"))
                             & (F.col("by_customer") == F.col("by_country"))
                             & (F.col("by_country") == F.col("overall")))


REVENUE_RECONCILIATION_SQL = f"""
WITH c AS (SELECT {_REVENUE_SQL} AS t FROM orders_big GROUP BY product_category),
     u AS (SELECT {_REVENUE_SQL} AS t FROM orders_big GROUP BY customer_name),
     n AS (SELECT {_REVENUE_SQL} AS t FROM orders_big GROUP BY country),
     s AS (SELECT
       CAST(COALESCE((SELECT SUM(t) FROM c), 0) AS DECIMAL(38,2)) AS by_category,
       CAST(COALESCE((SELECT SUM(t) FROM u), 0) AS DECIMAL(38,2)) AS by_customer,
       CAST(COALESCE((SELECT SUM(t) FROM n), 0) AS DECIMAL(38,2)) AS by_country,
       CAST(COALESCE((SELECT SUM(price_per_unit * quantity) FROM orders_big), 0) AS DECIMAL(38,2))
         AS overall)
SELECT *, by_category = by_customer AND by_customer = by_country AND by_country = overall
          AS balanced
FROM s
"""


def customer_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Per customer name (NULL one group): order lines, first and last order date and the
    number of distinct order days; dates are taken as stored, NULL dates ignored."""
    return orders(spark, root).groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("order_rows"), F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"), F.countDistinct("order_date").alias("order_days"))


CUSTOMER_ACTIVITY_SPAN_SQL = """
SELECT customer_name, COUNT(*) AS order_rows, MIN(order_date) AS first_order,
       MAX(order_date) AS last_order, COUNT(DISTINCT order_date) AS order_days
FROM orders_big GROUP BY customer_name
"""



def category_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per product category as stored (NULL one group): order lines, lines with a price,
    lowest, highest and mean unit price, and units sold, to set each category's price spread
    beside its volume. The mean is the exact decimal sum divided by the count, as a double."""
    p = F.col("price_per_unit")
    return orders(spark, root).groupBy("product_category").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(p).alias("priced_lines"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        F.try_divide(F.sum(p).cast("double"), F.count(p)).alias("avg_price"),
        F.sum("quantity").cast("bigint").alias("total_units"))


CATEGORY_PRICE_STATS_SQL = """
SELECT product_category, COUNT(*) AS line_count, COUNT(price_per_unit) AS priced_lines,
       MIN(price_per_unit) AS min_price, MAX(price_per_unit) AS max_price,
       AVG(price_per_unit) AS avg_price, CAST(SUM(quantity) AS BIGINT) AS total_units
FROM orders_big GROUP BY product_category
"""

# Jobs of this module that need only the folder of stored tables.
JOBS = [
    "orders_report",
    "orders_count",
    "category_price_stats",
    "orders_preview",
    "priciest_item",
    "priciest_item_per_category",
    "top_categories_by_quantity",
    "revenue_by_category",
    "top_customers_by_spending",
    "revenue_by_country",
    "monthly_revenue_by_category",
    "customer_spending",
    "top_customers_per_country",
    "customer_multi_country",
    "revenue_by_category_normalized",
    "customer_spending_normalized",
    "revenue_reconciliation",
    "customer_activity_span",
]
