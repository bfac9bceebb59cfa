"""Customer jobs over the order table: retention, scores and categories bought together.

All take a period of order dates, both ends included. A customer is a name without regard to case
and surrounding spaces. Rows are first summed per customer and day, so a name that many orders share
costs a few hundred rows after the first shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import REVENUE_TYPE, revenue_sum
from ..functions.text import fold_key, fold_name
from ..operators.numbering import dense_number
from ..session import fresh_dir
from ..sources.tables import orders

PERIOD = ("2024-01-01", "2025-12-31")


def in_period(df: DataFrame, period: tuple[str, str]) -> DataFrame:
    """Orders of the period with a customer, whose folded name is ``name_key``."""
    first, last = (F.lit(day).cast("date") for day in period)
    return df.where(F.col("customer_name").isNotNull() & F.col("order_date").between(first, last)) \
        .withColumn("name_key", fold_name(F.col("customer_name")))


def retention(df: DataFrame, period: tuple[str, str] = PERIOD) -> DataFrame:
    """Per month of first purchase and months since: customers who bought, and their revenue."""
    months = in_period(df, period).groupBy(
        "name_key", F.trunc("order_date", "month").alias("month")).agg(revenue_sum().alias("revenue"))
    # At most one row per customer and month of the period in a window group.
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("name_key")))
    number = F.months_between("month", "cohort_month").cast("int")
    cells = months.groupBy("cohort_month", number.alias("month_number")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue"))
    # Every customer of a cohort is active in its month 0.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "month_number", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "total_revenue")


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first month buy again in later months, and for how much."""
    return retention(orders(spark, root))


_KEYS_SQL = """
k AS (SELECT *, lower(regexp_replace(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g'),
                                     '\\s+', ' ', 'g')) AS name_key
      FROM orders_big WHERE customer_name IS NOT NULL
                        AND order_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31')
"""

CUSTOMER_RETENTION_SQL = f"""
WITH {_KEYS_SQL},
     f AS (SELECT name_key, date_trunc('month', MIN(order_date)) AS c FROM k GROUP BY 1),
     s AS (SELECT c, COUNT(*) AS n FROM f GROUP BY 1)
SELECT CAST(c AS DATE) AS cohort_month,
       CAST(date_diff('month', c, date_trunc('month', order_date)) AS INT) AS month_number,
       n AS cohort_size, COUNT(DISTINCT name_key) AS active_customers,
       COUNT(DISTINCT name_key) / n AS retention,
       CAST(SUM(price_per_unit * quantity) AS DECIMAL(31,2)) AS total_revenue
FROM k JOIN f USING (name_key) JOIN s USING (c) GROUP BY c, 2, n
"""


def fifth(customers: DataFrame, measure: str, count: int) -> Column:
    """Score 1 to 5 of a measure: one more than the fifths of all customers that are strictly lower.

    A customer has at least k fifths below when its value exceeds the value at that rank. The four
    values come from a distributed numbering, never from a sort in one task.
    """
    ranks = [math.ceil(k * count / 5) for k in range(1, 5)]
    cuts = {r["_n"]: r[measure] for r in dense_number(customers.select(measure), [measure], "_n")
            .where(F.col("_n").isin(ranks)).collect()}
    score = F.lit(1)
    for rank in ranks:
        if rank in cuts:
            score = score + (F.col(measure) > F.lit(cuts[rank])).cast("int")
    return score


def rfm_scores(df: DataFrame, period: tuple[str, str] = PERIOD) -> DataFrame:
    """Per customer: days since the last order, order days, spending, and a score of each."""
    spark = df.sparkSession
    days = in_period(df, period).groupBy("name_key", "order_date").agg(revenue_sum().alias("spent"))
    folder = fresh_dir(spark, "customer_measures")
    days.groupBy("name_key").agg(
        F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("order_days"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast(REVENUE_TYPE).alias("total_spending")
    ).write.parquet(folder)
    customers = spark.read.parquet(folder)
    count = customers.count()
    return customers.select(
        "name_key", F.datediff(F.lit(period[1]).cast("date"), "last_order").alias("recency_days"),
        "order_days", "total_spending",
        fifth(customers, "last_order", count).alias("recency_score"),
        fifth(customers, "order_days", count).alias("frequency_score"),
        fifth(customers, "total_spending", count).alias("spending_score"))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every customer scored on how recently, how often and for how much they bought."""
    return rfm_scores(orders(spark, root))


CUSTOMER_RFM_SCORES_SQL = f"""
WITH {_KEYS_SQL},
     c AS (SELECT name_key, CAST(DATE '2025-12-31' - MAX(order_date) AS INT) AS recency_days,
                  COUNT(DISTINCT order_date) AS order_days,
                  CAST(COALESCE(SUM(price_per_unit * quantity), 0) AS DECIMAL(31,2)) AS total_spending
           FROM k GROUP BY 1)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY order_days) - 1) // COUNT(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY total_spending) - 1) // COUNT(*) OVER () AS INT) AS spending_score
FROM c
"""


def bought_together(df: DataFrame, period: tuple[str, str] = PERIOD,
                    shared_names: tuple[str, ...] = ("guest checkout",)) -> DataFrame:
    """Pairs of categories in one basket, a customer's orders of one day, with their lift.

    ``shared_names`` are names that many people order under; their orders form no baskets.
    """
    rows = in_period(df, period).withColumn("category", fold_key(F.col("product_category"))).where(
        ~F.col("name_key").isin(*shared_names) & (F.col("category") != ""))
    baskets = rows.groupBy("name_key", "order_date").agg(
        F.array_sort(F.collect_set("category")).alias("held"))
    pairs = F.flatten(F.transform("held", lambda a: F.transform(
        F.filter("held", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    both = baskets.select(F.explode(pairs).alias("p")).groupBy(
        F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.count(F.lit(1)).alias("baskets_both"))
    each = baskets.select(F.explode("held").alias("category")).groupBy("category").agg(
        F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count(F.lit(1))).scalar()
    return (both.join(each.select(F.col("category").alias("category_a"), F.col("n").alias("baskets_a")),
                      "category_a")
            .join(each.select(F.col("category").alias("category_b"), F.col("n").alias("baskets_b")),
                  "category_b")
            .select("category_a", "category_b", "baskets_both", "baskets_a", "baskets_b",
                    (F.col("baskets_both").cast("double") * total
                     / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))


def categories_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which product categories customers buy on the same day, and how strongly they go together."""
    return bought_together(orders(spark, root))


CATEGORIES_BOUGHT_TOGETHER_SQL = f"""
WITH {_KEYS_SQL},
     b AS (SELECT DISTINCT name_key, order_date,
                  lower(regexp_replace(product_category, '^\\s+|\\s+$', '', 'g')) AS c
           FROM k WHERE name_key <> 'guest checkout'),
     h AS (SELECT * FROM b WHERE c <> ''),
     n AS (SELECT c, COUNT(*) AS n FROM h GROUP BY 1),
     t AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT name_key, order_date FROM h) d)
SELECT x.c AS category_a, y.c AS category_b, COUNT(*) AS baskets_both, ANY_VALUE(p.n) AS baskets_a,
       ANY_VALUE(q.n) AS baskets_b,
       CAST(COUNT(*) AS DOUBLE) * ANY_VALUE(t.n) / ANY_VALUE(p.n) / ANY_VALUE(q.n) AS lift
FROM h x JOIN h y ON x.name_key = y.name_key AND x.order_date = y.order_date AND x.c < y.c
     JOIN n p ON p.c = x.c JOIN n q ON q.c = y.c, t
GROUP BY 1, 2
"""

# Jobs of this module that need only the folder of stored tables.
JOBS = [
    "customer_retention",
    "customer_rfm_scores",
    "categories_bought_together",
]
