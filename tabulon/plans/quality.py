"""Data-quality reports: values outside their band or range, broken keys and repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import price_range, salary_band
from ..operators.duplicates import copy_groups, copy_members, key_violations, keep_first_copy
from ..schemas import ORDERS_VALUE_COLUMNS, PEOPLE_VALUE_COLUMNS
from ..sources.tables import orders, people, read_table


def salary_band_violations_of(df: DataFrame, bands=None, default=None) -> DataFrame:
    """Rows with a non-NULL salary outside the band their department's name implies."""
    low, high = salary_band(F.col("department"), bands, default)
    banded = df.select("id", "department", "salary", low.alias("band_low"), high.alias("band_high"))
    return banded.where(F.col("salary").isNotNull()
                        & ((F.col("salary") < F.col("band_low")) | (F.col("salary") > F.col("band_high"))))


def salary_band_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows paid outside the default band of their department."""
    return salary_band_violations_of(people(spark, root))


SALARY_BAND_VIOLATIONS_SQL = """
SELECT id, department, salary, band_low, band_high FROM (
  SELECT id, department, salary,
    CASE WHEN contains(department, 'Engineering') OR contains(department, 'Platform') THEN 80000
         WHEN contains(department, 'Data') OR contains(department, 'Analytics') THEN 85000
         WHEN contains(department, 'Support') OR contains(department, 'Customer') THEN 50000
         ELSE 60000 END AS band_low,
    CASE WHEN contains(department, 'Engineering') OR contains(department, 'Platform') THEN 150000
         WHEN contains(department, 'Data') OR contains(department, 'Analytics') THEN 160000
         WHEN contains(department, 'Support') OR contains(department, 'Customer') THEN 90000
         ELSE 110000 END AS band_high
  FROM people_big) b
WHERE salary IS NOT NULL AND (salary < band_low OR salary > band_high)
"""


def price_range_violations_of(df: DataFrame, ranges=None, default=None) -> DataFrame:
    """Rows with a non-NULL unit price outside the range of their exact category."""
    low, high = price_range(F.col("product_category"), ranges, default)
    ranged = df.select("id", "product_category", "price_per_unit",
                       low.alias("range_low"), high.alias("range_high"))
    p = F.col("price_per_unit")
    return ranged.where(p.isNotNull() & ((p < F.col("range_low")) | (p > F.col("range_high"))))


def price_range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Order rows priced outside the default range of their category."""
    return price_range_violations_of(orders(spark, root))


PRICE_RANGE_VIOLATIONS_SQL = """
WITH ranges(product_category, lo, hi) AS (VALUES
  ('Electronics', 100, 1500), ('Fashion', 10, 200), ('Home & Garden', 20, 500),
  ('Sports', 15, 400), ('Toys', 5, 150), ('Books', 5, 80), ('Health & Beauty', 10, 300),
  ('Automotive', 50, 2000), ('Grocery', 2, 100), ('Office Supplies', 5, 250))
SELECT o.id, o.product_category, o.price_per_unit,
       CAST(COALESCE(r.lo, 10) AS DECIMAL(10,2)) AS range_low,
       CAST(COALESCE(r.hi, 500) AS DECIMAL(10,2)) AS range_high
FROM orders_big o LEFT JOIN ranges r ON o.product_category = r.product_category
WHERE o.price_per_unit IS NOT NULL
  AND (o.price_per_unit < COALESCE(r.lo, 10) OR o.price_per_unit > COALESCE(r.hi, 500))
"""


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """change_id values of the order change feed on more than one row, and NULL if present."""
    return key_violations(read_table(spark, root, "orders_changes"), "change_id")


PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT change_id, COUNT(*) AS occurrences FROM orders_changes
GROUP BY change_id HAVING COUNT(*) > 1 OR change_id IS NULL
"""


def orders_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Order rows with later loaded copies removed: per group of copies, the smallest id."""
    return keep_first_copy(orders(spark, root), ORDERS_VALUE_COLUMNS)


ORDERS_DEDUPE_SQL = """
SELECT MIN(id) AS id, customer_name, product_category, quantity, price_per_unit, order_date, country
FROM orders_big
GROUP BY customer_name, product_category, quantity, price_per_unit, order_date, country
"""


def people_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Staff records loaded more than once: values, copies, first id and all ids."""
    return copy_groups(people(spark, root), PEOPLE_VALUE_COLUMNS)


PEOPLE_DUPLICATES_SQL = """
SELECT first_name, last_name, gender, department, salary, country,
       COUNT(*) AS copies, MIN(id) AS first_id, list_sort(list(id)) AS ids
FROM people_big
GROUP BY first_name, last_name, gender, department, salary, country
HAVING COUNT(*) >= 2
"""



def people_copy_members(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows loaded more than once, one row each: the group's first id, the row's id,
    its values and the number of copies in its group."""
    return copy_members(people(spark, root), PEOPLE_VALUE_COLUMNS)


PEOPLE_COPY_MEMBERS_SQL = """
WITH g AS (
  SELECT first_name, last_name, gender, department, salary, country,
         COUNT(*) AS copies, MIN(id) AS first_id
  FROM people_big
  GROUP BY first_name, last_name, gender, department, salary, country
  HAVING COUNT(*) >= 2)
SELECT g.first_id, p.id, p.first_name, p.last_name, p.gender, p.department, p.salary, p.country,
       g.copies
FROM people_big p JOIN g
  ON p.first_name IS NOT DISTINCT FROM g.first_name AND p.last_name IS NOT DISTINCT FROM g.last_name
 AND p.gender IS NOT DISTINCT FROM g.gender AND p.department IS NOT DISTINCT FROM g.department
 AND p.salary IS NOT DISTINCT FROM g.salary AND p.country IS NOT DISTINCT FROM g.country
"""

# Jobs of this module that need only the folder of stored tables.
JOBS = [
    "salary_band_violations",
    "price_range_violations",
    "primary_key_violations",
    "orders_dedupe",
    "people_duplicates",
    "people_copy_members",
]
