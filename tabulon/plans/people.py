"""Staff analytics: counts, department salaries, country means of means, top salaries and
same-country pair counts.

Orderings are total, so every limited result is fixed: strings in binary (code point) order,
NULL keys after all others, ties broken by the key or by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rounding import mean_rounded
from ..operators.grouping import cell_summary, mean_of_means, value_stats
from ..operators.pairs import pair_count, pair_count_by_join, pairs_per_key
from ..operators.topk import top_per_group, top_rows, top_rows_by_key
from ..sources.tables import people


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def people_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of staff rows, repeated persons and rows with NULLs included."""
    return count_rows(people(spark, root))


PEOPLE_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM people_big"


def people_preview(spark: SparkSession, root: str) -> DataFrame:
    """The ten staff rows with the smallest id, all columns."""
    return top_rows_by_key(people(spark, root), [F.col("id").asc()], 10, "id", ["id"])


PEOPLE_PREVIEW_SQL = "SELECT * FROM people_big ORDER BY id LIMIT 10"


def department_means(df: DataFrame) -> DataFrame:
    return df.groupBy("department").agg(F.avg("salary").alias("avg_salary"))


def dept_avg_salary(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded mean salary of the first ten departments in binary order, NULL last."""
    means = department_means(people(spark, root))
    return top_rows(means, [F.col("department").asc_nulls_last()], 10)


DEPT_AVG_SALARY_SQL = """
SELECT department, AVG(salary) AS avg_salary
FROM people_big GROUP BY department
ORDER BY department ASC NULLS LAST LIMIT 10
"""


def dept_avg_salary_desc(spark: SparkSession, root: str) -> DataFrame:
    """Mean salary rounded to two places, halves away from zero, of the last ten departments in
    binary order, taken in descending order; the NULL department sorts after all others."""
    sums = people(spark, root).groupBy("department").agg(
        F.sum("salary").alias("_s"), F.count("salary").alias("_c"))
    means = sums.select("department", mean_rounded(F.col("_s"), F.col("_c"), 2).alias("avg_salary"))
    return top_rows(means, [F.col("department").desc_nulls_last()], 10)


DEPT_AVG_SALARY_DESC_SQL = """
SELECT department,
       CASE WHEN c > 0 THEN
         CAST(CASE WHEN s >= 0 THEN (200 * s + c) // (2 * c)
                   ELSE -((200 * (-s) + c) // (2 * c)) END AS DOUBLE) / 100
       END AS avg_salary
FROM (SELECT department, CAST(SUM(salary) AS HUGEINT) AS s, COUNT(salary) AS c
      FROM people_big GROUP BY department) t
ORDER BY department DESC NULLS LAST LIMIT 10
"""


def dept_salary_sum(spark: SparkSession, root: str) -> DataFrame:
    """Total salary (64-bit) of the first ten departments in binary order, NULL last."""
    sums = people(spark, root).groupBy("department").agg(
        F.sum("salary").cast("bigint").alias("total_salary"))
    return top_rows(sums, [F.col("department").asc_nulls_last()], 10)


DEPT_SALARY_SUM_SQL = """
SELECT department, CAST(SUM(salary) AS BIGINT) AS total_salary
FROM people_big GROUP BY department
ORDER BY department ASC NULLS LAST LIMIT 10
"""


def dept_salary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per department: head count, salary count, min, max, mean and total salary."""
    return value_stats(people(spark, root), ["department"], "salary")


DEPT_SALARY_STATS_SQL = """
SELECT department, COUNT(*) AS row_count, COUNT(salary) AS salary_count,
       MIN(salary) AS min_salary, MAX(salary) AS max_salary, AVG(salary) AS avg_salary,
       CAST(SUM(salary) AS BIGINT) AS total_salary
FROM people_big GROUP BY department
"""


def country_means_of_means(df: DataFrame) -> DataFrame:
    return mean_of_means(df, "country", "department", "salary", "avg_salary")


def country_avg_of_avgs(spark: SparkSession, root: str) -> DataFrame:
    """For the first ten countries in binary order (NULL last), the unweighted mean of their
    department mean salaries."""
    means = country_means_of_means(people(spark, root))
    return top_rows(means, [F.col("country").asc_nulls_last()], 10)


COUNTRY_AVG_OF_AVGS_SQL = """
SELECT country, AVG(avg_salary) AS avg_salary
FROM (SELECT country, department, AVG(salary) AS avg_salary
      FROM people_big GROUP BY country, department) d
GROUP BY country
ORDER BY country ASC NULLS LAST LIMIT 10
"""


def top_countries_by_avg(spark: SparkSession, root: str) -> DataFrame:
    """The ten countries with the highest unweighted mean of department means."""
    means = country_means_of_means(people(spark, root))
    return top_rows(means, [F.col("avg_salary").desc_nulls_last(), F.col("country").asc_nulls_last()], 10)


TOP_COUNTRIES_BY_AVG_SQL = """
SELECT country, AVG(avg_salary) AS avg_salary
FROM (SELECT country, department, AVG(salary) AS avg_salary
      FROM people_big GROUP BY country, department) d
GROUP BY country
ORDER BY avg_salary DESC NULLS LAST, country ASC NULLS LAST LIMIT 10
"""


def top_salaries(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-paid staff rows; NULL salaries last, equal salaries by smaller id."""
    return top_rows_by_key(people(spark, root), [F.col("salary").desc_nulls_last(), F.col("id").asc()],
                           10, "id", ["salary"])


TOP_SALARIES_SQL = """
SELECT * FROM people_big ORDER BY salary DESC NULLS LAST, id ASC LIMIT 10
"""


def top_salaries_per_department(spark: SparkSession, root: str) -> DataFrame:
    """In each department (NULL one group), the three best-paid rows ranked 1 to 3."""
    ranked = top_per_group(people(spark, root), ["department"],
                           [F.col("salary").desc_nulls_last(), F.col("id").asc()], 3)
    return ranked.select("department", F.col("rank").cast("int"), "id", "salary")


TOP_SALARIES_PER_DEPARTMENT_SQL = """
SELECT department, CAST(rank AS INTEGER) AS rank, id, salary FROM (
  SELECT department, id, salary,
         ROW_NUMBER() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST, id) AS rank
  FROM people_big) r
WHERE rank <= 3
"""


def country_pairs_join(spark: SparkSession, root: str) -> DataFrame:
    """Ordered same-country pairs (a row with itself included), counted by a real self-join."""
    return pair_count_by_join(people(spark, root), "country", "id")


def country_pairs_fast(spark: SparkSession, root: str) -> DataFrame:
    """The same pair count from per-country row counts: the sum of their squares, no join."""
    return pair_count(people(spark, root), ["country"])


COUNTRY_PAIRS_SQL = """
SELECT CAST(COALESCE(SUM(n * n), 0) AS BIGINT) AS total_pairs
FROM (SELECT COUNT(*) AS n FROM people_big WHERE country IS NOT NULL GROUP BY country) c
"""


def pairs_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per non-NULL country: its row count and the pairs it adds to the self-join."""
    return pairs_per_key(people(spark, root), ["country"]).select("country", "row_count", "pairs")


PAIRS_BY_COUNTRY_SQL = """
SELECT country, COUNT(*) AS row_count, CAST(COUNT(*) * COUNT(*) AS BIGINT) AS pairs
FROM people_big WHERE country IS NOT NULL GROUP BY country
"""


def pairs_by_country_department(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs sharing both country and department, from per-cell counts, no join."""
    return pair_count(people(spark, root), ["country", "department"])


PAIRS_BY_COUNTRY_DEPARTMENT_SQL = """
SELECT CAST(COALESCE(SUM(n * n), 0) AS BIGINT) AS total_pairs
FROM (SELECT COUNT(*) AS n FROM people_big
      WHERE country IS NOT NULL AND department IS NOT NULL
      GROUP BY country, department) c
"""


def staff_summary(df: DataFrame) -> DataFrame:
    """Per (country, department): row_count, salary_count and salary_sum."""
    return cell_summary(df, ["country", "department"], "salary")


PRECOMPUTED_SUMMARY_SQL = """
SELECT country, department, COUNT(*) AS row_count, COUNT(salary) AS salary_count,
       CAST(SUM(salary) AS BIGINT) AS salary_sum
FROM people_big GROUP BY country, department
"""


def folded_gender(col: F.Column) -> F.Column:
    """'female' or 'male' for the usual spellings (any case, surrounding spaces, F/M), 'other'
    for any other text, NULL for NULL."""
    g = F.lower(F.trim(col))
    return (F.when(g.isin("female", "f"), F.lit("female"))
             .when(g.isin("male", "m"), F.lit("male"))
             .when(col.isNotNull(), F.lit("other")))


def salary_gap_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Per department and folded gender: head count, salary count and mean salary."""
    df = people(spark, root).withColumn("gender_key", folded_gender(F.col("gender")))
    return df.groupBy("department", "gender_key").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("salary").alias("salary_count"),
        F.avg("salary").alias("avg_salary"))


SALARY_GAP_BY_GENDER_SQL = """
SELECT department,
       CASE WHEN lower(trim(gender)) IN ('female', 'f') THEN 'female'
            WHEN lower(trim(gender)) IN ('male', 'm') THEN 'male'
            WHEN gender IS NOT NULL THEN 'other' END AS gender_key,
       COUNT(*) AS row_count, COUNT(salary) AS salary_count, AVG(salary) AS avg_salary
FROM people_big GROUP BY 1, 2
"""


# Jobs of this module that need only the folder of stored tables.
JOBS = [
    "people_count",
    "people_preview",
    "dept_avg_salary",
    "dept_avg_salary_desc",
    "dept_salary_sum",
    "dept_salary_stats",
    "country_avg_of_avgs",
    "top_countries_by_avg",
    "top_salaries",
    "top_salaries_per_department",
    "country_pairs_join",
    "country_pairs_fast",
    "pairs_by_country",
    "pairs_by_country_department",
    "salary_gap_by_gender",
]
