"""Pay figures that are safe to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import fold_key
from ..schemas import PEOPLE_VALUE_COLUMNS
from ..sources.tables import people

#: Fewest persons that a published mean may cover.
LEAST_GROUP = 5


def pooled_means(staff: DataFrame, least: int = LEAST_GROUP) -> DataFrame:
    """Mean salary per folded department and country, where every row covers at least ``least`` persons.

    Rows that differ only in their id are one person. Rows without a department, country or salary are left
    out. Countries with too few persons form one pool per department, with a NULL country. If the pool is
    still too small, the department's smallest other country joins it, so the pool cannot be worked out as a
    difference. A pool that stays too small is left out.
    """
    persons = staff.where("department IS NOT NULL AND country IS NOT NULL AND salary IS NOT NULL").select(
        *PEOPLE_VALUE_COLUMNS).distinct()
    groups = persons.groupBy(fold_key(F.col("department")).alias("department_key"),
                             fold_key(F.col("country")).alias("country_key")).agg(
        F.count(F.lit(1)).alias("people"), F.sum("salary").alias("pay"))
    # One row per country here, so a department's rows are few however many persons it has.
    whole = Window.partitionBy("department_key")
    small = F.col("people") < least
    pool = F.sum(F.when(small, F.col("people"))).over(whole)
    next_one = F.min(F.when(~small, F.struct("people", "country_key"))).over(whole)
    joins = small | ((pool < least) & (F.col("country_key") == next_one["country_key"]))
    return groups.select("department_key", F.when(~F.coalesce(joins, F.lit(False)), F.col("country_key")).alias(
        "country_key"), "people", "pay").groupBy("department_key", "country_key").agg(
        F.sum("people").alias("people"), (F.sum("pay") / F.sum("people")).alias("avg_salary")).where(
        F.col("people") >= least)


def pay_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean pay per department and country for publication, small groups pooled."""
    return pooled_means(people(spark, root))


PAY_REPORT_SQL = f"""
WITH g AS (SELECT lower(regexp_replace(department, '^\\s+|\\s+$', '', 'g')) AS d,
                  lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS c, COUNT(*) AS n, SUM(salary) AS s
           FROM (SELECT DISTINCT {", ".join(PEOPLE_VALUE_COLUMNS)} FROM people_big
                 WHERE department IS NOT NULL AND country IS NOT NULL AND salary IS NOT NULL) p GROUP BY 1, 2),
     pool AS (SELECT d, SUM(n) AS n FROM g WHERE n < {LEAST_GROUP} GROUP BY d),
     helper AS (SELECT d, FIRST(c ORDER BY n, c) AS c FROM g WHERE n >= {LEAST_GROUP}
                AND d IN (SELECT d FROM pool WHERE n < {LEAST_GROUP}) GROUP BY d)
SELECT g.d AS department_key, CASE WHEN n >= {LEAST_GROUP} AND h.c IS NULL THEN g.c END AS country_key,
       CAST(SUM(n) AS BIGINT) AS people, SUM(s) / SUM(n) AS avg_salary
FROM g LEFT JOIN helper h ON g.d = h.d AND g.c = h.c
GROUP BY 1, 2 HAVING SUM(n) >= {LEAST_GROUP}
"""

# Jobs of this module that need only the folder of stored tables.
JOBS = ["pay_report"]
