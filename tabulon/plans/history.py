"""The staff table through time, from its present rows and its change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import fold_key
from ..schemas import PEOPLE
from ..session import fresh_dir
from ..sources.tables import people, read_table
from ..sources.warehouse import replace_table
from .changes import table_name_for
from .feeds import utc_date

VALUES = [f.name for f in PEOPLE.fields if f.name != "id"]


def versions(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each row with the time it was valid: from ``valid_from``, to before
    ``valid_to``. NULL means an unknown start or no end.

    Of changes to one person at one moment the one with the largest number counts. The next change
    is looked up within a day, then among the person's days, so a person who changes very often is
    spread over many tasks.
    """
    events = changes.groupBy(F.col("person_id").alias("id"), F.col("changed_at").alias("valid_from")).agg(
        F.max(F.struct("change_id", "op", *VALUES)).alias("c")).withColumn(
        "_day", utc_date(F.col("valid_from")))
    days = events.groupBy("id", "_day").agg(F.min("valid_from").alias("_first"))
    days = days.withColumn("_next", F.lead("_first").over(Window.partitionBy("id").orderBy("_day")))
    later = F.lead("valid_from").over(Window.partitionBy("id", "_day").orderBy("valid_from"))
    changed = events.withColumn("_later", later).join(days, ["id", "_day"]).where("c.op != 'D'").select(
        "id", "valid_from", F.coalesce("_later", "_next").alias("valid_to"),
        *[F.col(f"c.{v}").alias(v) for v in VALUES])
    starts = days.groupBy("id").agg(F.min("_first").alias("valid_to"))
    first = table.join(starts, "id", "left").select(
        "id", F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", *VALUES)
    return first.unionByName(changed)


def people_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each staff record, stored as a warehouse table."""
    folder = fresh_dir(spark, "people_history")
    return replace_table(spark, versions(people(spark, root), read_table(spark, root, "people_changes")),
                         table_name_for("people_history", folder), folder)


_HISTORY_SQL = """
WITH c AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY person_id, changed_at
                                                       ORDER BY change_id DESC) AS rn
                          FROM people_changes) r WHERE rn = 1),
     n AS (SELECT *, LEAD(changed_at) OVER (PARTITION BY person_id ORDER BY changed_at) AS valid_to FROM c),
     v AS (SELECT id, CAST(NULL AS TIMESTAMPTZ) AS valid_from,
                  (SELECT MIN(changed_at) FROM c WHERE person_id = p.id) AS valid_to,
                  first_name, last_name, gender, department, salary, country FROM people_big p
           UNION ALL
           SELECT person_id, changed_at, valid_to, first_name, last_name, gender, department, salary,
                  country FROM n WHERE op <> 'D')
"""

PEOPLE_HISTORY_SQL = _HISTORY_SQL + "SELECT * FROM v"


def headcounts(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Persons and payroll per folded department at the end of every month that the changes span.

    A version adds its person in the month it starts and takes it off in the month it ends. So the
    history is summed once to a row per department and month, however many months there are.
    """
    month = F.trunc(utc_date(F.col("changed_at")), "month")
    first, last = (F.lit(day).cast("date") for day in changes.agg(F.min(month), F.max(month)).first())

    def moves(time: str, sign: int) -> DataFrame:
        return history.where(F.lit(sign > 0) | F.col("valid_to").isNotNull()).select(
            fold_key(F.col("department")).alias("department_key"),
            F.coalesce(F.trunc(utc_date(F.col(time)), "month"), first).alias("month"),
            F.lit(sign).alias("n"), (F.col("salary").isNotNull().cast("int") * sign).alias("paid"),
            (F.col("salary").cast("bigint") * sign).alias("pay"))

    net = moves("valid_from", 1).unionByName(moves("valid_to", -1)).groupBy(
        "department_key", "month").agg(*[F.sum(c).alias(c) for c in ("n", "paid", "pay")])
    by_month = Window.partitionBy("department_key").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last)
    held = net.select("department_key", "month", until.alias("until"),
                      *[F.sum(c).over(by_month).alias(c) for c in ("n", "paid", "pay")])
    return held.where("n > 0").select(
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "department_key", "n", "paid", "pay").select(
        F.last_day("month").alias("month_end"), "department_key", F.col("n").alias("headcount"),
        F.when(F.col("paid") > 0, F.col("pay")).alias("payroll"))


def monthly_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Head count and payroll per department at the end of each month of the staff change feed."""
    changes = read_table(spark, root, "people_changes")
    return headcounts(versions(people(spark, root), changes), changes)


MONTHLY_HEADCOUNT_SQL = _HISTORY_SQL + """,
     m AS (SELECT UNNEST(generate_series(date_trunc('month', MIN(changed_at)),
                         date_trunc('month', MAX(changed_at)), INTERVAL 1 MONTH)) AS month FROM c)
SELECT last_day(month) AS month_end,
       lower(regexp_replace(department, '^\\s+|\\s+$', '', 'g')) AS department_key,
       COUNT(*) AS headcount, CAST(SUM(salary) AS BIGINT) AS payroll
FROM m JOIN v ON (valid_from IS NULL OR valid_from < month + INTERVAL 1 MONTH)
             AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
GROUP BY 1, 2
"""

def turnover(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Who joined, left or changed the folded department in every month that the changes span.

    Only the states at a month's start and end count. A version that is valid at month ends is a stay of
    its person in a department. Where a stay begins as another ends, the person moved, or nothing happened
    if the department is the same. Persons are summed to a row per department and month before months without
    moves are filled in. Ids are unique in the staff table that the history starts with.
    """
    month = F.trunc(utc_date(F.col("changed_at")), "month")
    first, last = (F.lit(day).cast("date") for day in changes.agg(F.min(month), F.max(month)).first())
    # The staff before all changes counts as a month of its own.
    before = F.add_months(first, -1)
    stays = history.select(
        "id", F.struct(fold_key(F.col("department")).alias("key")).alias("at"),
        F.coalesce(F.trunc(utc_date(F.col("valid_from")), "month"), before).alias("since"),
        F.trunc(utc_date(F.col("valid_to")), "month").alias("until")).where("until IS NULL OR since < until")
    nowhere = F.lit(None).cast("struct<key:string>")
    borders = stays.select("id", F.inline(F.array_compact(F.array(
        F.struct(F.col("since").alias("month"), F.col("at").alias("to"), nowhere.alias("away")),
        F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("month"), nowhere.alias("to"),
                                                    F.col("at").alias("away"))))))).groupBy("id", "month").agg(
        F.max("to").alias("to"), F.max("away").alias("away"))

    flows = ["joiners", "leavers", "moved_in", "moved_out"]

    def move(side: str, other: str, alone: str, moved: str) -> Column:
        kind = F.when(F.col(other).isNull(), alone).otherwise(moved)
        return F.when(F.col(side).isNotNull(), F.struct(
            F.col(f"{side}.key").alias("department_key"), *[(kind == flow).cast("int").alias(flow) for flow in flows]))

    moves = borders.where(~F.col("to").eqNullSafe(F.col("away"))).select("month", F.inline(F.array_compact(F.array(
        move("to", "away", "joiners", "moved_in"), move("away", "to", "leavers", "moved_out")))))
    by_month = Window.partitionBy("department_key").orderBy("month")
    net = F.col("joiners") + F.col("moved_in") - F.col("leavers") - F.col("moved_out")
    held = moves.groupBy("department_key", "month").agg(
        *[F.sum(flow).alias(flow) for flow in flows]).select(
        "*", F.sum(net).over(by_month).alias("headcount_end"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last).alias("until"))
    now = F.col("at") == F.col("month")
    return held.select("*", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("at")).where(
        F.col("at") >= first).select(
        F.last_day("at").alias("month_end"), "department_key",
        (F.col("headcount_end") - F.when(now, net).otherwise(0)).alias("headcount_start"),
        *[F.when(now, F.col(flow)).otherwise(0).alias(flow) for flow in flows], "headcount_end").where(
        "headcount_start > 0 OR headcount_end > 0")


def staff_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Joiners, leavers and moves per department and month of the staff change feed."""
    changes = read_table(spark, root, "people_changes")
    return turnover(versions(people(spark, root), changes), changes)


_FOLDED_DEPARTMENT = "lower(regexp_replace(department, '^\\s+|\\s+$', '', 'g'))"

STAFF_TURNOVER_SQL = _HISTORY_SQL + f""",
     m AS (SELECT UNNEST(generate_series(date_trunc('month', MIN(changed_at)),
                         date_trunc('month', MAX(changed_at)), INTERVAL 1 MONTH)) AS month FROM c),
     e AS (SELECT month, id, {_FOLDED_DEPARTMENT} AS k
           FROM m JOIN v ON (valid_from IS NULL OR valid_from < month + INTERVAL 1 MONTH)
                        AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)),
     s AS (SELECT month + INTERVAL 1 MONTH AS month, id, k FROM e WHERE month < (SELECT MAX(month) FROM m)
           UNION ALL
           SELECT (SELECT MIN(month) FROM m), id, {_FOLDED_DEPARTMENT} FROM people_big),
     b AS (SELECT COALESCE(s.month, e.month) AS month, s.id IS NOT NULL AS was, e.id IS NOT NULL AS now,
                  s.k AS old, e.k AS new, s.k IS DISTINCT FROM e.k AS other
           FROM s FULL JOIN e ON s.month = e.month AND s.id = e.id),
     d AS (SELECT month, old AS k, 1 AS before, 0 AS came, NOT now AS gone, 0 AS moved_in,
                  now AND other AS moved_out, 0 AS after FROM b WHERE was
           UNION ALL
           SELECT month, new, 0, NOT was, 0, was AND other, 0, 1 FROM b WHERE now)
SELECT last_day(month) AS month_end, k AS department_key, CAST(SUM(before) AS BIGINT) AS headcount_start,
       CAST(SUM(came) AS BIGINT) AS joiners, CAST(SUM(gone) AS BIGINT) AS leavers,
       CAST(SUM(moved_in) AS BIGINT) AS moved_in, CAST(SUM(moved_out) AS BIGINT) AS moved_out,
       CAST(SUM(after) AS BIGINT) AS headcount_end
FROM d WHERE month IS NOT NULL GROUP BY 1, 2
"""

# Jobs of this module that need only the folder of stored tables.
JOBS = [
    "people_history",
    "monthly_headcount",
    "staff_turnover",
]
