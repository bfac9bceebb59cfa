"""Reports on the raw CSV feeds: redelivered files, arrival lag and dense line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import date_value
from ..operators.numbering import dense_number
from ..sources.tables import read_table


def redeliveries(feed: DataFrame) -> DataFrame:
    """Files in which some (file_name, line_no) occurs on more than one row."""
    per_line = feed.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("_n").cast("bigint").alias("total_rows"),
        F.max("_n").cast("bigint").alias("deliveries"))
    return per_file.where(F.col("deliveries") > 1)


def feed_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Source files of the order feed that arrived more than once."""
    return redeliveries(read_table(spark, root, "orders_feed"))


FEED_REDELIVERIES_SQL = """
SELECT file_name, COUNT(*) AS distinct_lines, CAST(SUM(n) AS BIGINT) AS total_rows,
       MAX(n) AS deliveries
FROM (SELECT file_name, line_no, COUNT(*) AS n FROM orders_feed GROUP BY file_name, line_no) l
GROUP BY file_name HAVING MAX(n) > 1
"""


def utc_date(ts: F.Column) -> F.Column:
    """Calendar date of a timestamp read as UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def arrival_lag(feed: DataFrame) -> DataFrame:
    """Per day of receipt: distinct lines, lines with a valid date, and the largest lag in days."""
    lines = feed.dropDuplicates(["file_name", "line_no"]).select(
        utc_date(F.col("received_at")).alias("received_day"),
        date_value(F.col("order_date")).alias("_d"))
    return lines.groupBy("received_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_d").alias("dated_lines"),
        F.max(F.datediff("received_day", "_d")).cast("int").alias("max_lag_days"))


def arrival_lag_by_day(spark: SparkSession, root: str) -> DataFrame:
    """How many order lines arrived each day and how far back the oldest-dated one was."""
    return arrival_lag(read_table(spark, root, "orders_feed"))


ARRIVAL_LAG_BY_DAY_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no)
         CAST(timezone('UTC', received_at) AS DATE) AS received_day,
         CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE) END AS d
  FROM orders_feed)
SELECT received_day, COUNT(*) AS lines, COUNT(d) AS dated_lines,
       CAST(MAX(received_day - d) AS INTEGER) AS max_lag_days
FROM lines GROUP BY received_day
"""


def serial_id(spark: SparkSession, root: str) -> DataFrame:
    """Every staff feed line numbered 1..N without gaps in (file_name, line_no) order."""
    feed = read_table(spark, root, "people_feed").select("file_name", "line_no")
    return dense_number(feed, ["file_name", "line_no"]).select("id", "file_name", "line_no")


SERIAL_ID_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY file_name, line_no) AS id, file_name, line_no
FROM people_feed
"""


def late_changes(changes: DataFrame, key: str, block: int = 1 << 20) -> DataFrame:
    """Per UTC day of change: distinct changes and those that arrived after a newer change to
    the same key (a smaller change number with a later change time).

    The newest earlier-arrived change time is a running max over each key's changes in arrival
    order. A key may hold a large share of all changes, so the running max is split in two:
    changes are cut into blocks of ``block`` consecutive change numbers, the max is run inside
    each (key, block), and the prefix max of earlier blocks comes from one row per
    (key, block). No task holds more than one block of one key's changes.
    """
    distinct = (changes.dropDuplicates(["change_id"])
                       .withColumn("_blk", F.floor(F.col("change_id") / F.lit(block))))
    in_block = Window.partitionBy(key, "_blk").orderBy("change_id").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy(key).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = (distinct.groupBy(key, "_blk").agg(F.max("changed_at").alias("_blk_max"))
                      .select(F.col(key).alias("_key"), F.col("_blk").alias("_kblk"),
                              F.max("_blk_max").over(earlier_blocks).alias("_before_blk")))
    flagged = (distinct.withColumn("_in_blk", F.max("changed_at").over(in_block))
                       .join(blocks, F.col(key).eqNullSafe(F.col("_key"))
                             & (F.col("_blk") == F.col("_kblk")), "left")
                       .withColumn("_newest_before", F.greatest("_in_blk", "_before_blk")))
    return flagged.groupBy(utc_date(F.col("changed_at")).alias("change_day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("changed_at") < F.col("_newest_before")).alias("late_changes"))


def orders_late_changes(spark: SparkSession, root: str) -> DataFrame:
    """How many order changes arrived late, per day they were made."""
    return late_changes(read_table(spark, root, "orders_changes"), "order_id")


def people_late_changes(spark: SparkSession, root: str) -> DataFrame:
    """How many staff changes arrived late, per day they were made."""
    return late_changes(read_table(spark, root, "people_changes"), "person_id")


_LATE_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM {changes}),
     f AS (SELECT *, MAX(changed_at) OVER (PARTITION BY {key} ORDER BY change_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     AS newest_before
           FROM c)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS change_day, COUNT(*) AS changes,
       COUNT(*) FILTER (WHERE changed_at < newest_before) AS late_changes
FROM f GROUP BY 1
"""
PEOPLE_LATE_CHANGES_SQL = _LATE_CHANGES_SQL.format(changes="people_changes", key="person_id")

ORDERS_LATE_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM orders_changes),
     f AS (SELECT *, MAX(changed_at) OVER (PARTITION BY order_id ORDER BY change_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     AS newest_before
           FROM c)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS change_day, COUNT(*) AS changes,
       COUNT(*) FILTER (WHERE changed_at < newest_before) AS late_changes
FROM f GROUP BY 1
"""

# Jobs of this module that need only the folder of stored tables.
JOBS = [
    "feed_redeliveries",
    "arrival_lag_by_day",
    "serial_id",
    "orders_late_changes",
    "people_late_changes",
]
