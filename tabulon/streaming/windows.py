"""Daily revenue from the live order feed, each day closed once its lines stop arriving.

The event time of a line is midnight UTC of its order date, and days are UTC days whatever
the session time zone. A line dated after the day it was received cannot
belong to a real order day (placeholder dates) and is left out. With a watermark of the allowed
lateness, a day is emitted once, final, when no line dated that day can still be accepted; a
line arriving after its day closed is dropped as late. Repeated deliveries are removed with
state that expires with the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import revenue_sum
from ..plans.feeds import utc_date
from ..schemas import ORDERS_FEED_CSV
from .files import csv_stream, finish, trigger_kwargs
from .ingest import good_lines
from ..plans.ingest import ORDERS_FIELDS, ORDERS_GOOD_COLUMNS

SHUFFLE = "spark.sql.shuffle.partitions"


def daily_revenue(lines: DataFrame, lateness: str) -> DataFrame:
    good = good_lines(lines, ORDERS_FIELDS, ORDERS_GOOD_COLUMNS)
    dated = good.where(F.col("order_date").isNotNull()
                       & (F.col("order_date") <= utc_date(F.col("received_at")))) \
        .withColumn("event_time", F.timestamp_seconds(F.unix_date(F.col("order_date")).cast("bigint") * 86400))
    once = dated.withWatermark("event_time", lateness) \
        .dropDuplicates(["file_name", "line_no", "event_time"])
    days = once.groupBy(F.window("event_time", "1 day")).agg(
        F.count(F.lit(1)).alias("order_rows"), revenue_sum().alias("total_revenue"))
    return days.select(utc_date(F.col("window.start")).alias("order_day"), "order_rows",
                       "total_revenue")


def state_partitions(spark: SparkSession) -> int:
    """How many state stores the stream keeps: one per core, or fewer if the session shuffles into fewer.

    Every micro-batch opens and saves every store, with rows or without, so hundreds of them cost far
    more than the few days of lines that they hold. A stream that goes on keeps its first number.
    """
    return min(int(spark.conf.get(SHUFFLE)), max(1, spark.sparkContext.defaultParallelism))


def stream_daily_revenue(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                         lateness: str = "3 days", files_per_batch: int | None = None,
                         processing_time: str | None = None, wait: bool = True) -> DataFrame:
    """Closed order days with their line count and exact revenue, appended to ``out_dir``."""
    lines = csv_stream(spark, landing, ORDERS_FEED_CSV, files_per_batch)
    days = daily_revenue(lines, lateness).writeStream.outputMode("append").format("parquet").option(
        "path", out_dir).option("checkpointLocation", checkpoint).trigger(**trigger_kwargs(processing_time))
    before = spark.conf.get(SHUFFLE)
    # A stream takes a copy of the session's settings when it starts.
    spark.conf.set(SHUFFLE, str(state_partitions(spark)))
    try:
        q = days.start()
    finally:
        spark.conf.set(SHUFFLE, before)
    finish([q], wait)
    return spark.read.parquet(out_dir)
