"""Forecast of order lines per product category, to plan stock and staff.

A category's lines per day are averaged over its history, each month weighing ``memory`` times as
much as the next one, and spread over the days of the months to come. A memory of 0 repeats the last
month and one of 1 takes the plain mean. Which memory to trust is found by a back-test: every month of
the history is taken as if it were the last one, the following months are forecast from it, and the
memory with the smallest total error wins.
"""

from __future__ import annotations

import calendar
import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import fold_key
from ..session import fresh_dir
from ..sources.tables import orders

FIRST_MONTH = datetime.date(2024, 1, 1)
MEMORIES = (0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0)


def months_from(first: datetime.date, count: int) -> list[datetime.date]:
    """The first days of ``count`` months, from the month of ``first`` on."""
    start = first.year * 12 + first.month - 1
    return [datetime.date(m // 12, m % 12 + 1, 1) for m in range(start, start + count)]


def monthly_lines(df: DataFrame, first: datetime.date, start: datetime.date, months: int) -> DataFrame:
    """(category_key, lines): per folded category, its order lines in each month from ``first`` to
    before ``start``, 0 where it has none."""
    counted = df.where(F.col("product_category").isNotNull() & (F.col("order_date") >= F.lit(first))
                       & (F.col("order_date") < F.lit(start))).groupBy(
        fold_key(F.col("product_category")).alias("category_key"),
        F.months_between(F.trunc("order_date", "month"), F.lit(first)).cast("int").alias("at")).count()
    # At most one entry per month of the history in a group.
    return counted.groupBy("category_key").agg(
        F.map_from_entries(F.collect_list(F.struct("at", "count"))).alias("by_month")).select(
        "category_key", F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.coalesce(
            F.try_element_at("by_month", i), F.lit(0))).alias("lines"))


def _faded(values: Column, seen: Column, memory: Column) -> Column:
    """Sum of the first ``seen`` values, each faded by the months between it and the last of them."""
    return F.aggregate(F.slice(values, F.lit(1), seen), F.lit(0.0), lambda acc, x: acc * memory + x)


def forecast_lines(df: DataFrame, start: datetime.date = datetime.date(2025, 10, 1), months: int = 3,
                   first: datetime.date = FIRST_MONTH) -> DataFrame:
    """(category_key, month, forecast_lines) for ``months`` months from ``start`` on.

    The history is the orders dated from ``first`` to before ``start``, both first days of a month;
    no other row matters. Categories compare trimmed and lower-cased, and those of the history each
    get a row per month. Orders without a category are left out. An empty history gives no rows.
    """
    past = (start.year - first.year) * 12 + start.month - first.month
    if past < 1 or (first.day, start.day) != (1, 1):
        raise ValueError("the history must cover whole months, at least one")
    spark = df.sparkSession
    folder = fresh_dir(spark, "monthly_lines")
    monthly_lines(df, first, start, past).write.parquet(folder)
    calendar_months = months_from(first, past + months)
    days = F.array(*[F.lit(calendar.monthrange(m.year, m.month)[1]) for m in calendar_months])

    tried = spark.read.parquet(folder).select(
        "category_key", "lines", F.explode(F.array(*[F.lit(m) for m in MEMORIES])).alias("memory"),
        F.explode(F.sequence(F.lit(1), F.lit(past))).alias("seen"))
    rates = tried.withColumn("per_day", _faded(F.col("lines"), F.col("seen"), F.col("memory"))
                             / _faded(days, F.col("seen"), F.col("memory")))
    errors = F.zip_with(F.slice("lines", F.col("seen") + 1, F.lit(months)),
                        F.slice(days, F.col("seen") + 1, F.least(F.lit(months), past - F.col("seen"))),
                        lambda lines, d: F.abs(F.col("per_day") * d - lines))
    error = F.round(F.sum(F.aggregate(errors, F.lit(0.0), lambda acc, e: acc + e)), 6)
    # With one month of history nothing can be tested, and all memories forecast the same.
    best = rates.where(F.col("seen") < past).groupBy("memory").agg(error.alias("error")).orderBy(
        "error", F.desc("memory")).first()
    ahead = F.array(*[F.struct(F.lit(m).alias("month"), F.element_at(days, past + i + 1).alias("days"))
                      for i, m in enumerate(calendar_months[past:])])
    return rates.where((F.col("seen") == past) & (F.col("memory") == (best["memory"] if best else 1.0))
                       ).select("category_key", "per_day", F.explode(ahead).alias("to")).select(
        "category_key", F.col("to.month").alias("month"),
        (F.col("per_day") * F.col("to.days")).alias("forecast_lines"))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected order lines of every product category in the last quarter of 2025."""
    return forecast_lines(orders(spark, root))


# Jobs of this module that need only the folder of stored tables.
JOBS = ["demand_forecast"]
