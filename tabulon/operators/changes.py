"""Applying a change feed (insert, update, delete) to a keyed table.

The winning change of a key is the one with the latest change time, ties to the larger change
number; arrival order does not matter. It is found with ``max`` over a struct that starts with
(change time, change number), a decomposable aggregate, so a key that changes very often costs
one partial row per task. Repeated deliveries of a change are identical and cannot change a max.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def winning_changes(changes: DataFrame, key: str, value_cols: Sequence[str],
                    time_col: str = "changed_at", seq_col: str = "change_id",
                    op_col: str = "op") -> DataFrame:
    """One row per changed key: the key, op, time, number and values of its winning change."""
    w = F.max(F.struct(F.col(time_col).alias("t"), F.col(seq_col).alias("s"),
                       F.col(op_col).alias("op"), *[F.col(c) for c in value_cols])).alias("_w")
    won = changes.groupBy(key).agg(w)
    return won.select(key, F.col("_w.op").alias(op_col), F.col("_w.t").alias(time_col),
                      F.col("_w.s").alias(seq_col), *[F.col(f"_w.{c}").alias(c) for c in value_cols])


def summary_moves(leaving: DataFrame, entering: DataFrame, cell_keys: Sequence[str],
                  value: str) -> DataFrame:
    """Change of a per-cell (row_count, salary_count, salary_sum) summary when the ``leaving``
    rows are removed from the table and the ``entering`` rows added."""
    moves = leaving.select(*cell_keys, value, F.lit(-1).alias("_sign")).unionByName(
        entering.select(*cell_keys, value, F.lit(1).alias("_sign")))
    v = F.col(value)
    return moves.groupBy(*cell_keys).agg(
        F.sum("_sign").cast("bigint").alias("row_count"),
        F.sum(F.when(v.isNotNull(), F.col("_sign")).otherwise(0)).cast("bigint").alias("salary_count"),
        F.sum(F.when(v.isNotNull(), F.col("_sign") * v.cast("bigint"))).cast("bigint").alias("salary_sum"),
    )


def add_summary_delta(summary: DataFrame, delta: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    """Summary plus delta per cell; cells left without rows disappear. NULL-safe on the keys."""
    both = summary.select(*cell_keys, "row_count", "salary_count", "salary_sum") \
        .unionByName(delta.select(*cell_keys, "row_count", "salary_count", "salary_sum"))
    merged = both.groupBy(*cell_keys).agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.sum("salary_count").cast("bigint").alias("salary_count"),
        F.sum(F.coalesce("salary_sum", F.lit(0))).cast("bigint").alias("_sum"),
    )
    return (merged.where(F.col("row_count") > 0)
                  .withColumn("salary_sum", F.when(F.col("salary_count") > 0, F.col("_sum")))
                  .drop("_sum"))
