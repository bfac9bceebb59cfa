"""Approximate answers that read each row once with bounded memory per task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import uniform01
from ..functions.shipping import ship_by_value


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, out: str,
                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``value`` per group (relative sd ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd=rsd).cast("bigint").alias(out))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of non-NULL ``value`` per group; the rank error is at most
    n / ``accuracy``. All NULL for a group without values."""
    q = df.groupBy(*keys).agg(F.percentile_approx(value, list(quantiles), accuracy).alias("_q"))
    return q.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Keeps at most k counters: subtracts the (k+1)-th largest count from all, drops the rest."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def frequent_values(df: DataFrame, value: str, k: int = 2000) -> DataFrame:
    """Lower-bound counts of the frequent non-NULL values, with the total row count.

    Each task keeps a Misra-Gries summary of at most ``k`` counters over its rows, merged batch
    by batch from vectorised counts; the summaries of all tasks are added by a shuffle of at
    most ``k`` rows per task. A value's count is under-estimated by at most N / (k + 1) over N
    rows, and a value with more than N / (k + 1) rows is always present.
    The total N is a scalar subquery over a separate count (over Parquet it reads no column
    data), run once and used as a constant, so no step gathers the candidates in one task.
    Output: (value, lower, total) with ``total`` the row count N on every row.
    """
    schema = T.StructType([T.StructField("_v", T.StringType()),
                           T.StructField("_c", T.LongType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf["_v"].value_counts(dropna=True).astype("int64")
            summary = _misra_gries(summary.add(batch, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"_v": summary.index.astype(object), "_c": summary.values.astype("int64")})

    parts = df.select(F.col(value).cast("string").alias("_v")).mapInPandas(summarize, schema)
    merged = parts.groupBy("_v").agg(F.sum("_c").alias("lower"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return merged.select(F.col("_v").alias(value), "lower", total.alias("total"))


def heavy_hitters(df: DataFrame, value: str, share: float = 0.01, k: int = 2000,
                  out: str = "approx_rows") -> DataFrame:
    """Values on at least ``share`` of all rows, with approximate row counts, most frequent first.

    Every value with at least share * N rows is reported, none with fewer than
    share * N - N / (k + 1), and each count is within N / (k + 1) below the true count.
    """
    f = frequent_values(df, value, k)
    threshold = F.col("total") * F.lit(share) - F.col("total") / F.lit(k + 1)
    return (f.where(F.col("lower") >= threshold)
             .select(value, F.col("lower").cast("bigint").alias(out))
             .orderBy(F.col(out).desc(), F.col(value).asc()))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, id_col: str = "id") -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided by a hash of
    (seed, ``id_col``): the same seed gives the same rows on any partitioning."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(uniform01(seed, id_col) < F.lit(float(fraction)))


ship_by_value(__name__)
