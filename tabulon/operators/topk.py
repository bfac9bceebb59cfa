"""Top-k rows, overall and per group.

Overall top-k is ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k and a
final merge of k rows per partition (``TakeOrderedAndProject``), never a global sort.
Per-group top-k is a ``row_number`` window with a filter, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so a hot group sends at most k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows of ``df`` in ``order``; ``order`` must break all ties for a fixed answer."""
    return df.orderBy(*order).limit(k)


def top_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first k rows of every group in ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def top_rows_by_key(df: DataFrame, order: Sequence[Column], k: int, key: str,
                    order_cols: Sequence[str]) -> DataFrame:
    """The first k whole rows of ``df`` in ``order``, read in two passes.

    The first pass ranks only ``key`` and the ``order_cols`` (a narrow scan) and brings the k
    winning keys to the driver; the second reads the rows with those keys, a filter that
    reaches the Parquet scan and skips row groups whose key range holds none of them. ``key``
    must be unique and ``order`` must end with it.
    """
    winners = [r[0] for r in df.select(key, *[c for c in order_cols if c != key])
               .orderBy(*order).limit(k).select(key).collect()]
    return df.where(F.col(key).isin(winners)).orderBy(*order).limit(k)
