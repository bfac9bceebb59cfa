"""Joins in which a few keys may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it has at least this fraction of all rows; so at most SHARE keys are hot, whatever
#: the size of the tables.
SHARE = 1000


def join_hot_keys(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows``, ``total`` in number, with ``table``, whose ``key`` values are unique.

    The few hot keys are broadcast with their rows of ``table``, so that their partners stay where
    they are. All other rows meet in a merge join. Rows with a NULL key find no partner.
    """
    hot = F.broadcast(rows.groupBy(key).count().filter(F.col("count") * SHARE >= total).select(key))
    return rows.join(F.broadcast(table.join(hot, key)), key).unionByName(
        rows.join(hot, key, "left_anti").join(table.hint("merge"), key))
