"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at most, drawn by a hash of ``key``; all rows if there are fewer.

    A row is drawn by its own key alone, so the sample is the same on any cluster. Use it only to
    fit models, never for results. Rows with a NULL key are left out.
    """
    total = rows.count()
    if total <= most:
        return rows.filter(F.col(key).isNotNull())
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30))
    return rows.filter(F.col(key).isNotNull() & (draw < int((1 << 30) * most / total)))
