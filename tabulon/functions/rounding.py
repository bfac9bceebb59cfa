"""Rounding a mean exactly from its integer sum and count."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative decimals with scale 0, as bigint."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def mean_rounded(total: Column, count: Column, places: int = 2) -> Column:
    """total / count rounded to ``places`` decimals, halves away from zero, as a double.

    Works on the exact integers, so a mean such as 85150.565 rounds up even though its nearest
    double lies just below the half. NULL when count is 0.
    """
    scale = 10 ** places
    s = total.cast("decimal(38,0)")
    c = count.cast("decimal(38,0)")
    magnitude = _floor_div(F.abs(s) * F.lit(2 * scale) + c, c * F.lit(2))
    signed = F.when(s < 0, -magnitude).otherwise(magnitude)
    return F.when(count > 0, signed.cast("double") / F.lit(float(scale)))
