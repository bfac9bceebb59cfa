"""Exact money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE_TYPE = "decimal(31,2)"
TOTAL_TYPE = "decimal(38,2)"


def line_revenue(price: str = "price_per_unit", quantity: str = "quantity") -> Column:
    """Unit price times quantity as an exact decimal(21,2); NULL when either is NULL."""
    return F.col(price).cast("decimal(10,2)") * F.col(quantity).cast("decimal(10,0)")


def revenue_sum(price: str = "price_per_unit", quantity: str = "quantity") -> Column:
    """Exact sum of line revenue as decimal(31,2); NULL when no line has both values."""
    return F.sum(line_revenue(price, quantity)).cast(REVENUE_TYPE)
