"""Pay bands by department name and price ranges by product category."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salary bands, tried in this order, first match wins: (words any of which the department
# contains, case-sensitive; lowest salary; highest salary). Ends are inside the band.
SALARY_BANDS: list[tuple[tuple[str, ...], int, int]] = [
    (("Engineering", "Platform"), 80000, 150000),
    (("Data", "Analytics"), 85000, 160000),
    (("Support", "Customer"), 50000, 90000),
]
# Band of every other department, NULL included.
DEFAULT_SALARY_BAND = (60000, 110000)

# Unit price range per product category, ends included, matched on the exact category string.
PRICE_RANGES: dict[str, tuple[str, str]] = {
    "Electronics": ("100", "1500"),
    "Fashion": ("10", "200"),
    "Home & Garden": ("20", "500"),
    "Sports": ("15", "400"),
    "Toys": ("5", "150"),
    "Books": ("5", "80"),
    "Health & Beauty": ("10", "300"),
    "Automotive": ("50", "2000"),
    "Grocery": ("2", "100"),
    "Office Supplies": ("5", "250"),
}
# Range of any other category, NULL included.
DEFAULT_PRICE_RANGE = ("10", "500")


def salary_band(department: Column, bands=None, default=None) -> tuple[Column, Column]:
    """(band_low, band_high) of a department by the first band whose words it contains."""
    bands = SALARY_BANDS if bands is None else bands
    low_default, high_default = DEFAULT_SALARY_BAND if default is None else default
    low = F.lit(low_default)
    high = F.lit(high_default)
    for words, lo, hi in reversed(bands):
        hit = F.lit(False)
        for w in words:
            hit = hit | F.coalesce(department.contains(w), F.lit(False))
        low = F.when(hit, F.lit(lo)).otherwise(low)
        high = F.when(hit, F.lit(hi)).otherwise(high)
    return low.cast("int"), high.cast("int")


def price_range(category: Column, ranges=None, default=None) -> tuple[Column, Column]:
    """(range_low, range_high) of a category as decimal(10,2); unknown or NULL get the default."""
    ranges = PRICE_RANGES if ranges is None else ranges
    lo_d, hi_d = DEFAULT_PRICE_RANGE if default is None else default
    dec = "decimal(10,2)"
    if ranges:
        pairs = []
        for name, (lo, hi) in ranges.items():
            pairs += [F.lit(name), F.struct(F.lit(Decimal(lo)).cast(dec).alias("lo"),
                                            F.lit(Decimal(hi)).cast(dec).alias("hi"))]
        found = F.try_element_at(F.create_map(*pairs), category)
        low = F.coalesce(found["lo"], F.lit(Decimal(lo_d)).cast(dec))
        high = F.coalesce(found["hi"], F.lit(Decimal(hi_d)).cast(dec))
    else:
        low, high = F.lit(Decimal(lo_d)).cast(dec), F.lit(Decimal(hi_d)).cast(dec)
    return low, high
