"""Generated tables: repeatable on any partitioning, values in their domains and ranges."""

from decimal import Decimal

from pyspark.sql import functions as F

from tabulon.functions.bands import PRICE_RANGES
from tabulon.plans.quality import price_range_violations_of, salary_band_violations_of
from tabulon.sources.generate import COUNTRIES, DEPARTMENTS, generate_orders, generate_people


def test_people_are_repeatable_and_in_band(spark):
    a = generate_people(spark, 5000, seed=7, partitions=1).collect()
    b = generate_people(spark, 5000, seed=7, partitions=4).collect()
    assert a == b
    assert generate_people(spark, 5000, seed=8).collect() != a
    df = generate_people(spark, 5000, seed=7)
    assert salary_band_violations_of(df).count() == 0
    assert {r.department for r in a} == set(DEPARTMENTS)
    assert {r.country for r in a} <= set(COUNTRIES)
    assert {r.gender for r in a} == {"Male", "Female"}
    female = df.where(F.col("gender") == "Female").select("first_name").distinct().count()
    assert female <= 8


def test_orders_are_repeatable_and_in_range(spark):
    a = generate_orders(spark, 5000, seed=3, partitions=1).collect()
    assert a == generate_orders(spark, 5000, seed=3, partitions=5).collect()
    df = generate_orders(spark, 5000, seed=3)
    assert price_range_violations_of(df).count() == 0
    assert {r.product_category for r in a} == set(PRICE_RANGES)
    assert all(1 <= r.quantity <= 5 for r in a)
    assert min(r.order_date for r in a).isoformat() >= "2024-01-01"
    assert max(r.order_date for r in a).isoformat() <= "2025-12-31"
    assert all(r.price_per_unit == r.price_per_unit.quantize(Decimal("0.01")) for r in a)


def test_uniform_draws_have_the_expected_mean(spark):
    df = generate_people(spark, 200_000, seed=1, departments=["Finance"])
    mean = df.agg(F.avg("salary")).first()[0]
    assert abs(mean - 85000) < 300
