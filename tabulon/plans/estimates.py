"""Approximate jobs: distinct customers, salary quantiles, frequent customers, the pair count
from a sample, and a repeatable sample of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.pairs import approx_pair_count
from ..operators.sketches import approx_distinct, approx_quantiles, bernoulli_sample, heavy_hitters
from ..sources.tables import orders, people


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customer names per shipping country (NULL country one group)."""
    return approx_distinct(orders(spark, root), ["country"], "customer_name", "approx_customers")


def approx_salary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of salary per department."""
    return approx_quantiles(people(spark, root), ["department"], "salary",
                            [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"])


def approx_top_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer names on at least one percent of all order lines, with approximate counts."""
    return heavy_hitters(orders(spark, root), "customer_name", share=0.01)


def approx_country_pairs(spark: SparkSession, root: str, fraction: float = 0.05) -> DataFrame:
    """The same-country pair count estimated from a sample of the staff rows."""
    return approx_pair_count(people(spark, root), "country", "id", fraction)


def sample_orders(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of the order rows."""
    return bernoulli_sample(orders(spark, root), fraction, seed)


# Jobs of this module that need only the folder of stored tables.
JOBS = [
    "approx_distinct_customers",
    "approx_salary_quantiles",
    "approx_top_customers",
    "approx_country_pairs",
    "sample_orders",
]
