"""Seeded synthetic staff and order tables of any size, built on the executors.

Every value is drawn from a hash of (seed, row id, column), so a table is identical whatever
its partitioning and after any task retry. Vocabularies are parameters; the salary of a person
lies in the band of their department and the unit price of an order in the range of its
category (``functions.bands``).
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import PRICE_RANGES, price_range, salary_band
from ..functions.hashing import bucket

# Small default vocabularies for trying the generators out.
FEMALE_NAMES = ["Ada", "Beatriz", "Chiara", "Dagny", "Elif", "Farah", "Greta", "Hana"]
MALE_NAMES = ["Arjun", "Bruno", "Cyril", "Dmitri", "Emil", "Felix", "Goran", "Hugo"]
LAST_NAMES = ["Abara", "Brandt", "Castillo", "Dubois", "Eriksen", "Fujita", "Gallo", "Haddad"]
DEPARTMENTS = ["Platform Engineering", "Data Science", "Customer Support", "Finance", "HR",
               "Marketing", "Sales", "Legal", "R&D", "QA"]
COUNTRIES = ["Brazil", "Canada", "Chile", "Egypt", "France", "Japan", "Kenya", "Norway", "Peru",
             "Vietnam"]


def pick(seed: int, values: Sequence[str], tag: str) -> Column:
    """A uniform choice from ``values`` per row; repeated entries weigh more."""
    index = bucket(seed, len(values), "id", F.lit(tag)) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int"))


def uniform_int(seed: int, low: Column, high: Column, tag: str) -> Column:
    """A uniform integer in [low, high], both ends included."""
    return low + bucket(seed, high - low + 1, "id", F.lit(tag))


def generate_people(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None,
                    female_names: Sequence[str] = FEMALE_NAMES, male_names: Sequence[str] = MALE_NAMES,
                    last_names: Sequence[str] = LAST_NAMES, departments: Sequence[str] = DEPARTMENTS,
                    countries: Sequence[str] = COUNTRIES) -> DataFrame:
    """``n`` staff rows with ids 1..n: gender picks the first-name list, the department's band
    the salary range."""
    ids = spark.range(1, n + 1, numPartitions=partitions)
    gender = pick(seed, ["Male", "Female"], "gender")
    df = ids.select("id", gender.alias("gender"), pick(seed, departments, "department").alias("department"))
    low, high = salary_band(F.col("department"))
    return df.select(
        "id",
        F.when(F.col("gender") == "Female", pick(seed, female_names, "first_female"))
         .otherwise(pick(seed, male_names, "first_male")).alias("first_name"),
        pick(seed, last_names, "last_name").alias("last_name"),
        "gender", "department",
        uniform_int(seed, low, high, "salary").cast("int").alias("salary"),
        pick(seed, countries, "country").alias("country"))


def generate_orders(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None,
                    first_names: Sequence[str] = FEMALE_NAMES + MALE_NAMES,
                    last_names: Sequence[str] = LAST_NAMES,
                    categories: Sequence[str] = tuple(PRICE_RANGES), countries: Sequence[str] = COUNTRIES,
                    start: datetime.date = datetime.date(2024, 1, 1),
                    end: datetime.date = datetime.date(2025, 12, 31)) -> DataFrame:
    """``n`` order rows with ids 1..n: unit price uniform in cents within the category's range,
    1 to 5 units, an order date uniform over [start, end]."""
    ids = spark.range(1, n + 1, numPartitions=partitions)
    df = ids.select("id", pick(seed, categories, "category").alias("product_category"))
    low, high = price_range(F.col("product_category"))
    days = (end - start).days
    cents = uniform_int(seed, (low * 100).cast("bigint"), (high * 100).cast("bigint"), "price")
    return df.select(
        "id",
        F.concat_ws(" ", pick(seed, first_names, "first"), pick(seed, last_names, "last")).alias("customer_name"),
        "product_category",
        uniform_int(seed, F.lit(1), F.lit(5), "quantity").cast("int").alias("quantity"),
        (cents.cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("price_per_unit"),
        F.date_add(F.lit(start), uniform_int(seed, F.lit(0), F.lit(days), "date").cast("int")).alias("order_date"),
        pick(seed, countries, "country").alias("country"))
