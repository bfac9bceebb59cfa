"""Reading the stored tables of a data set folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


#: Start of a root whose tables are DataFrames bound in the session.
BOUND = "bound:"


def bind(tables: dict[str, DataFrame]) -> str:
    """A root for jobs that reads ``tables`` in place of stored ones, such as a database scan or a
    warehouse table under the name ``orders_big``. It lasts as long as the session."""
    token = uuid.uuid4().hex[:8]
    for name, df in tables.items():
        df.createOrReplaceTempView(f"{name}_{token}")
    return f"{BOUND}{token}"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored or bound table of the data set ``root``, e.g. ``people_big``."""
    if root.startswith(BOUND):
        return spark.table(f"{name}_{root.removeprefix(BOUND)}")
    return spark.read.parquet(table_path(root, name))


def people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "people_big")


def orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "orders_big")
