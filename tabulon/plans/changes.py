"""Keeping warehouse tables current from the change feeds.

The staff and order snapshots are stored as a base table and a small delta table, both in hash
buckets of the key (``Snapshot``); a refresh reads only the buckets its changes touch and
rewrites only the delta, and the base only when the delta has grown.
Each snapshot row keeps the version of the change that made it, so a refresh is idempotent and
a late, older change never overwrites a newer one. The per (country, department) salary summary
is refreshed from the rows the accepted changes remove and add, without re-reading the whole
staff table.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changes import add_summary_delta, summary_moves
from ..operators.snapshots import (BUCKET, Advance, advance, as_state, bucket_of, empty_like, merged,
                                   next_delta, visible)
from ..schemas import ORDERS_VALUE_COLUMNS, PEOPLE_VALUE_COLUMNS
from ..session import fresh_dir, work_dir
from ..sources.commits import CommitLog
from ..sources.tables import orders, people, read_table
from ..sources.warehouse import point_table, retire, write_version
from .people import staff_summary

CELL = ["country", "department"]
#: Rows that one hash bucket of a new snapshot is meant to hold.
BUCKET_ROWS = 2_000_000


def table_name_for(prefix: str, source: str) -> str:
    """A catalog table name of its own for each source folder."""
    return f"{prefix}_{hashlib.sha1(source.encode()).hexdigest()[:10]}"


class Snapshot:
    """A keyed warehouse table stored as a base and a delta, both in hash buckets of the key.

    ``open`` creates the base from ``source`` on first use; ``lookup_state`` is the state of
    the buckets that given changes touch; ``commit`` writes the delta after accepted changes and
    folds it into a new base once it holds more than ``compact_share`` of the base's rows. Every
    version goes to a new folder. A commit log under ``root`` names the current folders, so a new
    process goes on where the last one stopped, and all tables of a commit change together. Views
    named after the tables follow the log.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, value_cols, key: str = "id",
                 buckets: int | None = None, compact_share: float = 0.1):
        self.spark, self.name, self.root = spark, name, root
        self.value_cols, self.key, self.compact_share = value_cols, key, compact_share
        self.delta_name = f"{name}__delta"
        self.buckets = buckets
        self.log = CommitLog(spark, f"{root}/{name}")

    def _write(self, view: str, df: DataFrame, bucketed: bool) -> str:
        """Writes a new version and returns its folder. The base is stored in one folder per
        bucket, each written by as many tasks as its size asks for; the delta, small, in plain files
        with the bucket as a column. An empty base is stored plainly too, as bucket folders of no
        rows would carry no schema."""
        by = [BUCKET] if bucketed and not df.isEmpty() else None
        return write_version(df.hint("rebalance", BUCKET) if by else df, f"{self.root}/{view}", by)

    def publish(self, folders: dict[str, str]) -> None:
        """Makes the folders the current versions of their tables, all in one commit."""
        before = self.log.latest()
        self.log.commit(folders | {BUCKET: str(self.buckets)})
        self._follow()
        retire(self.spark, [before[view] for view in folders if view in before])

    def _follow(self) -> dict[str, str]:
        record = self.log.latest()
        for view, folder in record.items():
            if view != BUCKET:
                self.spark.sql(f"CREATE OR REPLACE VIEW `{view}` AS SELECT * FROM parquet.`{folder}`")
        return record

    def open(self, source: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(base, delta) as stored, created from ``source`` when missing."""
        record = self._follow()
        if record:
            self.buckets = int(record[BUCKET])
        else:
            self.buckets = self.buckets or max(8, math.ceil(source.count() / BUCKET_ROWS))
            state = as_state(source, self.value_cols, self.key) \
                .withColumn(BUCKET, bucket_of(F.col(self.key), self.buckets))
            self.publish({self.name: self._write(self.name, state, bucketed=True),
                          self.delta_name: self._write(self.delta_name, empty_like(state), False)})
        return self.spark.table(self.name), self.spark.table(self.delta_name)

    def lookup_state(self, base: DataFrame, delta: DataFrame, changes: DataFrame,
                     change_key: str) -> DataFrame:
        """The merged state of the buckets holding any key of ``changes``, without the bucket."""
        touched = [r[0] for r in changes.select(bucket_of(F.col(change_key), self.buckets).alias("b"))
                   .distinct().collect()]
        keep = F.col(BUCKET).isin(touched)
        return merged(base.where(keep), delta.where(keep), self.key).drop(BUCKET)

    def prepare(self, delta: DataFrame, accepted: DataFrame) -> dict[str, str]:
        """Writes the state after ``accepted`` to new folders, which no reader sees before ``publish``."""
        accepted = accepted.withColumn(BUCKET, bucket_of(F.col(self.key), self.buckets))
        base = self.spark.table(self.name)
        folders = {self.delta_name: self._write(self.delta_name,
                                                next_delta(delta, accepted, self.key), False)}
        new_delta = self.spark.read.parquet(folders[self.delta_name])
        if new_delta.count() > self.compact_share * max(base.count(), 1):
            folders = {self.name: self._write(self.name, merged(base, new_delta, self.key), True),
                       self.delta_name: self._write(self.delta_name, empty_like(new_delta), False)}
        return folders

    def commit(self, delta: DataFrame, accepted: DataFrame,
               also: dict[str, str] | None = None) -> None:
        """Stores the state after ``accepted``, together with new folders of other tables."""
        self.publish(self.prepare(delta, accepted) | (also or {}))

    def visible(self) -> DataFrame:
        return visible(merged(self.spark.table(self.name), self.spark.table(self.delta_name), self.key),
                       self.value_cols, self.key)

    def rows_in(self, record: dict[str, str]) -> DataFrame:
        """The rows that a reader sees in the folders that ``record`` names."""
        base, delta = (self.spark.read.parquet(record[view]) for view in (self.name, self.delta_name))
        return visible(merged(base, delta, self.key), self.value_cols, self.key)

    def apply(self, source: DataFrame, changes: DataFrame, change_key: str) -> Advance:
        """Applies ``changes``; returns the accepted, leaving and entering rows."""
        base, delta = self.open(source)
        step = advance(self.lookup_state(base, delta, changes, change_key), changes,
                       self.value_cols, change_key, self.key)
        self.commit(delta, step.accepted)
        return step


def merge_changes(spark: SparkSession, source: DataFrame, changes: DataFrame, table: str,
                  root: str, value_cols, change_key: str) -> DataFrame:
    """Applies ``changes`` to the snapshot ``table`` (stored under ``root``) and returns its
    visible rows. A missing table is first created from ``source``."""
    snap = Snapshot(spark, table, root, value_cols)
    snap.apply(source, changes, change_key)
    return snap.visible()


def people_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    """The staff warehouse table brought up to date with the staff change feed."""
    folder = fresh_dir(spark, "people_snapshot")
    return merge_changes(spark, people(spark, root), read_table(spark, root, "people_changes"),
                         table_name_for("people_snapshot", folder), folder, PEOPLE_VALUE_COLUMNS, "person_id")


def orders_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    """The order warehouse table brought up to date with the order change feed."""
    folder = fresh_dir(spark, "orders_snapshot")
    return merge_changes(spark, orders(spark, root), read_table(spark, root, "orders_changes"),
                         table_name_for("orders_snapshot", folder), folder, ORDERS_VALUE_COLUMNS, "order_id")


def refresh_summary(spark: SparkSession, source: DataFrame, changes: DataFrame, summary_table: str,
                    state_table: str, root: str) -> DataFrame:
    """Applies staff ``changes`` to the salary summary ``summary_table`` and to the staff
    snapshot ``state_table`` it describes, and returns the summary.

    Missing tables are first created from ``source``. The summary changes only by the rows the
    accepted changes remove and add, and both tables move in one commit: after a failure at any
    point, a rerun starts from a summary and a snapshot that agree.
    """
    snap = Snapshot(spark, state_table, root, PEOPLE_VALUE_COLUMNS)
    base, delta = snap.open(source)
    if summary_table not in snap.log.latest():
        snap.publish({summary_table: write_version(staff_summary(snap.visible()),
                                                   f"{root}/{summary_table}")})
    step = advance(snap.lookup_state(base, delta, changes, "person_id"), changes,
                   PEOPLE_VALUE_COLUMNS, "person_id")
    moves = summary_moves(step.leaving, step.entering, CELL, "salary")
    summary = add_summary_delta(spark.table(summary_table), moves, CELL)
    snap.commit(delta, step.accepted,
                {summary_table: write_version(summary, f"{root}/{summary_table}")})
    return spark.table(summary_table)


def summary_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The per (country, department) salary summary after the staff change feed."""
    folder = fresh_dir(spark, "staff_summary")
    return refresh_summary(spark, people(spark, root), read_table(spark, root, "people_changes"),
                           table_name_for("staff_summary_live", folder),
                           table_name_for("staff_summary_rows", folder), folder)


def precomputed_summary(spark: SparkSession, root: str) -> DataFrame:
    """The per (country, department) salary summary, rebuilt in batch and stored as a table."""
    name = table_name_for("staff_summary", root)
    folder = write_version(staff_summary(people(spark, root)), f"{work_dir(spark)}/{name}")
    return point_table(spark, name, folder)


_CHANGE_WINNERS = """
WITH c AS (SELECT DISTINCT * FROM {changes}),
     w AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {key}
                                 ORDER BY changed_at DESC, change_id DESC) AS rn FROM c) r
           WHERE rn = 1)
"""

PEOPLE_SNAPSHOT_MERGE_SQL = _CHANGE_WINNERS.format(changes="people_changes", key="person_id") + """
SELECT * FROM people_big WHERE id NOT IN (SELECT person_id FROM w)
UNION ALL
SELECT person_id AS id, first_name, last_name, gender, department, salary, country
FROM w WHERE op <> 'D'
"""

ORDERS_SNAPSHOT_MERGE_SQL = _CHANGE_WINNERS.format(changes="orders_changes", key="order_id") + """
SELECT * FROM orders_big WHERE id NOT IN (SELECT order_id FROM w)
UNION ALL
SELECT order_id AS id, customer_name, product_category, quantity, price_per_unit, order_date, country
FROM w WHERE op <> 'D'
"""

SUMMARY_INCREMENTAL_REFRESH_SQL = _CHANGE_WINNERS.format(changes="people_changes", key="person_id") + """,
     merged AS (
       SELECT * FROM people_big WHERE id NOT IN (SELECT person_id FROM w)
       UNION ALL
       SELECT person_id AS id, first_name, last_name, gender, department, salary, country
       FROM w WHERE op <> 'D')
SELECT country, department, COUNT(*) AS row_count, COUNT(salary) AS salary_count,
       CAST(SUM(salary) AS BIGINT) AS salary_sum
FROM merged GROUP BY country, department
"""


# Jobs of this module that need only the folder of stored tables.
JOBS = [
    "people_snapshot_merge",
    "orders_snapshot_merge",
    "summary_incremental_refresh",
    "precomputed_summary",
]
