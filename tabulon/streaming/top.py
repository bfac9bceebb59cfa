"""A stored top-k list kept current from a change feed, without reading the whole table each time.

Beside the list lies a reserve: all rows that rank at or above a floor, some times as many as the list
has. Changes take rows out of the reserve and put those above the floor into it, so it always starts
with the true top rows. Only when too few are left is it filled again from the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.snapshots import BUCKET, advance, merged, visible
from ..plans.changes import Snapshot
from ..sources.warehouse import write_version
from .files import finish, parquet_stream, trigger_kwargs

FLOOR = "_floor"
RANK = "struct<by:bigint,key:bigint>"


def _rank_of(values: tuple[int, int]) -> Column:
    return F.struct(*[F.lit(v) for v in values]).cast(RANK)


class TopList:
    """The first ``k`` rows by falling ``by``, a whole number, NULL last and ties to the smaller key.

    ``table`` is the list, ``{table}__rows`` the snapshot of all rows that it belongs to and
    ``{table}__reserve`` its reserve. They change in one commit. One writer at a time.
    """

    def __init__(self, spark: SparkSession, source: DataFrame, table: str, root: str, value_cols,
                 by: str, key: str = "id", k: int = 10, reserve: int = 200):
        self.spark, self.source, self.table, self.root = spark, source, table, root
        self.value_cols, self.by, self.key, self.k, self.reserve = value_cols, by, key, k, reserve
        self.rows = Snapshot(spark, f"{table}__rows", root, value_cols, key)
        self.rows.open(source)
        if table not in self.rows.log.latest():
            self.rows.publish(self._stored(*self._best(self.rows.visible())))

    def _rank(self) -> Column:
        """Sorts the best row first."""
        return F.struct(F.coalesce(-F.col(self.by).cast("bigint"), F.lit(2 ** 63 - 1)).alias("by"),
                        F.col(self.key).cast("bigint").alias("key"))

    def _best(self, rows: DataFrame) -> tuple[DataFrame, tuple[int, int] | None]:
        """The reserve's worth of best rows, and the rank of the last one if there may be more."""
        best = rows.select(self.key, *self.value_cols, self._rank().alias("_rank")).orderBy(
            "_rank").limit(self.reserve).collect()
        floor = tuple(best[-1]["_rank"]) if len(best) == self.reserve else None
        return self.spark.createDataFrame([tuple(r)[:-1] for r in best],
                                          self.source.select(self.key, *self.value_cols).schema), floor

    def _stored(self, reserve: DataFrame, floor: tuple[int, int] | None) -> dict[str, str]:
        """New folders of the list and its reserve. Every row of the reserve carries the floor."""
        mark = F.lit(None) if floor is None else _rank_of(floor)
        return {self.table: write_version(reserve.orderBy(self._rank()).limit(self.k),
                                          f"{self.root}/{self.table}"),
                f"{self.table}__reserve": write_version(
                    reserve.withColumn(FLOOR, mark.cast(RANK)),
                    f"{self.root}/{self.table}__reserve")}

    def apply(self, changes: DataFrame, change_key: str) -> None:
        """Bring the table, the reserve and the list up to date with ``changes``, in one commit."""
        base, delta = self.rows.open(self.source)
        step = advance(self.rows.lookup_state(base, delta, changes, change_key), changes,
                       self.value_cols, change_key, self.key)
        accepted = step.accepted.persist()
        try:
            held = self.spark.table(f"{self.table}__reserve")
            first = held.select(FLOOR).first()
            floor = first and first[FLOOR] and tuple(first[FLOOR])
            entering = visible(accepted, self.value_cols, self.key)
            if floor:
                entering = entering.where(self._rank() <= _rank_of(floor))
            reserve, lower = self._best(held.drop(FLOOR).join(accepted.select(self.key), self.key, "left_anti")
                                        .unionByName(entering))
            floor = lower or floor
            if reserve.count() < self.k:
                now = merged(merged(base, delta, self.key), accepted.withColumn(
                    BUCKET, F.lit(0)), self.key)
                reserve, floor = self._best(visible(now, self.value_cols, self.key))
            self.rows.commit(delta, accepted, self._stored(reserve, floor))
        finally:
            accepted.unpersist()


def stream_top_rows(spark: SparkSession, source: DataFrame, landing: str, change_schema: T.StructType,
                    value_cols, change_key: str, by: str, table: str, root: str, checkpoint: str,
                    k: int = 10, files_per_batch: int | None = None,
                    processing_time: str | None = None, wait: bool = True) -> DataFrame:
    """Keeps ``table``, the ``k`` best rows by ``by``, current with change files landing in ``landing``.
    The rows start as ``source``. Returns the list."""
    top = TopList(spark, source, table, root, value_cols, by, k=k)
    query = (parquet_stream(spark, landing, change_schema, files_per_batch).writeStream
             .foreachBatch(lambda batch, _: top.apply(batch, change_key))
             .option("checkpointLocation", checkpoint).trigger(**trigger_kwargs(processing_time)).start())
    finish([query], wait)
    return spark.table(table)
