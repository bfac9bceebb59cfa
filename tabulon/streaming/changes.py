"""Applying a change feed continuously to a warehouse snapshot table.

Each micro-batch of changes advances the versioned snapshot (see ``operators.snapshots``):
only its delta table is rewritten, and the base when the delta has grown. A change older than
what a row already holds is ignored, so late changes never overwrite newer ones, and a batch
replayed after a failure leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..plans.changes import Snapshot
from .files import finish, parquet_stream, trigger_kwargs


def stream_changes_into_table(spark: SparkSession, source: DataFrame, landing: str,
                              change_schema: T.StructType, value_cols, change_key: str,
                              table: str, root: str, checkpoint: str,
                              files_per_batch: int | None = None,
                              processing_time: str | None = None, wait: bool = True) -> DataFrame:
    """Keeps snapshot ``table`` current with change files landing in ``landing``; a missing
    table starts from ``source``. Returns the visible rows."""
    snap = Snapshot(spark, table, root, value_cols)
    snap.open(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        snap.apply(source, batch, change_key)

    q = (parquet_stream(spark, landing, change_schema, files_per_batch).writeStream
         .foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(**trigger_kwargs(processing_time)).start())
    finish([q], wait)
    return snap.visible()
