"""Columnar warehouse tables that are replaced as a whole.

A table is a catalog entry pointing at one folder of Parquet files. Replacing it writes the new
rows to a new folder next to the old ones and then moves the catalog entry to that folder in
one metadata operation, so a reader sees either the old or the new rows, never a mix, and the
new rows may be computed from the old ones.

Replaced folders stay in place for readers that still hold them, for good unless the session setting
``tabulon.replacedVersions.keepSeconds`` is given. Then they are removed at the first replacement of
any table that comes this much later. Set it to more than the longest query takes. Only folders that
the same process wrote are ever removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


KEEP_SECONDS = "tabulon.replacedVersions.keepSeconds"

#: Folders that this process wrote, and since when those of them that were replaced are out of use.
_written: set[str] = set()
_replaced: dict[str, float] = {}


def retire(spark: SparkSession, folders: list[str]) -> None:
    """Note that no table points at ``folders`` any more, and remove those out of use for long enough."""
    now = time.monotonic()
    _replaced.update({f: now for f in folders if f in _written and f not in _replaced})
    keep = spark.conf.get(KEEP_SECONDS, None)
    if keep is None:
        return
    for folder in [f for f, since in _replaced.items() if now - since >= float(keep)]:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _written.discard(folder)
        del _replaced[folder]


def location(spark: SparkSession, name: str) -> str:
    """The folder that table ``name`` points at."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Writes ``df`` to a new folder under ``root`` and returns the folder."""
    folder = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    _written.add(folder)
    return folder


def _same_folder(a: str, b: str) -> bool:
    """Whether two paths name one folder; the catalog may add the scheme of local files."""
    return a.removeprefix("file:").lstrip("/") == b.removeprefix("file:").lstrip("/")


def point_table(spark: SparkSession, name: str, folder: str, partitioned: bool = False) -> DataFrame:
    """Points table ``name`` at ``folder``, creating the catalog entry on first use."""
    q = _quote(name)
    if table_exists(spark, name):
        old = location(spark, name)
        spark.sql(f"ALTER TABLE {q} SET LOCATION '{folder}'")
        if location(spark, name) != old:
            retire(spark, [f for f in _written if _same_folder(f, old)])
    else:
        spark.catalog.createTable(name, path=folder, source="parquet")
    if partitioned:
        spark.sql(f"ALTER TABLE {q} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def replace_table(spark: SparkSession, df: DataFrame, name: str, root: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as the new content of table ``name``, stored under the folder ``root``."""
    folder = write_version(df, root, partition_by)
    return point_table(spark, name, folder, bool(partition_by))


def drop_and_create_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Replaces table ``name`` by a new table holding ``df``, stored in a new folder under ``root``.

    The rows are written to a staging table first; only when that write has succeeded is the old
    table dropped and the staging table renamed, so a failed write leaves the old table intact.
    Tables made here are external: dropping one removes its catalog entry, not its files.
    """
    staging = f"{name}__staging_{uuid.uuid4().hex[:8]}"
    folder = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.format("parquet").option("path", folder).saveAsTable(staging)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"ALTER TABLE {_quote(staging)} RENAME TO {_quote(name)}")
    return spark.table(name)
