"""A log of table versions kept in storage, so that they outlive the session and its catalog.

Every commit is a numbered folder holding one record of names and values, such as the folder that
each table's current rows lie in. A record counts once its write has succeeded, so all tables that
it names change together. The newest record is the current state. Commits lie in groups of
``GROUP``, so opening a log lists the groups and one or two of them, however long it has grown.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

GROUP = 1000
RECORD = "number INT, record MAP<STRING, STRING>"


class CommitLog:
    """The commits under ``root``. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.folder = spark, f"{root.rstrip('/')}/_commits"

    def _children(self, folder: str) -> list[int]:
        """The numbers that name the entries of a folder, largest first."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        store = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not store.exists(path):
            return []
        return sorted((int(s.getPath().getName()) for s in store.listStatus(path)), reverse=True)

    def _numbers(self) -> Iterator[int]:
        """Numbers of all started commits, newest first; older groups are listed only when asked for."""
        for group in self._children(self.folder):
            yield from self._children(f"{self.folder}/{group:09d}")

    def _done(self, number: int) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self._at(number)}/_SUCCESS")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def _at(self, number: int) -> str:
        return f"{self.folder}/{number // GROUP:09d}/{number:012d}"

    def latest(self) -> dict[str, str]:
        """The newest record; empty if there is none."""
        for number in self._numbers():
            if self._done(number):
                return dict(self.spark.read.schema(RECORD).parquet(self._at(number)).first()["record"])
        return {}

    def commit(self, changes: dict[str, str]) -> None:
        """Store the newest record with ``changes`` applied as a new record."""
        record = self.latest() | changes
        number = next(self._numbers(), 0) + 1
        pairs = [F.lit(x) for item in record.items() for x in item]
        self.spark.range(1).coalesce(1).select(
            F.lit(number).alias("number"), F.create_map(*pairs).alias("record")
        ).write.parquet(self._at(number))
