"""Line deduplication: a line that many documents share stays in only one of them.

Line hashes are kept in a store of sorted runs that grows batch by batch. A new batch is summed up
per line, lines on which the store has nothing left to learn are taken out by a merge anti-join with
the runs, and the rest becomes a run of its own. Whenever a level holds ``FANOUT`` runs they are
merged into one run of the next level, so the number of runs stays logarithmic.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.columns import let
from tabulon.llm.skew import join_hot_keys
from tabulon.session import fresh_dir
from tabulon.sources.commits import CommitLog

#: Runs of one level that are merged into a run of the next level.
FANOUT = 4
WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What is compared of a line: no white space at its ends, ASCII letters in lower case."""
    plain = F.length(line) == F.octet_length(line)
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, CAPITALS, CAPITALS.lower()))


def line_hash(key: Column) -> Column:
    """128 bits that stand for a line, so that different lines practically never meet."""
    return F.struct(F.xxhash64(F.lit(1), key).alias("a"), F.xxhash64(F.lit(2), key).alias("b"))


class LineRuns:
    """The runs under ``folder``: rows (line, docs, last), sorted by line in every file.

    ``docs`` counts documents with the line and ``last`` is the largest doc_id among them; several
    runs may hold parts of the same line's count. The runs survive the session, and a store opened
    again goes on with them. One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int):
        self.spark, self.folder, self.min_docs = spark, folder, min_docs
        self.log = CommitLog(spark, folder)
        stored = self.log.latest().get("runs", "")
        self.runs = [(int(r.partition(":")[0]), r.partition(":")[2]) for r in stored.split("|") if r]

    def _rows(self, runs: list[tuple[int, str]]) -> DataFrame:
        return self.spark.read.schema("line struct<a:bigint,b:bigint>, docs bigint, last bigint"
                                      ).parquet(*[f"{self.folder}/{name}" for _, name in runs])

    def _write(self, rows: DataFrame, level: int) -> tuple[int, str]:
        name = f"run-{uuid.uuid4().hex}"
        rows.sortWithinPartitions("line").write.parquet(f"{self.folder}/{name}")
        return level, name

    @staticmethod
    def _merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, line). All lines of a document must be in the same batch.

        Lines that enough documents of one run hold, none older than those of the batch, are left
        out: the batch can change neither their verdict nor where they stay.
        """
        fresh = lines.groupBy("line").agg(F.count_distinct("doc_id").alias("docs"),
                                          F.max("doc_id").alias("last"))
        if self.runs:
            settled = self._rows(self.runs).filter(F.col("docs") >= self.min_docs).select(
                F.col("line").alias("known"), F.col("last").alias("top")).hint("merge")
            fresh = fresh.join(settled, (F.col("line") == F.col("known"))
                               & (F.col("last") <= F.col("top")), "left_anti")
        runs = [*self.runs, self._write(fresh, 0)]
        level = 0
        while len(full := [r for r in runs if r[0] == level]) >= FANOUT:
            runs = [r for r in runs if r[0] != level]
            level += 1
            runs.append(self._write(self._merged(self._rows(full)), level))
        self.log.commit({"runs": "|".join(f"{lv}:{name}" for lv, name in runs)})
        self.runs = runs

    def repeated(self) -> DataFrame:
        """(line, docs, last) of the lines in at least ``min_docs`` documents. ``docs`` is a lower
        bound, as batches add nothing to lines that were settled before."""
        return self._merged(self._rows(self.runs)).filter(F.col("docs") >= self.min_docs)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20,
                        batches: int = 8) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents share, except in the largest doc_id.

    Lines are what lies between line feeds. They are equal if their keys are (see ``line_key``), and
    count only if the key has ``min_chars`` code points. Other lines stay, in order. The documents
    enter the run store in ``batches`` by falling doc_id. Adds ``n_lines``, before dropping, and
    ``n_dropped``; columns of these names are replaced and all others pass through. A NULL text stays
    NULL and counts as one empty line. Rows that share a doc_id count as one document. Rows without
    a doc_id neither count nor lose lines. No documents give no rows.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "line_dedup")
    kept_columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    keyed = docs.select(F.struct(*kept_columns).alias("doc"), F.col("doc_id").cast("bigint").alias("id"),
                        F.xxhash64("text").alias("version"))
    lines_of = F.split(F.coalesce("doc.text", F.lit("")), "\n", -1)
    numbered = keyed.filter(F.col("id").isNotNull()).select(
        "id", "version", F.posexplode(lines_of).alias("at", "text")).filter(
        F.length("text") >= min_chars).withColumn("key", line_key(F.col("text"))).filter(
        F.length("key") >= min_chars)
    cuts = docs.select(F.col("doc_id").cast("bigint").alias("id")).approxQuantile(
        "id", [i / batches for i in range(1, batches)], 0.01)
    batch = reduce(lambda a, b: a + b, [(F.col("id") < c).cast("int") for c in cuts], F.lit(0))
    numbered.select(batch.alias("batch"), F.col("id").alias("doc_id"), "version", "at",
                    line_hash(F.col("key")).alias("line")).write.partitionBy("batch").parquet(
        f"{folder}/lines")
    lines = spark.read.schema("doc_id bigint, version bigint, at int, "
                              "line struct<a:bigint,b:bigint>, batch int").parquet(f"{folder}/lines")

    runs = LineRuns(spark, f"{folder}/runs", min_docs)
    for number in range(batches):
        runs.add(lines.filter(F.col("batch") == number).select("doc_id", "line"))
    runs.repeated().write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")

    dropped = join_hot_keys(lines.drop("batch"), repeated, "line", lines.count()).filter(
        "doc_id != last").groupBy(F.col("doc_id").alias("id"), "version").agg(
        F.collect_set("at").alias("gone"))

    def without(parts: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("gone"))
        return F.array_join(F.transform(kept, lambda i: parts[i]), "\n")

    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(let(lines_of, without))
    return keyed.join(dropped.hint("merge"), ["id", "version"], "left").select(
        *[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in kept_columns],
        F.size(lines_of).cast("bigint").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("bigint").alias("n_dropped"))
