"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A text is the multiset of its five-word shingles, weighted by how rare they are in the corpus.
Improved consistent weighted sampling draws 100 of them so that two texts share a draw with the
probability of their weighted Jaccard similarity. Texts that share a band of five draws are compared
exactly, and linked texts form classes.

Equal texts are folded into one first. In each band bucket every text is then compared with two
leaders: the first text in an order that is the same in all buckets, and the text that meets most
others, which in a group of edited copies is their original. That settles most groups in time
proportional to their size. Buckets that still hold several classes are compared completely, in
blocks of bounded size, leaving out pairs of one class and pairs too different to reach the
threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.components import components
from tabulon.llm.text import SPACED, chunks, hashed_words, mix
from tabulon.session import fresh_dir, work_dir

SHINGLE = 5
BANDS, BAND_SIZE = 20, 5
#: Counters of the document-frequency sketch.
COUNTERS = 1 << 16
#: Rarity steps, and how much more the rarest shingle weighs than one in every document.
LEVELS, SPREAD = 8, 0.25
WEIGHTS = 1 + SPREAD * np.arange(LEVELS) / (LEVELS - 1)
#: Texts and features on one side of a block, about.
BLOCK_TEXTS, BLOCK_FEATURES = 512, 1 << 19
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, ascending within each text, and where each text's begin.

    A text of one to four words has one shingle of all of them.
    """
    words, bounds = hashed_words(texts, SPACED)
    n = np.diff(bounds)
    size = np.where(n >= SHINGLE, n - SHINGLE + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(texts)), size)
    ends = np.cumsum(size)
    first = np.arange(len(owner)) - np.repeat(ends - size, size) + bounds[owner]
    padded = np.append(words, np.zeros(SHINGLE, np.uint64))
    found = np.zeros(len(owner), np.uint64)
    for k in range(SHINGLE):
        inside = first + k < bounds[owner + 1]
        found = mix(found * _STEP + np.where(inside, padded[first + k], np.uint64(k)))
    order = np.lexsort((found, owner))
    return found[order], np.concatenate([[0], ends])


def first_in_text(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each sorted shingle is the first of its value in its text."""
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[bounds[:-1][bounds[:-1] < len(found)]] = True
    return new


def counter_of(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(48)).astype(np.int64)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Number of documents per counter, over all documents; shingles share counters by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column("text").to_pylist()):
                found, bounds = shingles(chunk)
                counts += np.bincount(counter_of(found[first_in_text(found, bounds)]),
                                      minlength=COUNTERS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])],
                                         names=["counter", "n"])

    counts = np.zeros(COUNTERS)
    for row in docs.select("text").mapInArrow(run, "counter bigint, n bigint").groupBy(
            "counter").agg(F.sum("n").alias("n")).collect():
        counts[row["counter"]] = row["n"]
    return counts


def rarity_levels(counts: np.ndarray, documents: int) -> np.ndarray:
    """Level of each counter: 0 for shingles in every document, LEVELS - 1 for the rarest.

    The mean counter stands for the rare shingles that share one, and is taken off.
    """
    df = np.clip(counts - counts.mean(), 1, max(documents, 1))
    rarity = np.log(max(documents, 1) / df) / math.log(documents + 1) if documents else df * 0
    return np.clip(np.rint(rarity * (LEVELS - 1)), 0, LEVELS - 1).astype(np.uint8)


def features(texts: list[str], levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted features of all texts, ascending within each text, and where each text's begin.

    The n-th copy of a shingle in a text is a feature of its own, so shared features add up to the
    smaller count. The lowest bits hold the level.
    """
    found, bounds = shingles(texts)
    start = np.flatnonzero(first_in_text(found, bounds))
    copy = np.arange(len(found)) - np.repeat(start, np.diff(np.append(start, len(found))))
    level = levels[counter_of(found)].astype(np.uint64)
    mixed = np.where(copy > 0, mix(found + copy.astype(np.uint64) * _STEP), found)
    values = (mixed & ~np.uint64(LEVELS - 1)) | level
    if copy.any():
        values = values[np.lexsort((values, np.repeat(np.arange(len(texts)), np.diff(bounds))))]
    return values, bounds


def sampling_table(size: int = 1 << 16) -> np.ndarray:
    """Sampling keys of improved consistent weighted sampling, per level and draw, as integers.

    A draw holds the three random numbers r, c and beta of one feature. The feature with the
    smallest key of a text is its sample.
    """
    rng = np.random.default_rng(5)
    r, c, beta = rng.gamma(2, 1, size), rng.gamma(2, 1, size), rng.random(size)
    log_weight = np.log(WEIGHTS)[:, None]
    log_y = r * (np.floor(log_weight / r + beta) - beta)
    keys = np.log(c) - log_y - r
    ranks = np.searchsorted(np.sort(keys, axis=None), keys)
    return ranks.astype(np.uint64) << np.uint64(40)


def band_hashes(values: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """(texts, BANDS) hashes of the sampled features; texts without features get zeros."""
    texts = len(bounds) - 1
    out = np.zeros((texts, BANDS), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if not len(full):
        return out
    level = (values & np.uint64(LEVELS - 1)).astype(np.int64) * table.shape[1]
    flat, seeds = table.ravel(), np.random.default_rng(7).integers(
        1, 1 << 63, BANDS * BAND_SIZE, np.uint64) * np.uint64(2) + np.uint64(1)
    low = np.uint64((1 << 40) - 1)
    turned, key, at = np.empty_like(values), np.empty_like(values), np.empty_like(level)
    for k, seed in enumerate(seeds):
        np.multiply(values, seed, out=turned)
        np.add((turned >> np.uint64(48)).view(np.int64), level, out=at)
        np.take(flat, at, out=key, mode="clip")
        turned >>= np.uint64(8)
        turned &= low
        key |= turned
        drawn = np.minimum.reduceat(key, bounds[full]) & low
        band = out[full, k // BAND_SIZE]
        out[full, k // BAND_SIZE] = mix(band * _STEP + drawn + np.uint64(k))
    return out


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The larger of weighted and plain Jaccard similarity of two sorted feature arrays.

    Weights drop the likeness of copies whose shared part is common in the corpus, so a pair that
    reaches the threshold by plain counts is kept too.
    """
    shared = np.intersect1d(a, b, assume_unique=True)

    def weight(x: np.ndarray) -> float:
        return float(WEIGHTS[(x & np.uint64(LEVELS - 1)).astype(np.int64)].sum())

    common = weight(shared)
    plain = len(shared) / max(1, len(a) + len(b) - len(shared))
    return max(plain, common / max(1e-9, weight(a) + weight(b) - common))


def class_links(held: list[np.ndarray], classes: np.ndarray, side: np.ndarray,
                threshold: float) -> list[tuple[int, int]]:
    """Pairs of texts that link all classes of a block with a similar pair between them.

    ``held`` has each text's sorted features. If ``side`` has two values, only pairs across are
    compared. Texts whose classes a found pair has linked are not compared again.
    """
    size = np.array([len(x) for x in held])
    bounds = np.concatenate([[0], np.cumsum(size)])
    starts, owner, flat = bounds[:-1], np.repeat(np.arange(len(held)), size), np.concatenate(held)
    weights = WEIGHTS[(flat & np.uint64(LEVELS - 1)).astype(np.int64)]
    weight = np.add.reduceat(weights, starts)
    _, ids, counts = np.unique(flat, return_inverse=True, return_counts=True)

    # Similar texts share one of their rarest features: those before the first shared one are
    # missing in the other text, so they make up at most 1 - threshold of the text.
    order = np.lexsort((ids, counts[ids], owner))
    before = np.cumsum(weights[order]) - weights[order]
    before -= before[starts][owner]
    rest = 1 - threshold + 1e-6
    early = ((np.arange(len(flat)) - starts[owner] <= rest * size[owner])
             | (before <= rest * weight[owner])) & (counts[ids[order]] > 1)
    rare, rare_owner = ids[order][early], owner[early]
    rare_bounds = np.searchsorted(rare_owner, np.arange(len(held) + 1))

    labels = np.unique(classes, return_inverse=True)[1]
    two_sided, marked, links = len(np.unique(side)) > 1, np.zeros(len(counts), bool), []
    for i in range(len(held) - 1):
        open_pairs = labels != labels[i]
        open_pairs[:i + 1] = False
        if two_sided:
            open_pairs &= side != side[i]
        open_pairs &= np.maximum(np.minimum(size, size[i]) / np.maximum(size, size[i]),
                                 np.minimum(weight, weight[i]) / np.maximum(weight, weight[i])
                                 ) >= threshold - 1e-6
        if not open_pairs.any():
            continue
        mine, later = rare[rare_bounds[i]:rare_bounds[i + 1]], rare_bounds[i + 1]
        marked[mine] = True
        meets = np.zeros(len(held), bool)
        meets[rare_owner[later:][marked[rare[later:]]]] = True
        marked[mine] = False
        others = np.flatnonzero(open_pairs & meets)
        if not len(others):
            continue
        mine = ids[bounds[i]:bounds[i + 1]]
        marked[mine] = True
        ends = np.cumsum(size[others])
        first = ends - size[others]
        at = np.arange(ends[-1]) + np.repeat(starts[others] - first, size[others])
        shared = marked[ids[at]]
        marked[mine] = False
        n = np.add.reduceat(shared.astype(np.int64), first)
        common = np.add.reduceat(shared * weights[at], first)
        alike = np.maximum(n / (size[i] + size[others] - n),
                           common / (weight[i] + weight[others] - common)) >= threshold
        for j in others[alike]:
            if labels[j] != labels[i]:
                links.append((i, int(j)))
                labels[labels == labels[j]] = labels[i]
    return links


def open_buckets(members: DataFrame) -> DataFrame:
    """The buckets (band, hash) that hold several classes, and the parts their texts are cut into.

    A class too large for one part has parts of its own; the other classes of a bucket share parts.
    """
    def parts(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK_TEXTS, size / BLOCK_FEATURES)).cast("int")

    zero, small = F.lit(0).cast("bigint"), F.col("parts") <= 1
    return members.groupBy("band", "hash", "class").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).withColumn(
        "parts", parts(F.col("n"), F.col("size"))).groupBy("band", "hash").agg(
        F.count(F.lit(1)).alias("classes"),
        F.collect_list(F.when(~small, F.struct(F.lit(True).alias("large"), "class", "parts"))).alias("own"),
        parts(F.coalesce(F.sum(F.when(small, F.col("n"))), zero),
              F.coalesce(F.sum(F.when(small, F.col("size"))), zero)).alias("common")).filter(
        "classes > 1").select("band", "hash", "own", F.filter(F.concat("own", F.array(F.struct(
            F.lit(False).alias("large"), zero.alias("class"), F.col("common").alias("parts")))),
            lambda g: g["parts"] > 0).alias("all"))


def blocks(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Deals texts (band, hash, text_id, class, size) out to blocks, so that any two texts of one
    bucket and different classes meet in a block.

    Each pair of parts is a block (band, hash, low, high), and ``side`` tells its parts apart.
    Parts of one large class do not meet. ``buckets`` is the stored result of ``open_buckets``: a
    join with a stored table can split buckets that hold many texts.
    """
    def part(large: Column, of: Column, number: Column) -> Column:
        return F.struct(large.alias("large"), of.alias("class"), number.alias("number"))

    mine = F.coalesce(F.get(F.filter("own", lambda g: g["class"] == F.col("class")), F.lit(0)),
                      F.element_at("all", -1))
    met = F.flatten(F.transform(
        F.filter("all", lambda g: ~(g["large"] & F.col("mine.large") & (g["class"] == F.col("mine.class")))),
        lambda g: F.transform(F.sequence(F.lit(0), g["parts"] - 1),
                              lambda k: part(g["large"], g["class"], k))))
    return members.join(buckets, ["band", "hash"]).withColumn("mine", mine).withColumn(
        "part", part(F.col("mine.large"), F.col("mine.class"),
                     F.pmod(F.xxhash64("text_id"), F.col("mine.parts")).cast("int"))).select(
        "band", "hash", "text_id", "class", "part", F.explode(met).alias("other")).select(
        "band", "hash", "text_id", "class", F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"), (F.col("part") > F.col("other")).alias("side"))


def text_key() -> Column:
    """128 bits that tell texts apart."""
    return F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit("second"), "text").alias("b"))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, class_id) for every row of (doc_id, text) with a doc_id.

    The class is the smallest doc_id among the documents linked to this one. Documents without
    words, NULL texts included, are classes of their own. Intermediate tables go to the session's
    work folder.
    """
    spark = docs.sparkSession
    work_dir(spark)
    folder = fresh_dir(spark, "near_duplicates")
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    levels = rarity_levels(document_frequencies(rows), rows.count())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sampling_table()
        for batch in batches:
            bands = [np.empty((0, BANDS), np.uint64)]
            for chunk in chunks(batch.column("text").to_pylist()):
                bands.append(band_hashes(*features(chunk, levels), table))
            flat = np.concatenate(bands).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.ListArray.from_arrays(
                    np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), flat)],
                names=["doc_id", "key", "bands"])

    kind = "struct<a:bigint,b:bigint>"
    rows.withColumn("key", text_key()).mapInArrow(
        sign, f"doc_id bigint, key {kind}, bands array<bigint>").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    worded = signed.filter(F.col("bands")[0] != 0)
    worded.groupBy("key").agg(F.min("doc_id").alias("text_id"),
                              F.first("bands").alias("bands")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    buckets = texts.select("text_id", F.posexplode("bands").alias("band", "hash"))
    shared = buckets.groupBy("band", "hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    buckets.join(shared, ["band", "hash"]).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    met = members.groupBy("text_id").agg(F.sum("n").alias("met"))
    place = F.xxhash64("text_id")
    leaders = members.join(met, "text_id").groupBy("band", "hash").agg(
        F.min(F.struct(place, "text_id")).alias("first"),
        F.max(F.struct("met", place, "text_id")).alias("centre"))
    members.join(leaders, ["band", "hash"]).select(
        F.explode(F.array("first.text_id", "centre.text_id")).alias("a"),
        F.col("text_id").alias("b")).filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(
        f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in chunks(batch.column("text").to_pylist()):
                values, bounds = features(chunk, levels)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(chunk)),
                     pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:],
                                                                     strict=True)], pa.binary()),
                     pa.array(np.diff(bounds), pa.int64())],
                    names=["id", "features", "size"])
                at += len(chunk)

    # One join method at every size, so that cost grows in proportion to the corpus.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().hint("merge")
    rows.join(wanted, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(
        weigh, "id bigint, features binary, size bigint").write.parquet(f"{folder}/features")
    held = spark.read.parquet(f"{folder}/features")

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
                          >= threshold for x, y in zip(a, b, strict=True)], dtype=bool)

    (pairs.join(held.select(F.col("id").alias("a"), F.col("features").alias("x")), "a")
     .join(held.select(F.col("id").alias("b"), F.col("features").alias("y")), "b")
     .filter(alike("x", "y")).select("a", "b").write.parquet(f"{folder}/links"))
    held.select(F.col("id").alias("text_id"), "size").join(
        components(spark.read.parquet(f"{folder}/links")).withColumnRenamed("id", "text_id"),
        "text_id", "left").select("text_id", "size", F.coalesce("component", "text_id").alias("class")
                                  ).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    def link(block: pd.DataFrame) -> pd.DataFrame:
        of = block["class"].to_numpy()
        found = class_links([np.frombuffer(x, np.uint64) for x in block["features"]], of,
                            block["side"].to_numpy(), threshold)
        return pd.DataFrame([(of[i], of[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    # In a bucket of two, the leaders are all there is to compare.
    crowded = members.filter("n > 2").join(classes, "text_id")
    open_buckets(crowded).write.parquet(f"{folder}/buckets")
    blocks(crowded, spark.read.parquet(f"{folder}/buckets")).join(
        held.select(F.col("id").alias("text_id"), "features"), "text_id").groupBy(
        "band", "hash", "low", "high").applyInPandas(link, "a bigint, b bigint").write.parquet(
        f"{folder}/class_links")
    merged = components(spark.read.parquet(f"{folder}/class_links")).withColumnRenamed("id", "class")

    classes = texts.select("key", "text_id").join(classes, "text_id", "left").join(
        merged, "class", "left").select(
        "key", F.coalesce("component", "class", "text_id").alias("found"))
    return (signed.select("doc_id", "key", (F.col("bands")[0] != 0).alias("worded"))
            .join(classes, "key", "left")
            .select("doc_id", F.when(F.col("worded"), F.col("found")).otherwise(F.col("doc_id"))
                    .alias("class_id")))


def keep_first(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The documents that are first in their class; rows without a doc_id stay."""
    later = classes.filter("doc_id != class_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest doc_id.

    Ids should be unique. If some are not, rows with a repeated id but different texts are told apart
    and judged by their texts, and one of fully repeated rows stays. Rows without a doc_id stay.
    """
    again = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count().filter("count > 1")
    if again.isEmpty():
        return keep_first(docs, near_duplicate_classes(docs))
    # Negative ids stand for (doc_id, text) wherever the id alone is not enough.
    told = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("old_id"), "text").join(
        again.select(F.col("doc_id").alias("old_id"), F.lit(True).alias("again")), "old_id", "left").select(
        "doc", "text", F.when(F.col("again"), -F.shiftrightunsigned(F.xxhash64("old_id", "text"), 1) - 1)
        .otherwise(F.col("old_id").cast("bigint")).alias("doc_id"))
    once = told.filter(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"]).unionByName(
        told.filter(F.col("doc_id").isNull()))
    folder = fresh_dir(docs.sparkSession, "told_apart")
    once.write.parquet(folder)
    once = docs.sparkSession.read.parquet(folder)
    return keep_first(once, near_duplicate_classes(once)).select("doc.*")
