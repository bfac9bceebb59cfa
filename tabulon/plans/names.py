"""Customer names that may be misspellings of each other."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import fold_name
from ..sources.tables import orders


def _bare(name: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")


@F.pandas_udf(StringType())
def without_accents(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Text decomposed, without its combining marks; letters that do not decompose stay."""
    for names in batches:
        yield names.map(_bare)


def one_slip_apart(words: DataFrame) -> DataFrame:
    """(a, b) for all pairs of different ``word`` that one slip turns into each other, each pair once.

    A slip adds, drops or replaces a character or swaps two neighbours. No other pairs are compared: a word
    with a character dropped, or with two swapped, is looked up among the words, and words that differ in
    one place meet under that place and the rest of them. ``words`` holds every word once.
    """
    word = F.col("word")
    places = words.where(word != "").select("word", F.explode(F.sequence(F.lit(1), F.length(word))).alias("i"))
    head, tail = F.expr("substring(word, 1, i - 1)"), F.expr("substring(word, i + 1)")
    gaps = places.select("word", "i", head.alias("head"), tail.alias("tail"))
    dropped = gaps.select("word", F.concat("head", "tail").alias("other")).distinct()
    here, after = F.expr("substring(word, i, 1)"), F.expr("substring(word, i + 1, 1)")
    swapped = places.where(here < after).where(after != "").select(
        "word", F.concat(head, after, here, F.expr("substring(word, i + 2)")).alias("other"))
    looked_up = dropped.unionByName(swapped).join(words.select(word.alias("other")), "other").select(
        word.alias("a"), F.col("other").alias("b"))
    replaced = gaps.withColumnRenamed("word", "a").join(
        gaps.withColumnRenamed("word", "b"), ["i", "head", "tail"]).where("a < b").select("a", "b")
    return looked_up.unionByName(replaced)


def name_slips(names: DataFrame) -> DataFrame:
    """Pairs of (name, lines) whose names are equal without accents, or then one slip apart.

    Returns (name_a, name_b, lines_a, lines_b), ``name_a`` before ``name_b``. ``names`` holds every name once.
    """
    bare = names.select("name", "lines", without_accents("name").alias("word"))
    words = bare.select("word").distinct()
    links = one_slip_apart(words).unionByName(words.select(F.col("word").alias("a"), F.col("word").alias("b")))
    sides = [bare.select(F.col("word").alias(s), F.struct("name", "lines").alias(f"{s}_row")) for s in ("a", "b")]
    pairs = links.join(sides[0], "a").join(sides[1], "b").where(
        (F.col("a") != F.col("b")) | (F.col("a_row.name") < F.col("b_row.name")))
    low, high = F.least("a_row", "b_row"), F.greatest("a_row", "b_row")
    return pairs.select(low["name"].alias("name_a"), high["name"].alias("name_b"),
                        low["lines"].alias("lines_a"), high["lines"].alias("lines_b"))


def customer_name_slips(spark: SparkSession, root: str) -> DataFrame:
    """Customer names that differ by one typing slip or only in accents, with their order lines."""
    names = orders(spark, root).groupBy(fold_name(F.col("customer_name")).alias("name")).agg(
        F.count(F.lit(1)).alias("lines")).where("name != ''")
    return name_slips(names)


# Jobs of this module that need only the folder of stored tables.
JOBS = ["customer_name_slips"]
