"""Quality rules: counts over words and lines, and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed words and word pairs are counted, one from trusted texts and one from
the whole corpus. A document's mean log-likelihood ratio tells how much more it reads like the
trusted texts than like the corpus. Documents that fail the count rules or fall below the threshold
are not kept. The rules depend on the text alone, so equal texts get equal verdicts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.columns import let

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
BUCKETS = 1 << 14
#: Mean log-likelihood ratio that a kept document needs.
THRESHOLD = -0.08


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP), "")


def word_hashes(found: Column) -> Column:
    return F.transform(found, lambda w: F.xxhash64(w))


def ngram_buckets(hashes: Column) -> Column:
    """Buckets of all words and all pairs of neighbouring words."""
    pairs = F.zip_with(F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), F.slice(
        hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda a, b: F.xxhash64(b, a))
    return F.transform(F.concat(hashes, pairs), lambda h: h.bitwiseAND(BUCKETS - 1).cast("int"))


def repeated_words(hashes: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more in the text."""
    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
                          lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def covered(w: Column) -> Column:
        # Sorting window hashes with their positions puts equal windows side by side.
        placed = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def twice(ps: Column) -> Column:
            def same(p: Column, q: Column) -> Column:
                return F.coalesce(p["hash"] == q["hash"], F.lit(False))

            found = F.filter(ps, lambda p, i: same(p, F.get(ps, i + 1)) | same(p, F.get(ps, i - 1)))
            return let(F.transform(found, lambda p: p["at"]), lambda at: F.size(F.array_distinct(F.concat(
                at, F.transform(at, lambda p: p + 1), F.transform(at, lambda p: p + 2)))))

        return let(placed, twice)

    return F.when(F.size(hashes) < 4, 0).otherwise(let(windows, covered)).cast("bigint")


def count_ngrams(texts: DataFrame) -> dict[int, tuple[int, int]]:
    """(count in all texts, count in trusted texts) per bucket, of rows (text, trusted)."""
    buckets = let(word_hashes(words(F.coalesce("text", F.lit("")))), ngram_buckets)
    return {r["b"]: (r["n"], r["t"]) for r in texts.select(
        F.col("trusted").cast("int").alias("t"), F.explode(buckets).alias("b")
    ).groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("t")).collect()}


def log_ratios(counts: dict[int, tuple[int, int]], smoothing: float = 1.0) -> list[float]:
    """Log of trusted over corpus share, per bucket; 0 everywhere if nothing is trusted."""
    corpus = sum(n for n, _ in counts.values()) + smoothing * BUCKETS
    trusted = sum(t for _, t in counts.values())
    if not trusted:
        return [0.0] * BUCKETS
    trusted += smoothing * BUCKETS
    return [math.log((t + smoothing) / trusted * corpus / (n + smoothing))
            for n, t in (counts.get(b, (0, 0)) for b in range(BUCKETS))]


def mean_ratio(hashes: Column, ratios: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{r:.4g}" for r in ratios)), ",").cast("array<double>")
    return let(ngram_buckets(hashes), lambda bs: F.aggregate(
        bs, F.lit(0.0), lambda acc, b: acc + F.get(table, b)) / F.greatest(F.size(bs), F.lit(1)))


def verdict(text: Column, ratios: list[float], threshold: float = THRESHOLD) -> Column:
    """Rule counts and verdict of a text as a struct.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    ratio. A NULL text has no words, so it fails the base rules like an empty one.
    """
    def lines(whole: Column) -> Column:
        worded = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return let(worded, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint")

    def counted(whole: Column, ws: Column, hashes: Column) -> Column:
        return F.struct(
            F.size(ws).cast("bigint").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(whole, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            lines(whole).alias("n_dup_lines"), repeated_words(hashes).alias("n_repeat_words"),
            mean_ratio(hashes, ratios).alias("ratio"))

    def judged(c: Column) -> Column:
        failed = (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
        return F.struct(
            *[c[n] for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                             "n_repeat_words")],
            failed.alias("base_failed"), (~failed & (c["ratio"] >= threshold)).alias("kept"),
            c["ratio"])

    whole = F.coalesce(text, F.lit(""))
    return let(let(words(whole), lambda ws: let(
        word_hashes(ws), lambda hs: counted(whole, ws, hs))), judged)


def judge(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Rule counts and verdict, as of ``verdict``, for every row of (doc_id, text)."""
    return docs.select("doc_id", verdict(F.col("text"), ratios, threshold).alias("v")).select(
        "doc_id", "v.*")


def keep_good(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text is kept, with all their columns."""
    return docs.filter(verdict(F.col("text"), ratios, threshold)["kept"])
