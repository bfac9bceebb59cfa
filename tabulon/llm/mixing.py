"""Mixing documents to target weights, with soft membership in domains.

A classifier over hashed words, learned from a labelled table, gives every document a share in each
domain. Projected-gradient least squares then finds how often to use each document so that the
expected tokens of all domains meet their targets. A document's rate depends only on its shares, so
documents with equal shares are added up first and each step is a small aggregate over those cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.columns import let
from tabulon.llm.quality_rules import word_hashes, words
from tabulon.session import work_dir

BUCKETS = 1 << 12
#: Turns the mean log-likelihood per word into shares; higher is harder.
SHARPNESS = 20.0
#: Shares are multiples of this.
GRAIN = 0.01


def buckets(text: Column) -> Column:
    return F.transform(word_hashes(words(F.coalesce(text, F.lit("")))),
                       lambda h: h.bitwiseAND(BUCKETS - 1).cast("int"))


def fit_domains(labelled: DataFrame, domains: list[str]) -> list[list[float]]:
    """Log probability of each word bucket in each domain, from rows (text, domain).

    Rows of other domains are left out. A domain without rows is uniform.
    """
    counts = {(r["domain"], r["b"]): r["count"] for r in labelled.filter(
        F.col("domain").isin(domains)).select("domain", F.explode(buckets(F.col("text"))).alias("b"))
        .groupBy("domain", "b").count().collect()}
    tables = []
    for domain in domains:
        own = [counts.get((domain, b), 0) + 0.5 for b in range(BUCKETS)]
        total = sum(own)
        tables.append([math.log(n / total) for n in own])
    return tables


def shares(found: Column, tables: list[list[float]]) -> Column:
    """Share of each domain in a text's word buckets, in steps of GRAIN; even without words."""
    def mean(bs: Column, table: list[float]) -> Column:
        values = F.split(F.lit(",".join(f"{v:.5g}" for v in table)), ",").cast("array<double>")
        return F.aggregate(bs, F.lit(0.0), lambda acc, b: acc + F.get(values, b)) / F.greatest(
            F.size(bs), F.lit(1))

    def softmax(means: Column) -> Column:
        top = F.array_max(means)
        parts = F.transform(means, lambda m: F.exp(SHARPNESS * (m - top)))
        return let(parts, lambda ps: F.transform(ps, lambda p: F.round(
            p / F.aggregate(ps, F.lit(0.0), lambda acc, x: acc + x) / GRAIN) * GRAIN))

    return let(F.array(*[mean(found, t) for t in tables]), lambda means: let(means, softmax))


def fit_rates(cells: DataFrame, targets: list[float], least: float = 0.0,
              steps: int = 40) -> list[list[float]]:
    """Gradient steps that lead to the best rates for cells (shares, tokens).

    Minimises the squared relative distance between expected and wanted domain tokens over rates
    of at least ``least``, starting from rate 1. The wanted total is that of the corpus, or with
    a positive ``least`` the smallest total that can meet all targets. Returns one correction per
    domain and step; ``rate`` turns them into a document's rate.
    """
    width, history = len(targets), []
    even = [t / sum(targets) for t in targets]

    def expected(corrections: list[list[float]]) -> list[float]:
        weighted = F.col("tokens") * rate(F.col("shares"), corrections, least)
        row = cells.agg(*[F.sum(weighted * F.col("shares")[d]) for d in range(width)]).first()
        return [v or 0.0 for v in row]

    held = expected([])
    total = max([sum(held), *(least * h / e for h, e in zip(held, even, strict=True) if e)])
    if not total:
        return []
    now = held
    for _ in range(steps):
        gaps = [(e * total - n) / max(h, 1e-9 * total)
                for e, n, h in zip(even, now, held, strict=True)]
        if max(abs(e * total - n) for e, n in zip(even, now, strict=True)) < 1e-4 * total:
            break
        history.append([max(-100.0, min(100.0, g)) for g in gaps])
        now = expected(history)
    return history


def rate(membership: Column, corrections: list[list[float]], least: float = 0.0) -> Column:
    """Rate of a document: the corrections weighted by its shares, kept at ``least`` or above."""
    if not corrections:
        return F.lit(1.0)
    rows = F.transform(F.split(F.lit(";".join(",".join(f"{g:.9g}" for g in gaps)
                                              for gaps in corrections)), ";"),
                       lambda r: F.split(r, ",").cast("array<double>"))
    return F.aggregate(rows, F.lit(1.0), lambda r, gaps: F.greatest(F.lit(float(least)), r + (
        F.aggregate(F.zip_with(membership, gaps, lambda p, g: p * g), F.lit(0.0),
                    lambda acc, x: acc + x))))


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                   least: float = 0.0) -> DataFrame:
    """(doc_id, n_tokens, domain, shares, rate, copies) for every row of (doc_id, text).

    ``labelled`` holds (text, domain), a bounded sample; ``targets`` the wanted share of tokens
    per domain. Tokens are words. ``copies`` is the rate rounded up or down by a hash of the
    doc_id, so that copies add up to the rates; it is how often to use the document. Texts without
    words count nothing and belong evenly to all domains.
    """
    work_dir(docs.sparkSession)
    domains = sorted(targets)
    tables = fit_domains(labelled, domains)
    found = docs.select("doc_id", let(buckets(F.col("text")), lambda bs: F.struct(
        F.size(bs).cast("bigint").alias("n_tokens"), shares(bs, tables).alias("shares"))).alias("m")
    ).select("doc_id", "m.*").checkpoint()
    cells = found.groupBy("shares").agg(F.sum("n_tokens").cast("double").alias("tokens")).checkpoint()
    corrections = fit_rates(cells, [targets[d] for d in domains], least)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    names = F.array(*[F.lit(d) for d in domains])
    return found.select(
        "doc_id", "n_tokens",
        names[F.array_position("shares", F.array_max("shares")).cast("int") - 1].alias("domain"),
        "shares", rate(F.col("shares"), corrections, least).alias("rate")).withColumn(
        "copies", F.floor(F.col("rate") + F.coalesce(draw, F.lit(0.0))).cast("int"))


def repeat_rows(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """Each row of ``docs`` as often as ``mixed`` (doc_id, copies) says; once if it does not."""
    uses = mixed.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("copies").alias("copies"))
    times = F.array_repeat(F.lit(0), F.coalesce(uses["copies"], F.lit(1)))
    rows = docs.join(uses, docs["doc_id"] == uses["doc_id"], "left")
    return rows.select(*[docs[c] for c in docs.columns], F.explode(times)).select(
        *[docs[c] for c in docs.columns])
