"""Document quality: logistic regression over hashed word n-grams, trained by FTRL-proximal.

Features are single words and neighbouring pairs, hashed into ``2 ** BITS`` slots and weighted by
their share of the text. A word that repeats its neighbour counts as one feature whatever the
word is. Training runs in a fixed number of shards of a bounded labelled sample, whose weights are
averaged. Scoring is one sparse dot product per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.text import chunks, hashed_words, mix, sums_per_text

BITS = 18
SHARDS = 4
#: Scales feature shares, which add up to 1, to a range that suits the learning rate.
SCALE = 20.0
_PAIR = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Rates:
    """FTRL-proximal settings: step size, its damping, and both penalties."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 4


def slots(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all texts in order, and where each text's begin.

    Every word gives two: its own, and that of the pair with the word before it.
    """
    words, bounds = hashed_words(texts)
    before = np.roll(words, 1)
    pairs = mix(before * _PAIR + words)
    pairs[words == before] = 1
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    pairs[firsts] = 2
    both = np.stack([words, pairs], axis=1).ravel()
    return (both >> np.uint64(64 - BITS)).astype(np.int64), bounds * 2


def train(texts: list[str], labels: np.ndarray, rates: Rates) -> np.ndarray:
    """Weights (the last one is the bias) after FTRL-proximal passes in the given order."""
    rows = []
    for chunk in chunks(texts):
        found, bounds = slots(chunk)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            index, count = np.unique(found[a:b], return_counts=True)
            rows.append((np.append(index, 1 << BITS),
                         np.append(count * (SCALE / max(1, b - a)), 1.0)))
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - rates.l1, 0)
        return -shrunk / ((rates.beta + np.sqrt(n)) / rates.alpha + rates.l2)

    for _ in range(rates.epochs):
        for (index, x), y in zip(rows, labels, strict=True):
            zi, ni = z[index], n[index]
            w = weights(zi, ni)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            grown = ni + g * g
            z[index] = zi + g - (np.sqrt(grown) - np.sqrt(ni)) / rates.alpha * w
            n[index] = grown
    return weights(z, n)


def fit(labelled: DataFrame, rates: Rates = Rates()) -> np.ndarray:
    """Train on rows (text, label 0 or 1), which must be a bounded sample.

    The rows are dealt to ``SHARDS`` tasks by a hash of the text, and the driver averages their
    weights. Rows with a NULL label are left out. Without rows all weights are 0.
    """
    def one(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("turn")
        w = train(list(shard["text"]), shard["label"].to_numpy(float), rates)
        return pd.DataFrame({"w": [w.astype(np.float32).tobytes()]})

    text = F.coalesce("text", F.lit(""))
    rows = labelled.filter(F.col("label").isNotNull()).select(
        text.alias("text"), F.col("label").cast("double").alias("label"),
        F.xxhash64(text, F.lit("turn")).alias("turn"))
    found = (rows.groupBy(F.pmod("turn", F.lit(SHARDS)).alias("shard"))
             .applyInPandas(one, "w binary").collect())
    if not found:
        return np.zeros((1 << BITS) + 1, np.float32)
    return np.mean([np.frombuffer(r["w"], np.float32) for r in found], axis=0)


def scores(texts: list[str], weights: np.ndarray) -> np.ndarray:
    found, bounds = slots(texts)
    share = SCALE / np.maximum(1, np.diff(bounds))
    margin = sums_per_text(weights[found], bounds) * share + float(weights[-1])
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every row of (doc_id, text): the probability of label 1.

    An empty or NULL text has the score of the bias alone. Equal texts have equal scores.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scores(c, weights) for c in chunks(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([np.empty(0), *found]))],
                names=["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "score double")
