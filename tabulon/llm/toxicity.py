"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton over folded text.

Folding lowers case and undoes look-alike letters and digit substitutions, so ``1d10t`` reads as
``idiot``. Entries are whole words or word beginnings, learned from a bounded labelled sample:
each next entry is the one found in most toxic texts that no earlier entry explains. Phrases around
an entry that only clean texts use become exceptions. The weights found in a text are added up,
normalised by the logarithm of its length and mapped to a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = {"а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p",
               "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
               "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t"}
#: Digits and marks used in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FULL_WIDTH = {chr(0xFF41 + k): chr(97 + k) for k in range(26)}
#: White space and the remaining ASCII marks separate words; invisible joiners vanish.
GAPS = {chr(c): " " for c in range(128) if not chr(c).isalnum() and chr(c) not in SUBSTITUTES}
FOLD = str.maketrans(LOOK_ALIKES | SUBSTITUTES | FULL_WIDTH | GAPS | {"\u200b": None, "\xad": None})
STEM_SIZES = range(4, 7)


@dataclass(frozen=True)
class Lexicon:
    """Weights of entries, exception phrases, and the line from strength to log odds.

    An entry ends in a space if it is a whole word; else it is a word beginning.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 8.0
    offset: float = -3.0


def fold(text: str) -> str:
    """Folded text with a space at each end and in place of every separator."""
    return f" {text.lower().translate(FOLD)} "


def automaton(lexicon: Lexicon) -> ahocorasick.Automaton | None:
    """Matches entries at word beginnings, and exception phrases as weight NaN."""
    built = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        built.add_word(f" {entry}", (len(entry), weight))
    for phrase in lexicon.exceptions:
        built.add_word(f" {phrase} ", (len(phrase) + 1, math.nan))
    if not len(built):
        return None
    built.make_automaton()
    return built


def strength(text: str, built: ahocorasick.Automaton | None) -> float:
    """Summed weights of entries outside exception phrases, over the log of the text's length.

    Where several entries begin at one word, the heaviest counts.
    """
    if built is None or not text:
        return 0.0
    folded = fold(text)
    at, excused = {}, []
    for end, (size, weight) in built.iter(folded):
        start = end - size
        if math.isnan(weight):
            excused.append((start, end))
        else:
            at[start] = max(weight, at.get(start, 0.0))
    total = sum(w for s, w in at.items() if not any(a <= s < b for a, b in excused))
    return total / math.log2(16 + folded.count(" "))


def entries(folded: str) -> set[str]:
    """All words of a folded text and their beginnings that could become entries."""
    found = set()
    for word in set(folded.split()):
        if len(word) > 2:
            found.add(word + " ")
        found.update(word[:k] for k in STEM_SIZES if k <= len(word))
    return found


def learn(texts: list[str], toxic: np.ndarray, support: int = 3, purity: float = 3.5,
          common: float = 0.01) -> Lexicon:
    """Learn a lexicon from labelled texts.

    ``support`` is the number of otherwise unexplained toxic texts an entry needs, ``purity``
    its least log odds. Whole words in a share ``common`` of the toxic texts need not explain
    any new one.
    """
    folded = [fold(t) for t in texts]
    bad = [f for f, y in zip(folded, toxic, strict=True) if y]
    good = [f for f, y in zip(folded, toxic, strict=True) if not y]
    holders = defaultdict(set)
    for k, f in enumerate(bad):
        for e in entries(f):
            holders[e].add(k)
    holders = {e: h for e, h in holders.items() if len(h) >= support}
    clean = Counter(e for f in good for e in entries(f) if e in holders)
    pure = {e: w for e, h in holders.items() if (
        w := math.log((len(h) + 0.5) / (len(bad) + 1))
        - math.log((clean[e] + 0.5) / (len(good) + 1))) >= purity}
    seen_in = {e: sorted(holders[e]) for e in pure}
    weights, left, holds = {}, {e: set(seen_in[e]) for e in pure}, defaultdict(list)
    for e, held in left.items():
        for k in held:
            holds[k].append(e)
    while left:
        best = max(left, key=lambda e: (len(left[e]) * pure[e], len(e), e))
        explained = left.pop(best)
        if len(explained) < support:
            break
        if varied(best, [bad[k] for k in seen_in[best]]):
            weights[best] = pure[best]
            for k in explained:
                for e in holds[k]:
                    if e in left:
                        left[e].discard(k)
    for e in pure.keys() - weights.keys():
        if (e.endswith(" ") and len(seen_in[e]) >= max(support, common * len(bad))
                and varied(e, [bad[k] for k in seen_in[e]])):
            weights[e] = pure[e]
    lexicon = Lexicon(weights, excuses(weights, good, bad))
    built = automaton(lexicon)
    slope, offset = calibrate(np.array([strength(t, built) for t in texts]), toxic)
    return Lexicon(weights, lexicon.exceptions, slope, offset)


def varied(entry: str, holders: list[str]) -> bool:
    """Whether an entry stands in different surroundings, as it does not in copies of one text."""
    around = set()
    for f in holders:
        at = f.index(f" {entry}")
        around.add(f[max(0, at - 8):at])
    return 2 * len(around) > len(holders)


def excuses(weights: dict[str, float], good: list[str], bad: list[str]) -> tuple[str, ...]:
    """Two-word phrases holding an entry that two or more clean texts use and no toxic one."""
    if not weights:
        return ()
    entry = re.compile("|".join(f"(?<= ){re.escape(e)}" for e in sorted(weights)))

    def phrases(folded: str) -> set[str]:
        found = set()
        for m in entry.finditer(folded):
            end = folded.index(" ", m.start())
            word = folded[m.start():end]
            last = folded[:m.start()].split(" ")[-2] if m.start() > 1 else ""
            following = folded[end + 1:].split(" ", 1)[0]
            found.update(p for p in (f"{last} {word}" if last else "",
                                     f"{word} {following}" if following else "") if p)
        return found

    clean = Counter(p for f in good for p in phrases(f))
    rejected = {p for f in bad for p in phrases(f)} if clean else set()
    return tuple(sorted(p for p, n in clean.items() if n >= 2 and p not in rejected))


def calibrate(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a ridge logistic regression of labels on strengths."""
    if not len(x):
        return 8.0, -3.0
    design, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    ridge = np.diag([0.01, 0.01])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p) + 1e-9)[:, None]) + ridge
        w -= np.clip(np.linalg.solve(hessian, design.T @ (p - y) + ridge @ w), -3, 3)
    return float(max(w[0], 0.0)), float(w[1])


def fit(labelled: DataFrame) -> Lexicon:
    """Learn from rows (text, label 0 or 1), a bounded sample, in one task.

    Rows with a NULL label are left out. Without rows the lexicon is empty.
    """
    def one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["text", "label"])
        found = learn(list(rows["text"]), rows["label"].to_numpy())
        return pd.DataFrame({"weights": [found.weights], "exceptions": [list(found.exceptions)],
                             "slope": [found.slope], "offset": [found.offset]})

    rows = labelled.filter(F.col("label").isNotNull()).select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    found = rows.groupBy(F.lit(0).alias("all")).applyInPandas(
        one, "weights map<string,double>, exceptions array<string>, slope double, offset double"
    ).collect()
    return Lexicon(found[0][0], tuple(found[0][1]), *found[0][2:]) if found else Lexicon({})


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) for every row of (doc_id, text): the probability that it is toxic.

    A NULL or empty text scores as one without any entry.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = automaton(lexicon)
        for batch in batches:
            found = np.array([strength(t.as_py() or "", built) for t in batch.column("text")], float)
            odds = np.clip(lexicon.slope * found + lexicon.offset, -30, 30)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))],
                names=["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "score double")
