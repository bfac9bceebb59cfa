"""Line deduplication, the conversation trie and whitening against plain Python.

All texts, turns and vectors here are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import jobs
from tabulon.llm.conversation_trie import prefix_trie
from tabulon.llm.line_dedup import LineRuns, drop_repeated_lines, line_hash
from tabulon.llm.whitening import leading_components, whiten

SPACES = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def deduplicated(docs, min_docs=3, min_chars=20):
    """{(doc_id, text): (lines, dropped, kept text)} by the definition."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key(x)]) < min_docs
                or doc_id == max(holders[key(x)])]
        out[doc_id, text] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def test_lines_match_the_definition(spark):
    rng = random.Random(5)
    pool = [f"line {i} of text that documents share" for i in range(40)]
    pool += ["short", "", "  ", "é" * 19, "é" * 20, "ÉCOLE NORMALE SUPÉRIEURE", "École normale supérieure"]

    def vary(line):
        return rng.choice(["", " ", "\t\r"]) + rng.choice([line, line.upper()]) + rng.choice(["", "\x0b"])

    docs = [(i * 7, "\n".join(vary(rng.choice(pool)) for _ in range(rng.randrange(30))))
            for i in range(120)]
    docs += [(1000 + i, "a licence line in a third of all documents\nown line number " + str(i))
             for i in range(60)]
    docs += [(7, "another text\n" + pool[0]), docs[3], (None, pool[0]), (None, None), (2000, None),
             (2001, "\n\n"), (2002, "\n".join(pool * 500))]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("line", F.lit("x")) \
        .withColumn("n_lines", F.lit("old"))
    got = drop_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    rows, want = got.collect(), deduplicated(docs)
    assert len(rows) == len(docs)
    assert sorted((r["doc_id"] or -1, r["n_lines"], r["n_dropped"], r["text"] or "") for r in rows) == \
        sorted((d or -1, *want[d, t]) for d, t in docs)
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_a_line_store_goes_on_after_it_is_opened_again(spark, tmp_path):
    def batch(ids, text):
        return spark.createDataFrame([(i, text) for i in ids], "doc_id long, text string").select(
            "doc_id", line_hash(F.col("text")).alias("line"))

    for n in range(9):
        LineRuns(spark, str(tmp_path), 3).add(batch([n], "twice" if n in (2, 7) else "often"))
    store = LineRuns(spark, str(tmp_path), 3)
    assert sorted(level for level, _ in store.runs) == [0, 1, 1]
    assert [r["last"] for r in store.repeated().collect()] == [8]


def trie(told):
    """Rows of the trie of {conv_id: [(role, text), ...]} by the definition."""
    members = defaultdict(list)
    for c, turns in told.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[k] for k in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), *totals[n],
                   sha(",".join(str(c) for c in sorted(m) if len(told[c]) == len(n))))
                  for n, m in members.items())


@pytest.mark.parametrize("seed", range(2))
def test_trie_matches_the_definition(spark, seed):
    rng = random.Random(seed)
    told = {c: [(rng.choice("ua"), rng.choice(["é", "", "yes", "no"])) for _ in range(rng.randrange(7))]
            for c in range(-20, 150)}
    deep = [("u", str(i)) for i in range(300)]
    told |= {500: deep, 501: deep[:170] + [("a", "end")], 502: deep, 9000: deep[:299]}
    told |= {c: [("u", "hello")] for c in range(10_000, 10_300)}
    rows = [(c, i if i else None, r, t or None) for c, turns in told.items()
            for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "x")],
                                  "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    got = [tuple(-1 if x is None else x for x in r) for r in prefix_trie(turns, ids).collect()]
    assert sorted(got) == trie(told)


def test_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0
    alone = spark.createDataFrame([(4,), (4,)], "conv_id long")
    assert [tuple(r)[:6] for r in prefix_trie(turns, alone).collect()] == [(4, 0, None, 1, 0, 1)]


def check_whitened(rows, vectors, ids):
    x = np.array(vectors, np.int64)
    n = len(x)
    centred = x - x.sum(axis=0) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    for r in rows:
        k = r["component"] - 1
        row = ids.index(r["vec_id"])
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(s)) ** 2
                                                     for a, s in zip(x[row], x.sum(axis=0), strict=True))
        assert abs(r["whitened"]) == pytest.approx(
            abs(centred[row] @ axes[:, k] / np.sqrt(values[k])), abs=1e-7)
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_whitening_matches_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 40)) * np.linspace(60, 40, 40)).astype(np.int64) + 100_000
    ids = list(range(300))
    df = spark.createDataFrame([*zip(ids, vectors.tolist(), strict=True), (900, [1, 2]), (901, []),
                                (902, None)], "vec_id long, vector array<long>")
    rows = whiten(df.repartition(5)).collect()
    assert len(rows) == 300 * 8
    check_whitened(rows, vectors, ids)


def test_whitening_of_few_or_equal_vectors(spark):
    def white(rows):
        return whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect()

    assert white([]) == [] and white([(1, [5, 5]), (2, [5, 5])]) == []
    two = white([(1, [0, 3, 7]), (2, [4, 3, 7])])
    assert sorted((r["component"], abs(r["whitened"])) for r in two) == [(1, 1.0), (1, 1.0)]
    with pytest.raises(Exception, match="63 bits"):
        white([(1, [0]), (2, [2 ** 40])])


def test_components_of_a_wide_flat_spectrum():
    rng = np.random.default_rng(8)
    axes = np.linalg.qr(rng.standard_normal((120, 120)))[0]
    spectrum = np.r_[np.linspace(1.2, 1.1, 8), np.linspace(1.09, 0.9, 112)]
    matrix = (axes * spectrum) @ axes.T
    passes = []
    values, found = leading_components(lambda q: passes.append(1) or matrix @ q, 120, 8)
    assert np.allclose(values, spectrum[:8], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(found * axes[:, :8], axis=0)), 1, atol=1e-9)
    assert len(passes) < 150


def test_lines_of_the_stored_documents(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = [tuple(r) for r in jobs.table(spark, root, "documents").select("doc_id", "text").collect()]
    want = deduplicated(docs)
    got = jobs.deduplicated_lines(spark, root).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        (d, want[d, t][0], want[d, t][1], sha(want[d, t][2])) for d, t in docs)
