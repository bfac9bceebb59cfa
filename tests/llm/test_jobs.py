"""The columns of the corpus jobs against plain Python and the tokenizers' own libraries."""

import base64
import hashlib
import json
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tabulon.llm import jobs
from tabulon.llm.bpe import PATTERN


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r[0]: r[1] or "" for r in jobs.table(spark, root, "documents").select("doc_id", "text").collect()}


@pytest.mark.parametrize("job, label, folds, held", [
    (jobs.document_quality, "quality", 5, 0), (jobs.document_toxicity, "toxic", 4, 2)])
def test_scores_hold_on_rows_kept_from_training(spark, data_dir, job, label, folds, held):
    folder = f"{data_dir}/sf0.01"
    rows = {r["doc_id"]: r for r in job(spark, folder).collect()}
    for doc_id, r in rows.items():
        assert r["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == held)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)
    labels = {r["doc_id"]: r[label] for r in jobs.table(spark, folder, "labels").collect()}
    right = [rows[d]["predicted"] == y for d, y in labels.items() if y is not None and rows[d]["held_out"]]
    assert len(right) > 10 and sum(right) >= 0.9 * len(right)


def test_token_digests_match_the_library(spark, root, texts):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_multi_50k.tiktoken", encoding="ascii") as f:
        ranks = {base64.b64decode(t): int(n) for t, n in (line.split() for line in f if line.strip())}
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in jobs.bpe_round_trip(spark, root).collect():
        ids = encoding.encode_ordinary(texts[r["doc_id"]])
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), sha(",".join(map(str, ids))))
        assert r["decoded_sha256"] == sha(texts[r["doc_id"]])


def test_stored_tokens_match_the_library(spark, root, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    rows, start = {r["doc_id"]: r for r in jobs.stored_tokens(spark, root).collect()}, 0
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(rows[doc_id])[:4] == (doc_id, start, len(ids), crc)
        start += len(ids)


def test_rates_meet_the_language_targets(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    mixed = jobs.source_mixture(spark, folder)
    totals = {r["domain"]: r["t"] for r in mixed.groupBy("domain").agg(
        F.sum(F.col("n_tokens") * F.col("rate")).alias("t")).collect() if r["domain"]}
    assert {k: t / sum(totals.values()) for k, t in totals.items()} == pytest.approx(
        jobs.LANGUAGE_TARGETS, abs=0.02)


@pytest.fixture(scope="module")
def odd_docs(spark, data_dir):
    """Stored documents with clashing column names and, made up for the test, repeated rows and ids,
    NULL, empty and blank texts, and a key in a text."""
    docs = jobs.table(spark, f"{data_dir}/sf0.001", "documents")
    secret = "a text with password=abcdefghijkl1234 in it " + " ".join(f"word{i}" for i in range(80))
    other = " ".join(f"other{i} thing" for i in range(80))
    made_up = [(1, secret), (1, other), (900_001, secret + " end"), (900_002, None), (900_003, ""),
               (900_004, " \n "), (None, other + " without an id"), (900_005, "x"), (900_005, "x")]
    extra = spark.createDataFrame([(d, t, "en", "web", len(t or "")) for d, t in made_up], docs.schema)
    clash = ["secrets", "spans", "trusted", "doc", "old_id", "class_id", "ids", "rate", "domain"]
    return docs.unionByName(extra).select("*", *[F.lit(f"own {c}").alias(c) for c in clash])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_documents(spark, root, odd_docs, name, stage):
    before, out = odd_docs.collect(), stage(spark, odd_docs, root)
    after = out.collect()
    assert stage(spark, odd_docs.limit(0), root).count() == 0
    if name == "bpe_encoding":
        assert len(after) == len(before) and {r["n_tokens"] == 0 for r in after if r["doc_id"] in (
            900_002, 900_003)} == {True}
        return
    assert out.columns == odd_docs.columns and {r["secrets"] for r in after} == {"own secrets"}
    rows = defaultdict(list)
    for r in after:
        rows[r["doc_id"]].append(r["text"])
    if name == "near_duplicates":
        assert any("other5" in t for t in rows[1]) and rows[900_005] == ["x"]
        assert len([t for d in (1, 900_001) for t in rows.get(d, []) if "password" in t]) == 1
        assert {900_002, 900_003, 900_004, None} <= set(rows)
    if name == "secret_scans":
        assert len(after) == len(before) and "[SECRET]" in json.dumps(rows[1])
        assert rows[900_002] == [None] and rows[900_003] == [""]
        assert not [t for ts in rows.values() for t in ts if t and "abcdefghijkl1234" in t]
    if name == "source_mixing":
        assert {r["doc_id"] for r in before} == set(rows)
