"""Near duplicates, top-k search, BPE and the token store against brute force and round trips."""

import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulon.llm import bpe, near_duplicates, token_store, topk_search
from tabulon.llm.components import components


def test_near_duplicates_find_all_links(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(150)) for _ in range(60)]
    for base in texts[:15]:
        for _ in range(6):
            words = base.split()
            words[rng.randrange(150)] = "changed"
            texts.append(" ".join(words))
    texts += texts[:10] + ["one two", "one two", "two one", None, "", "", " "]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([*rows, (None, "one two")], "doc_id long, text string")
    docs = docs.withColumn("class_id", F.lit("x"))
    found = near_duplicates.near_duplicate_classes(docs)
    got = {r["doc_id"]: r["class_id"] for r in found.collect()}

    def bag(text):
        w = (text or "").split()
        return Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter()

    bags, expected = [bag(t) for t in texts], {}
    for i, a in enumerate(bags):
        near = [expected[j] for j in range(i) if a and sum((a & bags[j]).values())
                >= 0.8 * sum((a | bags[j]).values())]
        expected[i] = min(near, default=i)
    assert got == expected
    kept = near_duplicates.keep_first(docs, found)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(expected.values())) + 1


def test_copies_alike_only_through_their_original(spark):
    rng = random.Random(4)
    original = [f"w{rng.randrange(5000)}" for _ in range(300)]
    texts = []
    for i in range(1000):
        words = list(original)
        for k in range(5):
            words[60 * k + rng.randrange(5, 55)] = f"edit{i}x{k}"
        texts.append(" ".join(words))
    texts.insert(500, " ".join(original))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = near_duplicates.near_duplicate_classes(docs)
    assert [tuple(r) for r in classes.groupBy("class_id").count().collect()] == [(0, 1001)]


def test_every_similar_pair_of_a_bucket_links_its_classes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    rng = np.random.default_rng(6)
    bases = [rng.integers(0, 1 << 60, 60, np.uint64) for _ in range(6)]
    held = []
    for i in range(90):
        base = bases[i % 6].copy()
        base[rng.choice(60, rng.integers(0, 12), replace=False)] += np.uint64(8 * i + 8)
        held.append(np.unique(base[:rng.integers(45, 61)]))
    classes = [i if i % 6 else i % 12 for i in range(90)]
    members = spark.createDataFrame([(0, 1, i, c, len(held[i])) for i, c in enumerate(classes)],
                                    "band int, hash long, text_id long, class long, size long")
    cells = {}
    for r in near_duplicates.blocks(members, near_duplicates.open_buckets(members)).collect():
        cells.setdefault((r["low"], r["high"]), []).append((r["text_id"], r["side"]))
    assert len(cells) > 100

    def joined(edges):
        label = list(classes)
        for a, b in edges:
            label = [label[a] if x == label[b] else x for x in label]
        return {tuple(i for i in range(90) if label[i] == x) for x in label}

    found = []
    for cell in cells.values():
        ids, side = zip(*cell, strict=True)
        found += [(ids[i], ids[j]) for i, j in near_duplicates.class_links(
            [held[i] for i in ids], np.array([classes[i] for i in ids]), np.array(side), 0.8)]
    alike = [(i, j) for i in range(90) for j in range(i)
             if near_duplicates.similarity(held[i], held[j]) >= 0.8]
    assert joined(found) == joined(alike) != joined([])


def test_near_duplicates_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (9, 7), (5, 5)]
    got = {r["id"]: r["component"] for r in components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 3: 3, 7: 3, 9: 3}


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 12)).round(2)
    vectors[50:90] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None] * 6), (1002, [float("nan")] * 12),
           (1003, [float("inf")] * 12), (1004, [1.0, 2.0]), (None, [1.0] * 12)]
    table = topk_search.scaled(spark.createDataFrame(
        [*rows, *odd], "vec_id long, embedding array<float>").withColumn("vector", F.lit(1)))
    got = {tuple(r) for r in topk_search.top_k(
        table.filter("vec_id % 100 = 0 or vec_id = 1004"), table, 10).collect()}
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(np.int64)
    expected = set()
    for q in range(0, 900, 100):
        order = sorted((-int(whole[i] @ whole[q]), i) for i in range(900) if i != q)[:10]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(order)}
    assert got == expected


def tree():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return bpe.TreeEncoder(f.read())


def test_tree_reduction_equals_plain_encoding(monkeypatch):
    monkeypatch.setattr(bpe, "LEAF_CHARS", 40)
    monkeypatch.setattr(bpe, "LEAF_BYTES", 8)
    monkeypatch.setattr(bpe, "LEAF_IDS", 10)
    encoder, rng = tree(), random.Random(5)
    parts = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "é", "1", "22", "!", "'s", "\x1c", "中文",
             "😀", "\x00", "\r\n", "<|endoftext|>"]
    for _ in range(800):
        pool = rng.sample(parts, rng.randint(1, len(parts)))
        text = "".join(rng.choice(pool) for _ in range(rng.randint(0, 200)))
        ids = encoder.encode(text)
        assert ids.tolist() == encoder.plain.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_tokenize_keeps_every_row(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "two words", 0), (2, "x" * 50_000, 0)],
                                 "doc_id long, text string, ids int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = bpe.tokenize(docs, path).collect()
    assert sorted(bytes(r["decoded"]).decode() for r in rows) == ["", "", "two words", "x" * 50_000]


def test_token_store_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = {5: "the  odd\n spaced  text ", 1: None, 3: "", -2: "a <|endoftext|> b\n", 9: "é 中文 😀\x1c x",
             7: " leading and trailing\n\n", 8: "tab\tand   gap"}
    docs = spark.createDataFrame([*texts.items(), (5, "the same key"), (None, "left out")],
                                 "doc_id long, text string")
    folder = f"file://{tmp_path}/store"
    manifest = token_store.write_store(docs, folder, path, end_id=2).collect()
    got = sorted(tuple(r) for r in token_store.read_documents(spark, folder).collect())
    assert len(got) == 8 and [r[1] for r in got] == np.cumsum([0] + [r[2] for r in got])[:-1].tolist()
    held = {}
    for row in manifest:
        shard = token_store.Shard(row["path"])
        for key in [*texts, 4, 10 ** 12]:
            held.setdefault(key, []).extend(x.tolist() for x in shard.get(key))
    for key, text in texts.items():
        assert plain.encode(text or "", add_special_tokens=False).ids + [2] in held[key]
    assert len(held[5]) == 2 and not held[4] and not held[10 ** 12]
    shard = token_store.Shard(manifest[0]["path"])
    single = [shard.read(r).tolist() for r in range(len(shard.keys))]
    for ahead in (1, 7, 10 ** 6):
        shard = token_store.Shard(manifest[0]["path"])
        assert [shard.read(r, ahead).tolist() for r in range(len(shard.keys))] == single


def test_word_encoder_equals_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    encoder = token_store.WordEncoder(plain.to_str())
    rng = np.random.default_rng(5)
    parts = ["the", " ", " ", "  ", "\n", "\t", "\xa0", "\x1c", "!!", "###", "'s", "'", "_", "été", "中文", "12", "²",
             ",&&&", "The", "<|endoftext|>", "\r\n", "e\u0301"]
    texts = ["", " ", "one", *["".join(rng.choice(parts, rng.integers(1, 30))) for _ in range(3000)]]
    for some in (texts[:10], texts, texts[::-1]):
        found = encoder.encode(some)
        assert [ids.tolist() for ids in found] == [
            x.ids for x in plain.encode_batch(some, add_special_tokens=False)]


def test_word_encoder_knows_words_before_marks(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_store.WordEncoder(f.read())
    encoder.encode(["so yesterday was colder"])
    encoded, ids = [], encoder.ids
    monkeypatch.setattr(encoder, "ids", lambda texts: encoded.extend(texts) or ids(texts))
    encoder.encode(["so yesterday!! was### colder%,"])
    assert sorted(encoded) == ["!!", "###", "%,"]


def test_word_encoder_forgets_long_words(monkeypatch):
    monkeypatch.setattr(token_store, "REMEMBERED", 3000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        encoder = token_store.WordEncoder(f.read())
    plain = Tokenizer.from_file(path)
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("aeinrst"), 1000)) for _ in range(20)]
    for word, before in zip(words, ["so", *words], strict=False):
        text = f"so {word}!! and {before}, {word}"
        assert encoder.encode([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids
        held = [*encoder.known, *encoder.older, *encoder.first]
        assert sum(map(len, held)) < 11_000


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(2).integers(-2 ** 62, 2 ** 62, 5000)
    slots = token_store.PerfectHash.build(keys).slots(keys)
    assert sorted(slots.tolist()) == list(range(5000))
