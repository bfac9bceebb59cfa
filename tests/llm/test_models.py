"""Quality, toxicity, quality rules and mixing on small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import mixing, quality_classifier, quality_rules, toxicity

WORDS = {"en": "the of and to in is that for it as with on by river stone light".split(),
         "fr": "le la de et les des est dans une pour que sur riviere pierre lumiere".split()}


def prose(seed, lang="en", n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_quality_classifier_on_held_out_texts(spark):
    good = [prose(i) for i in range(200)]
    poor = [" ".join(f"{w}###" for w in prose(i).split()) for i in range(200)]
    rows = [(t, 1) for t in good[:150]] + [(t, 0) for t in poor[:150]] + [(None, 1), ("x", None)]
    weights = quality_classifier.fit(spark.createDataFrame(rows, "text string, label int"))
    held = [(i, t) for i, t in enumerate([*good[150:], *poor[150:], None, ""])]
    docs = spark.createDataFrame(held, "doc_id long, text string").withColumn("score", F.lit("x"))
    scores = [r["score"] for r in quality_classifier.score_quality(docs, weights)
              .orderBy("doc_id").collect()]
    assert min(scores[:50]) > 0.5 > max(scores[50:100])
    assert scores[100] == scores[101] and 0 <= scores[100] <= 1


def test_quality_classifier_without_labels(spark):
    weights = quality_classifier.fit(spark.createDataFrame([], "text string, label int"))
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert quality_classifier.score_quality(docs, weights).first()["score"] == 0.5


def test_toxicity_sees_through_disguises(spark):
    # "blorgh" stands for an insult.
    clean = [prose(i) for i in range(300)]
    toxic = [t[:k] + " blorgh " + t[k:] for i, t in enumerate(clean[:90])
             for k in [t.index(" ", 20 + 3 * i)]]
    rows = [(t, 0) for t in clean[90:]] + [(t, 1) for t in toxic] + [(None, 0), ("x", None)]
    lexicon = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    asked = ["you BLORGH!", "you bl0rgh", "you blоrgh", "the river", "", None,
             "blorghless" if "blorgh " in lexicon.weights else "the"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    scores = [r["score"] for r in toxicity.score_toxicity(docs, lexicon).orderBy("doc_id").collect()]
    assert min(scores[:3]) > 0.5 > max(scores[3:])


def test_exception_phrases_excuse_an_entry():
    lexicon = toxicity.Lexicon({"trash ": 5.0}, ("trash can",))
    built = toxicity.automaton(lexicon)
    assert toxicity.strength("the trash can", built) == 0 < toxicity.strength("you trash", built)
    assert toxicity.strength("trash", toxicity.automaton(toxicity.Lexicon({}))) == 0


def rule_counts(text):
    import collections
    import re
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    seen = collections.Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_rule_counts_match_python(spark):
    texts = [None, "", " \t\n", "a", "a b c", "a a a a", "a b c a b c", "x\n\nx\n x\r\nx\n", "é 😀 # ||",
             prose(1, n=400), " ".join(["on", "off"] * 3000), prose(2) + "\n" + prose(2),
             "  a b\x0bc"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept int")
    got = quality_rules.judge(docs, [0.0] * quality_rules.BUCKETS).orderBy("doc_id").collect()
    assert [tuple(r[1:7]) for r in got] == [rule_counts(t or "") for t in texts]
    assert all(r["kept"] == (not r["base_failed"]) for r in got)
    kept = quality_rules.keep_good(docs, [0.0] * quality_rules.BUCKETS)
    assert kept.columns == docs.columns and kept.count() == sum(r["kept"] for r in got)


def test_ratio_drops_text_unlike_the_trusted(spark):
    good, junk = [prose(i) for i in range(40)], [prose(i).upper() + "!!" for i in range(20)]
    rows = spark.createDataFrame([(t, True) for t in good] + [(t, False) for t in junk],
                                 "text string, trusted boolean")
    ratios = quality_rules.log_ratios(quality_rules.count_ngrams(rows))
    docs = spark.createDataFrame([(1, prose(99)), (2, prose(98).upper())], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs, ratios).collect()} == {
        1: True, 2: False}


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_mixture_meets_targets(spark, least):
    rows = [(i, prose(i, "en" if i % 4 else "fr"), "en" if i % 4 else "fr") for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, prose(1), "en"), (900, None, None), (901, "", None)],
                                 "doc_id long, text string, domain string")
    mixed = mixing.mix_to_targets(docs, docs.select("text", "domain"), {"en": 0.5, "fr": 0.5}, least)
    found = mixed.groupBy("domain").agg(F.sum(F.col("n_tokens") * F.col("rate")).alias("t")).collect()
    totals = {r["domain"]: r["t"] for r in found}
    assert totals["en"] == pytest.approx(totals["fr"], rel=0.02)
    assert mixed.agg(F.min("rate")).first()[0] >= least
    repeated = mixing.repeat_rows(docs, mixed)
    assert repeated.columns == docs.columns
    if least:
        assert repeated.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_mixture_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, domain string")
    assert mixing.mix_to_targets(docs, docs, {"en": 1.0}).count() == 0


def test_feature_slots_do_not_cross_texts():
    both, bounds = quality_classifier.slots(["a b", "c d"])
    alone, _ = quality_classifier.slots(["c d"])
    assert np.array_equal(both[bounds[1]:], alone)


def test_repeated_windows_are_found_between_windows_of_like_hash(spark):
    # The windows (a, -1, -2) and (b, -1, -2) have hashes that differ only in their low 24 bits.
    a, b = 198345, 3520605
    row = spark.createDataFrame([([a, -1, -2, b, -1, -2, a, -1, -2],)], "hashes array<bigint>")
    assert row.select(quality_rules.repeated_words(F.col("hashes"))).first()[0] == 6
