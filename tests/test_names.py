"""Names one slip apart, against a comparison of all pairs."""

import os
import random
import unicodedata
from collections import Counter

from tabulon.plans.names import customer_name_slips, name_slips
from tabulon.sources.tables import bind


def bare(name):
    return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")


def close(a, b):
    """Whether a and b are equal or one slip apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    off = [i for i in range(len(a)) if a[i] != b[i]]
    return len(off) < 2 or (len(off) == 2 and off[1] == off[0] + 1
                            and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])


def all_pairs(counts):
    names = sorted(counts, key=lambda n: n.encode())
    plain = [bare(n) for n in names]
    return {(a, b, counts[a], counts[b]) for i, a in enumerate(names) for j, b in enumerate(names[i + 1:], i + 1)
            if abs(len(plain[i]) - len(plain[j])) < 2 and close(plain[i], plain[j])}


def test_random_words_pair_as_in_a_full_comparison(spark):
    rng = random.Random(5)
    counts = Counter("".join(rng.choice("abé́ł😀 ") for _ in range(rng.randrange(1, 6))) for _ in range(500))
    counts |= {"x" * 300: 1, "x" * 299: 2, "y": 1, "́": 3}
    got = [tuple(r) for r in name_slips(spark.createDataFrame(list(counts.items()), "name string, lines long")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == all_pairs(counts)


def test_customer_names(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    stored = spark.read.parquet(os.path.join(root, "orders_big.parquet"))
    keys = Counter(" ".join(r[0].split()).lower() for r in stored.select("customer_name").collect() if r[0])
    keys.pop("", None)
    assert {tuple(r) for r in customer_name_slips(spark, root).collect()} == all_pairs(keys)


def test_case_spaces_and_accents(spark):
    # Names made up for this test.
    names = ["Zoë Novak", " zoe  NOVAK", "zoe novak", "goran novak", "Zoran Novak", "zoarn novak", "", " ", None]
    rows = spark.createDataFrame([(n,) for n in names], "customer_name string")
    got = sorted(tuple(r) for r in customer_name_slips(spark, bind({"orders_big": rows})).collect())
    assert got == [("goran novak", "zoran novak", 1, 1), ("zoarn novak", "zoran novak", 1, 1),
                   ("zoe novak", "zoë novak", 2, 1)]
    assert customer_name_slips(spark, bind({"orders_big": rows.limit(0)})).count() == 0
