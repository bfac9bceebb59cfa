"""Approximate jobs against exact answers computed directly."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabulon.operators.sketches import bernoulli_sample, heavy_hitters
from tabulon.plans import estimates as e
from tabulon.sources.tables import orders, people


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_customers_within_five_percent(spark, root):
    approx = {r[0]: r[1] for r in e.approx_distinct_customers(spark, root).collect()}
    exact = {r[0]: r[1] for r in orders(spark, root).groupBy("country")
             .agg(F.countDistinct("customer_name")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n == 0:
            assert approx[k] == 0
        else:
            assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_salary_quantiles_hit_their_rank_window(spark, root):
    got = {r["department"]: r for r in e.approx_salary_quantiles(spark, root).collect()}
    pdf = people(spark, root).select("department", "salary").toPandas()
    for dept, rows in pdf.groupby("department", dropna=False):
        key = None if (isinstance(dept, float) and math.isnan(dept)) else dept
        vals = np.sort(rows["salary"].dropna().to_numpy())
        r = got[key]
        if len(vals) == 0:
            assert r["p25"] is None and r["p90"] is None
            continue
        n = len(vals)
        out = [r["p25"], r["p50"], r["p75"], r["p90"]]
        assert out == sorted(out)
        for q, v in zip([0.25, 0.5, 0.75, 0.9], out):
            target = max(1, math.ceil(q * n))
            lo = np.searchsorted(vals, v, "left") + 1
            hi = np.searchsorted(vals, v, "right")
            assert lo <= hi, "value is not a salary of the group"
            assert lo <= target + 0.01 * n and hi >= target - 0.01 * n, (key, q, v)


def test_top_customers_report_exactly_the_frequent_names(spark, root):
    df = orders(spark, root)
    n = df.count()
    exact = {r[0]: r[1] for r in df.where(F.col("customer_name").isNotNull())
             .groupBy("customer_name").count().collect()}
    got = e.approx_top_customers(spark, root).collect()
    names = {r[0]: r[1] for r in got}
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in names
        if c < 0.005 * n:
            assert name not in names
    for name, c in names.items():
        assert abs(c - exact[name]) <= 0.001 * n
    assert [r[1] for r in got] == sorted((r[1] for r in got), reverse=True)


def test_heavy_hitters_with_few_counters_keep_error_bound(spark):
    # One hot value among many rare ones, spread over several tasks.
    rows = [("hot",)] * 3000 + [(f"v{i % 700}",) for i in range(7000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "name string").repartition(6)
    got = {r[0]: r[1] for r in heavy_hitters(df, "name", share=0.05, k=50, out="c").collect()}
    assert set(got) == {"hot"}
    assert 3000 - 10050 / 51 <= got["hot"] <= 3000


def test_sample_is_repeatable_and_sized(spark, root):
    df = orders(spark, root)
    n = df.count()
    a = sorted(r[0] for r in bernoulli_sample(df, 0.01, 42).select("id").collect())
    b = sorted(r[0] for r in bernoulli_sample(df.repartition(3), 0.01, 42).select("id").collect())
    c = sorted(r[0] for r in bernoulli_sample(df, 0.01, 43).select("id").collect())
    assert a == b
    assert a != c
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert len(set(a)) == len(a)
