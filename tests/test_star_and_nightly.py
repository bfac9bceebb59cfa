"""The star schema's round trip and lasting numbers, and the nightly refresh over several nights."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tabulon.plans import nightly
from tabulon.plans.pay import pooled_means
from tabulon.session import fresh_dir

from .compare import check, duck


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def night(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    stored = nightly.OrdersWithReport(spark, f"nightly_{uuid.uuid4().hex[:8]}", fresh_dir(spark, "nightly_test"))
    return stored, *(spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("orders_big", "orders_changes")), root


def test_changes_over_several_nights_lead_to_one_result(night):
    stored, source, changes, root = night
    half = changes.approxQuantile("change_id", [0.5], 0)[0]
    for part in (changes.where(F.col("change_id") <= half), changes.where(F.col("change_id") > half), changes):
        stored.refresh(source, part)
    table, report = stored.published()
    check(table, duck(root), nightly.ORDERS_SNAPSHOT_MERGE_SQL)
    check(report, duck(root), nightly.ORDERS_NIGHTLY_REFRESH_SQL)


def test_a_report_that_does_not_add_up_is_not_published(night, monkeypatch):
    stored, source, changes, _ = night
    stored.refresh(source, changes.limit(0))
    before = [rows(df) for df in stored.published()]
    right = nightly.monthly_revenue_by_category
    monkeypatch.setattr(nightly, "monthly_revenue_by_category", lambda spark, root: right(spark, root).limit(3))
    with pytest.raises(nightly.ReportError):
        stored.refresh(source, changes)
    assert [rows(df) for df in stored.published()] == before


def test_small_groups_are_pooled(spark):
    # Staff made up for this test: (department, country, persons).
    groups = [("a", "x", 9), ("a", "y", 5), ("a", "z", 5), ("a", "small", 1), ("b", "x", 3), ("b", "y", 2),
              ("c", "x", 4), (" D", "X ", 3), ("d", "x", 3), (None, "x", 9), ("e", None, 9)]
    staff = [(i, f"n{g}_{i}", None, None, d, 100 + i, c) for g, (d, c, n) in enumerate(groups) for i in range(n)]
    df = spark.createDataFrame(staff + staff[:3], "id long, first_name string, last_name string, gender string, "
                                                  "department string, salary int, country string")
    got = sorted((r[0], r[1] or "", r[2]) for r in pooled_means(df).collect())
    assert got == [("a", "", 6), ("a", "x", 9), ("a", "z", 5), ("b", "", 5), ("d", "x", 6)]
