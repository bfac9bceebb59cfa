"""Small hand-computed cases for the operators, with NULLs, ties and repeated rows."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tabulon.functions.money import revenue_sum
from tabulon.functions.rounding import mean_rounded
from tabulon.operators.changes import winning_changes
from tabulon.operators.duplicates import copy_groups, copy_members, keep_first_copy, key_violations
from tabulon.operators.snapshots import advance, as_state, visible
from tabulon.operators.topk import top_per_group, top_rows


def test_top_rows_tie_goes_to_smaller_id_and_null_last(spark):
    df = spark.createDataFrame([(3, 9), (1, 9), (2, 5), (4, None)], "id long, salary int")
    order = [F.col("salary").desc_nulls_last(), F.col("id").asc()]
    assert [r.id for r in top_rows(df, order, 1).collect()] == [1]
    assert [r.id for r in top_rows(df, order, 4).collect()] == [1, 3, 2, 4]


def test_top_per_group_ranks_within_each_group(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 7), ("a", 3, 7), ("a", 4, 1), ("b", 5, None),
                                (None, 6, 3)], "d string, id long, s int")
    got = top_per_group(df, ["d"], [F.col("s").desc_nulls_last(), F.col("id").asc()], 3)
    assert sorted((r.d or "", r.rank, r.id) for r in got.collect()) == [
        ("", 1, 6), ("a", 1, 2), ("a", 2, 3), ("a", 3, 1), ("b", 1, 5)]


def test_exact_money(spark):
    df = spark.createDataFrame([("x", Decimal("0.10"), 3), ("x", Decimal("0.20"), 1), ("x", None, 2),
                                ("y", Decimal("1.00"), None)],
                               "c string, price_per_unit decimal(10,2), quantity int")
    got = dict(df.groupBy("c").agg(revenue_sum().alias("r")).collect())
    assert got == {"x": Decimal("0.50"), "y": None}


@pytest.mark.parametrize("total,count,want", [(17030113, 200, 85150.57), (-3, 2, -1.5),
                                               (1, 3, 0.33), (2, 3, 0.67), (-2, 3, -0.67),
                                               (1005, 1000, 1.01), (5, 0, None)])
def test_mean_rounded_halves_away_from_zero(spark, total, count, want):
    df = spark.createDataFrame([(total, count)], "s long, c long")
    assert df.select(mean_rounded(F.col("s"), F.col("c"))).first()[0] == want


def test_key_violations_report_repeats_and_null(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k long")
    assert sorted((r.k or 0, r.occurrences) for r in key_violations(df, "k").collect()) == [(0, 1), (1, 2)]


def test_copies_keep_first_and_list_ids(spark):
    df = spark.createDataFrame([(5, "a", None), (2, "a", None), (9, "a", None), (3, "b", 1), (4, "B", 1)],
                               "id long, n string, v int")
    kept = sorted(tuple(r) for r in keep_first_copy(df, ["n", "v"]).collect())
    assert kept == [(2, "a", None), (3, "b", 1), (4, "B", 1)]
    groups = [tuple(r) for r in copy_groups(df, ["n", "v"]).collect()]
    assert groups == [("a", None, 3, 2, [2, 5, 9])]


def _changes(spark, rows):
    """A change feed of made-up rows."""
    return spark.createDataFrame(rows, "change_id long, person_id long, op string, changed_at timestamp, "
                                       "name string")


T0 = datetime.datetime(2025, 1, 1)


def test_latest_change_wins_ties_to_larger_number(spark):
    ch = _changes(spark, [(1, 7, "U", T0, "a"), (2, 7, "U", T0, "b"), (3, 7, "U", T0 - datetime.timedelta(1), "c"),
                          (2, 7, "U", T0, "b")])
    won = winning_changes(ch, "person_id", ["name"]).collect()
    assert [(r.person_id, r.name, r.change_id) for r in won] == [(7, "b", 2)]


def test_snapshot_advance_is_idempotent_and_refuses_older_changes(spark):
    base = spark.createDataFrame([(1, "x"), (2, "y")], "id long, name string")
    later = T0 + datetime.timedelta(days=1)
    ch = _changes(spark, [(10, 1, "D", later, None), (11, 3, "I", T0, "new"), (12, 2, "U", T0, None)])
    state, accepted, leaving, entering = advance(as_state(base, ["name"]), ch, ["name"], "person_id")
    state = state.cache()
    assert accepted.count() == 3
    assert sorted(tuple(r) for r in visible(state, ["name"]).collect()) == [(2, None), (3, "new")]
    assert sorted(tuple(r) for r in leaving.collect()) == [(1, "x"), (2, "y")]
    again, accepted2, leaving2, entering2 = advance(state, ch, ["name"], "person_id")
    assert accepted2.count() == 0
    assert sorted(map(tuple, visible(again, ["name"]).collect())) == [(2, None), (3, "new")]
    assert leaving2.count() == 0 and entering2.count() == 0
    older = _changes(spark, [(13, 1, "U", T0, "back")])
    after = advance(state, older, ["name"], "person_id").state
    assert sorted(map(tuple, visible(after, ["name"]).collect())) == [(2, None), (3, "new")]


def test_day_windows_close_days_by_lateness(spark, tmp_path):
    from tabulon.streaming.windows import stream_daily_revenue
    landing = tmp_path / "landing"
    landing.mkdir()
    header = "file_name,line_no,received_at,customer_name,product_category,quantity,price_per_unit,order_date,country\n"
    # Made-up order lines: two days, a redelivered line, a placeholder future date, a bad price.
    lines = ["f1,2,2024-03-01T10:00:00.000000Z,A,Books,2,1.50,2024-03-01,Peru",
             "f1,2,2024-03-01T10:00:00.000000Z,A,Books,2,1.50,2024-03-01,Peru",
             "f1,3,2024-03-01T11:00:00.000000Z,B,Books,1,2.00,2024-03-01,Peru",
             "f1,4,2024-03-02T09:00:00.000000Z,C,Toys,1,5.00,2099-12-31,Peru",
             "f1,5,2024-03-02T09:00:00.000000Z,C,Toys,1,free,2024-03-02,Peru",
             "f1,6,2024-03-10T09:00:00.000000Z,D,Toys,3,1.00,2024-03-10,Peru"]
    (landing / "f1.csv").write_text(header + "\n".join(lines) + "\n", encoding="utf-8")
    out = stream_daily_revenue(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "ck"),
                               lateness="2 days")
    got = sorted((r.order_day.isoformat(), r.order_rows, str(r.total_revenue)) for r in out.collect())
    assert got == [("2024-03-01", 2, "5.00")]


def test_day_windows_keep_one_state_store_per_core(spark, tmp_path):
    from tabulon.streaming.windows import stream_daily_revenue
    landing = tmp_path / "landing"
    landing.mkdir()
    # One made-up order line.
    (landing / "f1.csv").write_text(
        "file_name,line_no,received_at,customer_name,product_category,quantity,price_per_unit,order_date,country\n"
        "f1,2,2024-03-01T10:00:00.000000Z,A,Books,2,1.50,2024-03-01,Peru\n", encoding="utf-8")
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(3 * cores))
    try:
        stream_daily_revenue(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [d for d in (tmp_path / "ck" / "state" / "0").iterdir() if d.name.isdigit()]
    assert len(stores) == cores


def test_top_rows_by_key_matches_single_pass(spark):
    from tabulon.operators.topk import top_rows_by_key
    df = spark.createDataFrame([(i, (i * 7) % 11 if i % 5 else None) for i in range(1, 60)],
                               "id long, salary int").repartition(4)
    order = [F.col("salary").desc_nulls_last(), F.col("id").asc()]
    for k in (0, 1, 7, 100):
        assert top_rows_by_key(df, order, k, "id", ["salary"]).collect() == top_rows(df, order, k).collect()


def test_band_and_range_checks_on_odd_values(spark):
    from tabulon.plans.quality import price_range_violations_of, salary_band_violations_of
    staff = spark.createDataFrame([
        (1, "Data Platform", 155000), (2, "data science", 150000), (3, None, 59999),
        (4, "Customer Success", 90001), (5, "Analytics", None), (6, "HR", 110000)],
        "id long, department string, salary int")
    got = sorted((r.id, r.band_low, r.band_high) for r in salary_band_violations_of(staff).collect())
    assert got == [(1, 80000, 150000), (2, 60000, 110000), (3, 60000, 110000), (4, 50000, 90000)]
    orders_df = spark.createDataFrame([
        (1, "Books", Decimal("80.00")), (2, "Books", Decimal("80.01")), (3, None, Decimal("9.99")),
        (4, "books", Decimal("600.00")), (5, "Toys", None), (6, "Grocery", Decimal("999999.99"))],
        "id long, product_category string, price_per_unit decimal(10,2)")
    got = sorted((r.id, str(r.range_low), str(r.range_high))
                 for r in price_range_violations_of(orders_df).collect())
    assert got == [(2, "5.00", "80.00"), (3, "10.00", "500.00"), (4, "10.00", "500.00"),
                   (6, "2.00", "100.00")]


def test_command_line_lists_and_runs_a_job(spark, data_dir, capsys):
    import os

    from tabulon.__main__ import main
    from tabulon.jobs import batch_jobs
    assert "revenue_by_category" in batch_jobs() and len(batch_jobs()) >= 50
    assert main(["--list"]) == 0
    assert "people_count" in capsys.readouterr().out


def test_priciest_per_category_ties_and_nulls(spark, tmp_path):
    from tabulon.plans.orders import priciest_item_per_category
    rows = [(3, "A", "x", 1, Decimal("5.00"), None, None), (1, "B", "x", 1, Decimal("5.00"), None, None),
            (2, "C", "x", 1, Decimal("4.00"), None, None), (4, "D", "y", 1, None, None, None),
            (5, "E", None, 1, None, None, None), (6, "F", None, 1, Decimal("0.00"), None, None)]
    df = spark.createDataFrame(rows, "id long, customer_name string, product_category string, quantity int, "
                                     "price_per_unit decimal(10,2), order_date date, country string")
    df.write.parquet(str(tmp_path / "orders_big.parquet"))
    got = sorted(tuple(r) for r in priciest_item_per_category(spark, str(tmp_path)).collect()
                 if r[0] is not None)
    nulls = [tuple(r) for r in priciest_item_per_category(spark, str(tmp_path)).collect() if r[0] is None]
    assert got == [("x", 1, Decimal("5.00"), "B"), ("y", 4, None, "D")]
    assert nulls == [(None, 6, Decimal("0.00"), "F")]


def test_copy_members_lists_every_member_of_a_hot_group(spark):
    hot = [(i, "a", None) for i in range(10, 2010)]
    rows = hot + [(1, None, None), (2, None, None), (3, "b", 1), (4, "b", 2), (5, "a", 0)]
    df = spark.createDataFrame(rows, "id long, name string, n int")
    got = {r.id: (r.first_id, r.copies) for r in copy_members(df, ["name", "n"]).collect()}
    want = {i: (10, 2000) for i in range(10, 2010)}
    want.update({1: (1, 2), 2: (1, 2)})
    assert got == want
