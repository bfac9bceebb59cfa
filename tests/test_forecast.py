"""The demand forecast: accuracy, independence of later rows, and small histories."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tabulon.plans.forecast import demand_forecast, forecast_lines
from tabulon.sources.tables import bind, orders

from .compare import duck

START = datetime.date(2025, 10, 1)
CATEGORY = r"lower(regexp_replace(product_category, '^\s+|\s+$', '', 'g'))"


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_beats_repeating_the_last_month(spark, data_dir, dataset):
    con = duck(f"{data_dir}/{dataset}")
    true = dict(((k, m), n) for k, m, n in con.execute(
        f"SELECT {CATEGORY}, CAST(date_trunc('month', order_date) AS DATE), COUNT(*) FROM orders_big "
        "WHERE order_date BETWEEN '2024-01-01' AND '2025-12-31' AND product_category IS NOT NULL "
        "GROUP BY 1, 2").fetchall())
    rows = demand_forecast(spark, f"{data_dir}/{dataset}").collect()
    keys = {k for k, m in true if m < START}
    assert {(r.category_key, r.month) for r in rows} == {
        (k, datetime.date(2025, m, 1)) for k in keys for m in (10, 11, 12)} and len(rows) == 3 * len(keys)
    assert all(r.forecast_lines >= 0 for r in rows)
    error = sum(abs(r.forecast_lines - true.get((r.category_key, r.month), 0)) for r in rows)
    repeated = sum(abs(true.get((r.category_key, datetime.date(2025, 9, 1)), 0)
                       - true.get((r.category_key, r.month), 0)) for r in rows)
    assert error <= repeated


def test_rows_outside_the_history_change_nothing(spark, data_dir):
    df = orders(spark, f"{data_dir}/sf0.01")
    inside = df.where("order_date between '2024-01-01' and '2025-09-30'")
    later = inside.unionByName(df.limit(5000).withColumn("order_date", F.lit(START))).unionByName(
        df.limit(300).withColumn("order_date", F.lit(None).cast("date")))
    results = [sorted(map(tuple, demand_forecast(spark, bind({"orders_big": x})).collect()))
               for x in (df, inside, later)]
    assert results[0] == results[1] == results[2]


def made_up(spark, counts):
    """Orders with the given lines per category in each month of 2024."""
    rows = [(k, datetime.date(2024, m + 1, 1 + i % 28)) for k, months in counts.items()
            for m, n in enumerate(months) for i in range(n)]
    return spark.createDataFrame(rows, "product_category string, order_date date")


def test_follows_a_lasting_change_and_ignores_noise(spark):
    rng = random.Random(1)
    jump = made_up(spark, {"Books": [31, 29, 31, 30, 310, 300, 310, 310, 300]})
    got = forecast_lines(jump, datetime.date(2024, 10, 1)).collect()
    assert [round(r.forecast_lines) for r in sorted(got, key=lambda r: r.month)] == [310, 300, 310]
    noisy = made_up(spark, {f" C{k}": [100 + rng.randrange(-60, 60) for _ in range(9)] for k in range(20)})
    got = forecast_lines(noisy, datetime.date(2024, 10, 1)).collect()
    assert {r.category_key for r in got} == {f"c{k}" for k in range(20)}
    assert all(60 < r.forecast_lines < 140 for r in got)


def test_short_and_empty_histories(spark):
    one = made_up(spark, {"Books": [31], None: [4]})
    got = forecast_lines(one, datetime.date(2024, 2, 1)).collect()
    assert [round(r.forecast_lines) for r in sorted(got, key=lambda r: r.month)] == [29, 31, 30]
    assert forecast_lines(one.limit(0)).count() == 0
    with pytest.raises(ValueError):
        forecast_lines(one, datetime.date(2024, 1, 1))
