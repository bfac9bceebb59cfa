"""Physical plan checks: what Spark is asked to run, not only what it returns."""

import os
import re

import pytest

from tabulon.plans import  orders, people


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_fast_pair_count_has_no_join(spark, root):
    plan = plan_of(people.country_pairs_fast(spark, root))
    assert "Join" not in plan


def test_join_pair_count_uses_shuffled_merge_join(spark, root):
    plan = plan_of(people.country_pairs_join(spark, root))
    assert "SortMergeJoin" in plan


@pytest.mark.parametrize("job", [people.top_salaries, people.people_preview, orders.priciest_item,
                                 orders.top_customers_by_spending, people.dept_avg_salary])
def test_top_k_avoids_global_sort(spark, root, job):
    plan = plan_of(job(spark, root))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


@pytest.mark.parametrize("job", [people.top_salaries_per_department, orders.top_customers_per_country])
def test_top_k_per_group_limits_before_shuffle(spark, root, job):
    df = job(spark, root)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final or "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_scans_read_only_needed_columns(spark, root):
    plan = plan_of(orders.top_categories_by_quantity(spark, root))
    assert "ReadSchema: struct<product_category:string,quantity:int>" in plan
    plan = plan_of(orders.revenue_by_category(spark, root))
    assert "ReadSchema: struct<product_category:string,quantity:int,price_per_unit:decimal(10,2)>" in plan


@pytest.mark.parametrize("job", [people.top_salaries, orders.priciest_item, orders.orders_preview])
def test_whole_row_top_k_fetches_rows_by_pushed_key_filter(spark, root, job):
    plan = plan_of(job(spark, root))
    assert re.search(r"PushedFilters: \[[^\]]*(In\(id|EqualTo\(id)", plan), plan
