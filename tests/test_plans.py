"""Tests for physical plans: column and partition pruning, shuffles and join strategies."""

import re

import pytest

from tests.support import LARGE_DATA_CONF, physical_plan, rows_of, settings
from tillhouse.operators import baskets, cooccurrence, skew
from tillhouse.plans import customers, dashboard, models, quality, segments


@pytest.mark.parametrize(
    "query",
    [
        customers.previous_purchase,
        customers.cohort_retention,
        dashboard.top_cities,
        dashboard.sales_cube,
        dashboard.category_revenue,
        dashboard.category_moving_revenue,
        quality.sales_exclusion_audit,
        quality.orphan_key_checks,
    ],
)
def test_reports_avoid_python_udfs_and_use_only_equi_joins(spark, small_dir, query):
    plan = physical_plan(query(spark, small_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_report_prunes_columns_and_shuffles_sales_once(spark, small_dir):
    plan = physical_plan(dashboard.top_cities(spark, small_dir))
    assert not re.search(
        "transaction_number|total_price|address|first_name.*customers", plan
    )
    assert "PushedFilters: [IsNotNull(sales_date)]" in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("hashpartitioning(sales_id") == 1


def test_date_range_prunes_partitions(spark, small_dir):
    paths = models.sales_in_range(spark, small_dir).inputFiles()
    assert {re.search(r"sales_day=(\d+-\d+)", path)[1] for path in paths} == {"2024-02"}


def test_top_n_per_group_applies_limit_before_shuffle(spark, small_dir):
    plan = physical_plan(dashboard.top_products_per_city(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_rfm_skew_detection_reads_only_two_columns(spark, small_dir, monkeypatch):
    captured_plans = []

    def fake_hot_values(probe_df, columns):
        captured_plans.append(physical_plan(probe_df.select(columns)))
        return [{} for _ in columns]

    monkeypatch.setattr(skew, "_hot_values", fake_hot_values)
    segments.rfm_features(spark, small_dir)
    [plan] = captured_plans
    assert "ReadSchema: struct<sales_id:bigint,customer_id:bigint>" in plan


def test_previous_purchase_shuffles_full_sales_once(spark, small_dir):
    with settings(spark, LARGE_DATA_CONF):
        plan = physical_plan(customers.previous_purchase(spark, small_dir))
    # One shuffle for all sales, and a small one for each customer's first sale of the day.
    assert plan.count("hashpartitioning(sales_id") == 2


def test_infrequent_products_are_pruned_before_pair_counting(spark, monkeypatch):
    product_counts = []

    def spy_pair_counts(product_sets):
        product_counts.append(
            rows_of(cooccurrence.count_groups_per_product(product_sets))
        )
        return cooccurrence.pair_counts(product_sets)

    monkeypatch.setattr(baskets, "pair_counts", spy_pair_counts)
    lines_df = spark.range(9).selectExpr(
        "id AS transaction_number", "explode(array(-2, -1, id))"
    )
    baskets.find_frequent_itemsets(lines_df.withColumnRenamed("col", "product_id"))
    assert product_counts == [[(-2, 9), (-1, 9)]]
