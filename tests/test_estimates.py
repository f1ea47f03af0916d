"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from tests.support import settings
from tillhouse.operators.estimates import find_heavy_hitters
from tillhouse.plans import dashboard, quality
from tillhouse.plans.dataset import Dataset


def test_active_customer_estimates_are_within_five_percent(spark, medium_dir):
    lines_df = Dataset(spark, medium_dir).priced_lines
    lines_df = lines_df.select("sales_day", "category_name", "customer_id")
    exact_customers = defaultdict(set)
    for day, category, customer_id in lines_df.dropna().collect():
        exact_customers["day", day, category].add(customer_id)
        exact_customers[
            "week", day - timedelta(days=day.isoweekday() % 7), category
        ].add(customer_id)
        exact_customers["month", day.replace(day=1), category].add(customer_id)

    rows = dashboard.approx_active_customers(spark, medium_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(exact_customers)
    for row in rows:
        assert abs(row.customers - len(exact_customers[row[:3]])) <= 0.05 * len(
            exact_customers[row[:3]]
        )


def test_quantiles_are_observed_order_values_within_rank_error(spark, medium_dir):
    order_totals = Counter()
    lines_df = Dataset(spark, medium_dir).priced_lines.dropna(
        subset=["net", "transaction_number"]
    )
    for line in lines_df.collect():
        order_totals[
            line.sales_day.replace(day=1), line.customer_id, line.transaction_number
        ] += line.net
    values_by_month = defaultdict(list)
    for (month, _, _), value in reversed(order_totals.most_common()):
        values_by_month[month].append(float(value))

    rows = dashboard.approx_order_value_quantiles(spark, medium_dir).collect()
    assert len(rows) == 5 * len(values_by_month)
    for month, percentile, count, value in rows:
        min_rank = bisect_left(values_by_month[month], value) + 1
        max_rank = bisect_right(values_by_month[month], value)
        tolerance = 0.001 * count + 1
        assert count == len(values_by_month[month])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def assert_heavy_hitters(df, columns, result):
    total_rows = df.count()
    for column in columns:
        exact_counts = dict(df.dropna(subset=column).groupBy(column).count().collect())
        estimated_counts = {
            row.entity_id: row.line_count for row in result if row.column_name == column
        }
        assert {
            value
            for value, count in exact_counts.items()
            if count >= 0.005 * total_rows
        } <= estimated_counts.keys()
        for value, estimate in estimated_counts.items():
            assert exact_counts[value] >= 0.004 * total_rows
            assert abs(estimate - exact_counts[value]) <= 0.001 * total_rows


def test_finds_heavy_hitters_in_generated_sales(spark, medium_dir):
    result = quality.approx_heavy_hitters(spark, medium_dir).collect()
    columns = ["customer_id", "product_id", "sales_person_id"]
    assert_heavy_hitters(Dataset(spark, medium_dir).raw("raw_sales"), columns, result)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    # -1 just meets the frequency threshold and is evenly spread; -2 just misses it and is contiguous.
    value_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id < 800 THEN -2 WHEN id % 3 > 0 THEN id END"
    df = spark.range(0, 200_000, 1, 5).select(
        F.expr(value_expr).alias("busy"), F.lit(None).cast("bigint").alias("empty")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = find_heavy_hitters(df, df.columns).collect()
    assert [row.entity_id for row in result] == [-1]
    assert_heavy_hitters(df, df.columns, result)


def test_empty_table_has_no_heavy_hitters(spark):
    assert find_heavy_hitters(spark.range(9).filter("id < 0"), ["id"]).collect() == []
