"""Check feature scaling and clustering against NumPy results and synthetic clusters."""

import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from tillhouse.learning import migration, segments
from tillhouse.operators import rfm
from tillhouse.plans import dashboard
from tillhouse.plans import segments as plans
from tillhouse.sources.tables import read_tables

FEATURES = list(rfm.FEATURES)
SEGMENTS_BY_CLUSTER_ID = ["Champ", "Potential Loyalist", "Needs Attention", "Promising"]
SEGMENTS_BY_VALUE = ["Champ", "Potential Loyalist", "Promising", "Needs Attention"]


@pytest.fixture(scope="module")
def features(spark, medium_dir):
    """Return RFM rows without nulls as a matrix, sorted by frequency and customer ID."""
    non_null_df = (
        plans.rfm_features(spark, medium_dir)
        .dropna()
        .orderBy("frequency", "customer_id")
    )
    return np.array(non_null_df.select(FEATURES).collect())


def scale_by_iqr(values):
    ordered = np.sort(values, axis=0)
    count = len(values)
    return values / (
        ordered[math.ceil(count * 3 / 4) - 1] - ordered[math.ceil(count / 4) - 1]
    )


def squared_distances(points, centroids):
    return ((points[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def create_features_df(spark, rows):
    rows_with_ids = [
        (n, r, f, m if m is None else Decimal(m)) for n, (r, f, m) in enumerate(rows)
    ]
    schema = (
        "customer_id bigint, recency int, frequency bigint, monetary decimal(38,18)"
    )
    return spark.createDataFrame(rows_with_ids, schema)


def test_robust_scale_divides_by_approximate_iqr(spark, medium_dir, features):
    result = plans.rfm_robust_scale(spark, medium_dir).toPandas()
    count = len(features)
    positions = np.arange(1, count + 1)
    assert len(result) == count
    for name, ordered in zip(FEATURES, np.sort(features, axis=0).T):
        q1, q3 = (
            ordered[abs(positions - q * count) <= 0.001 * count + 1]
            for q in (0.25, 0.75)
        )
        iqrs = (q3[:, None] - q1).ravel()
        assert any(
            np.allclose(result[f"scaled_{name}"] * iqr, result[name]) for iqr in iqrs
        )


def test_deterministic_centroids_match_twenty_lloyd_iterations(
    spark, medium_dir, features
):
    points = scale_by_iqr(features)
    centroids = [
        points[math.ceil(len(points) * octile / 8) - 1] for octile in (1, 3, 5, 7)
    ]
    for _ in range(20):
        labels = squared_distances(points, centroids).argmin(axis=1)
        masks = {j: labels == j for j in np.unique(labels)}
        for j, mask in masks.items():
            centroids[j] = points[mask].mean(axis=0)
    expected = [
        (j, mask.sum(), *features[mask].mean(axis=0)) for j, mask in masks.items()
    ]
    np.testing.assert_allclose(
        rows_of(plans.rfm_kmeans_centres(spark, medium_dir)), expected
    )


@pytest.mark.parametrize("fixed", [False, True])
def test_customers_get_nearest_cluster_and_its_segment_name(spark, medium_dir, fixed):
    result = plans.rfm_segments(spark, medium_dir, fixed)
    expected = (plans.rfm_features_fixed if fixed else plans.rfm_features)(
        spark, medium_dir
    )
    assert rows_of(result, *expected.columns) == rows_of(expected)

    clustered = result.dropna().toPandas()
    points = scale_by_iqr(clustered[FEATURES].to_numpy())
    labels = clustered.cluster.to_numpy()
    centroids = np.array([points[labels == j].mean(axis=0) for j in range(4)])
    assert (squared_distances(points, centroids).argmin(axis=1) == labels).mean() >= 0.9

    cluster_order = np.argsort(centroids @ [1, -1, -1]) if fixed else range(4)
    segment_names = SEGMENTS_BY_VALUE if fixed else SEGMENTS_BY_CLUSTER_ID
    assert set(zip(labels, clustered.segmentation)) == set(
        zip(cluster_order, segment_names)
    )


def test_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    bases = [(2, 90, 900), (30, 60, 600), (60, 30, 300), (90, 2, 20)]
    rows = [(r + n % 3, f + n % 2, m + n) for r, f, m in bases for n in range(25)] + [
        (5, 5, None)
    ]
    first, second = (
        rows_of(
            segments.segment_customers(
                create_features_df(spark, rows).repartition(n), by_worth=True
            )
        )
        for n in (2, 5)
    )
    assert first == second
    assert [row[-1] for row in first[:-1]] == list(np.repeat(SEGMENTS_BY_VALUE, 25))
    assert first[-1][-2:] == (None, "Unknown")


@pytest.mark.parametrize(
    ("amounts", "clusters"),
    [([], 0), ([5] * 9, 1), ([1, 2] * 9, 2), ([1, 2] * 50 + [10**6, 10**12], 4)],
)
def test_cluster_count_is_capped_by_distinct_points(spark, amounts, clusters):
    result = segments.segment_customers(
        create_features_df(spark, [(1, 1, m) for m in amounts])
    )
    assert rows_of(result.select("cluster").distinct()) == [
        (j,) for j in range(clusters)
    ]


def test_each_k_converges_and_reports_cluster_sizes_and_costs(
    spark, medium_dir, features
):
    points = scale_by_iqr(features)
    result = plans.segment_count_selection(spark, medium_dir).toPandas()
    assert sorted(zip(result.k, result.cluster)) == [
        (k, j) for k in range(2, 9) for j in range(k)
    ]
    for _, model in result.sort_values("cluster").groupby("k"):
        distances = squared_distances(
            points, model[[f"centre_{name}" for name in FEATURES]]
        )
        labels = distances.argmin(axis=1)
        assert list(np.bincount(labels)) == list(model.customers)
        costs = np.bincount(labels, distances.min(axis=1))
        np.testing.assert_allclose(costs, model.cost, atol=1e-9)
        clusters = [points[labels == j] for j in model.cluster]
        cost_after_update = sum(
            members.var(axis=0).sum() * len(members) for members in clusters
        )
        assert cost_after_update > 0.95 * model.cost.sum()


def test_weekly_features_are_point_in_time_correct(spark, small_dir):
    raw = read_tables(spark, small_dir, ["raw_sales", "raw_products"])
    weekly_rows = migration.weekly_features(
        rfm.build_rfm_lines(**raw, fixed=True)
    ).collect()
    weeks = sorted({row.week for row in weekly_rows})
    for week in (weeks[0], weeks[1], weeks[9], weeks[-1]):
        sales_to_date = raw["raw_sales"].where(
            F.to_date("sales_date") < week + timedelta(days=7)
        )
        expected = rfm.compute_rfm_features(
            sales_to_date, raw["raw_products"], fixed=True
        ).dropna()
        assert sorted(row[1:] for row in weekly_rows if row.week == week) == [
            (*row[:3], float(row[3])) for row in rows_of(expected)
        ]


def test_far_future_sale_adds_only_one_week(spark):
    days = [date(2024, 1, 1), date(2024, 1, 8), date(2099, 1, 5)]
    schema = "customer_id long, sales_day date, quantity long, amount double"
    lines_df = spark.createDataFrame(
        [(i, day, 1, 1.0) for i, day in enumerate(days)], schema
    )
    weekly_counts = (
        migration.segment_migration(lines_df).groupBy("week_start").sum("customers")
    )
    assert rows_of(weekly_counts) == [
        (day - timedelta(1), n) for n, day in enumerate(days, 1)
    ]


def test_migration_flows_balance_from_week_to_week(spark, medium_dir):
    inflows = Counter()
    outflows = Counter()
    new_customers = 0
    flows = plans.segment_migration(spark, medium_dir).collect()
    weeks = sorted({flow.week_start for flow in flows})
    for week, source, target, count in flows:
        inflows[week, target] += count
        if source == migration.NEW_SEGMENT:
            new_customers += count
        else:
            outflows[weeks[weeks.index(week) - 1], source] += count
    last_week = max(week for week, _ in inflows)
    assert outflows == {
        key: count for key, count in inflows.items() if key[0] < last_week
    }
    assert new_customers == plans.rfm_features_fixed(spark, medium_dir).dropna().count()
    assert {name for week, name in inflows if week == last_week} == set(
        SEGMENTS_BY_VALUE
    )
    assert (
        sum(f.customers for f in flows if f.from_segment == f.to_segment)
        > outflows.total() / 2
    )


def test_segment_revenue_sums_to_category_revenue(spark, small_dir):
    result = plans.segment_category_revenue(spark, small_dir)
    by_category = dashboard.category_revenue(spark, small_dir).drop("revenue_share")
    assert rows_of(result.groupBy("category_name").sum("revenue")) == rows_of(
        by_category
    )
    for _, segment in result.toPandas().sort_values("position").groupby("segmentation"):
        assert segment.revenue.is_monotonic_decreasing
        assert segment.revenue_share.sum() == pytest.approx(1)
