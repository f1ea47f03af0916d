"""Tests for the models on the edge-case dataset, using hand-calculated expected values."""

from datetime import date, datetime

from tests.support import rows_of
from tillhouse.operators.customers import compute_weekly_activity
from tillhouse.plans import deliveries, models, quality, segments


def test_summary_rounds_each_line_and_drops_unmatched_sales(spark, edge_dir):
    summary_df = models.sales_summary(spark, edge_dir)
    assert rows_of(
        summary_df, "sales_id", "price", "discount", "gross_revenue", "net_revenue"
    ) == [
        (1, 2.5, 0, 3, 3),
        (2, 2.5, 0.2, 10, 8),
        (3, 10, 0, 20, 20),
        (4, 0, 0.1, 0, 0),
        (8, 1.0001, 0.29, 300, 213),
        (9, 2.5, 0, -3, -3),
        (10, 10, 0, 0, 0),
    ]


def test_age_is_calendar_year_difference_as_of_run_date(spark, edge_dir):
    employees_df = models.dim_employees(spark, edge_dir, as_of=date(2018, 1, 1))
    assert rows_of(employees_df, "employee_id", "gender", "age") == [
        (1, "Female", 28),
        (2, None, 58),
    ]


def test_same_name_employees_are_merged_except_in_fixed_mart(spark, edge_dir):
    merged_df = models.employee_performance(spark, edge_dir)
    assert rows_of(merged_df, "employee_name", "total_sales") == [
        ("Dee Fox", 7),
        (None, 2),
    ]
    fixed_df = models.employee_performance_fixed(spark, edge_dir).filter(
        "employee_name = 'Dee Fox'"
    )
    assert rows_of(fixed_df, "sales_person_id", "total_sales") == [(1, 5), (2, 2)]


def test_two_customer_measures_are_inflated_except_in_fixed_mart(spark, edge_dir):
    def get_customer_metrics(mart_df):
        return tuple(
            mart_df.filter("customer_name = 'Ada Lane-1'").drop("customer_id").first()
        )[1:]

    common_metrics = (
        0.26,
        "Fruit",
        1.5,
        15.25,
        date(2024, 1, 6),
        date(2024, 1, 8),
        True,
    )
    assert get_customer_metrics(models.customer_behavior(spark, edge_dir)) == (
        3,
        122,
        10.17,
        2.33,
        1.33,
        *common_metrics,
    )
    fixed_df = models.customer_behavior_fixed(spark, edge_dir)
    assert get_customer_metrics(fixed_df) == (
        3,
        30.5,
        10.17,
        2.33,
        0.33,
        *common_metrics,
    )


def test_rfm_monetary_is_discount_amount_except_in_fixed_features(spark, edge_dir):
    def get_first_three_customers(features_df):
        return rows_of(features_df.filter("customer_id <= 3"))

    original_df = segments.rfm_features(spark, edge_dir)
    fixed_df = segments.rfm_features_fixed(spark, edge_dir)
    assert get_first_three_customers(original_df) == [
        (1, 54, 2, 2.0),
        (2, 53, 1, None),
        (3, 52, 1, -2.9),
    ]
    assert [row[3] for row in get_first_three_customers(fixed_df)] == [10.5, None, 13.9]


def test_audit_accounts_for_every_delivered_row(spark, edge_dir):
    assert [
        row[1:] for row in rows_of(deliveries.delivery_change_audit(spark, edge_dir))
    ] == [
        (7, 0, 1, 3, 1, 0, 2, 1),
        (5, 1, 0, 0, 1, 1, 2, 1),
        (1, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_source_exactly_six_hours_old_is_fresh(spark, edge_dir):
    def products_are_stale(as_of):
        freshness_df = quality.source_freshness(spark, edge_dir, as_of)
        return freshness_df.filter("source_name = 'raw_products'").first().is_stale

    assert not products_are_stale(datetime(2024, 4, 5, 9))
    assert products_are_stale(datetime(2024, 4, 5, 9, 0, 0, 1))
