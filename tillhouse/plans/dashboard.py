"""Queries for the dashboard's reports, drill-downs and estimates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.jobs.dashboard import ReportPeriod
from tillhouse.jobs.models import publish_dimensions
from tillhouse.operators import breakdowns, cube, estimates, reports
from tillhouse.operators.customers import compute_customer_spend
from tillhouse.operators.lines import priced_lines
from tillhouse.operators.marts import employee_performance
from tillhouse.plans.dataset import (
    FIRST_DAY,
    LAST_DAY,
    OPTIONS,
    Dataset,
    create_staged_warehouse,
    write_and_read_back,
)
from tillhouse.storage import tables


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    lines_df = Dataset(spark, data_dir, by_customer=True).summary_lines
    return cast_decimals_to_double(reports.get_top_customers(lines_df))


def top_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten salespeople by revenue."""
    dataset = Dataset(spark, data_dir)
    mart_df = employee_performance(dataset.priced_lines, dataset.employees)
    return cast_decimals_to_double(reports.get_top_employees(mart_df))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer cities by revenue."""
    return cast_decimals_to_double(
        reports.top_cities(Dataset(spark, data_dir).summary_lines)
    )


def hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold, with their revenue."""
    return cast_decimals_to_double(
        reports.hot_products(Dataset(spark, data_dir).summary_lines)
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and monthly revenue, before and after discounts."""
    return cast_decimals_to_double(
        reports.revenue_trend(Dataset(spark, data_dir).summary_lines)
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue and its share of the total."""
    return cast_decimals_to_double(
        reports.category_revenue(Dataset(spark, data_dir).summary_lines)
    )


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer country."""
    return cast_decimals_to_double(
        reports.region_revenue(Dataset(spark, data_dir).summary_lines)
    )


def aov_segments(
    spark: SparkSession, data_dir: str, edges: Sequence[int] = reports.BAND_EDGES
) -> DataFrame:
    """Return the number of customers in each average order value band."""
    spend_df = compute_customer_spend(
        Dataset(spark, data_dir, by_customer=True).priced_lines
    )
    return reports.compute_order_value_bands(spend_df, edges)


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customers with multiple orders against those with at most one."""
    spend_df = compute_customer_spend(
        Dataset(spark, data_dir, by_customer=True).priced_lines
    )
    return cast_decimals_to_double(reports.summarize_repeat_customers(spend_df))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly top ten for all five dashboard tiles."""
    rankings_df = reports.compute_monthly_rankings(
        Dataset(spark, data_dir, by_customer=True).summary_lines
    )
    return write_and_read_back(tables.DASHBOARD_RANKINGS, rankings_df)


def dashboard_in_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the top ten for all five tiles in a date range, reading only the matching partitions."""
    warehouse = create_staged_warehouse(spark, data_dir)
    publish_dimensions(warehouse, OPTIONS)
    return cast_decimals_to_double(
        reports.compute_tile_rankings(
            ReportPeriod(warehouse, first_day, last_day).summary
        )
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, size and value of each order."""
    lines_df = Dataset(spark, data_dir, by_customer=True).priced_lines
    return cast_decimals_to_double(breakdowns.compute_order_totals(lines_df))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and customers by month, country and category, with all subtotals."""
    dataset = Dataset(spark, data_dir, by_customer=True)
    return cast_decimals_to_double(
        cube.build_sales_cube(dataset.summary_lines, dataset.products)
    )


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top ten products by units sold."""
    top_products_df = breakdowns.top_products_per_city(
        Dataset(spark, data_dir).summary_lines
    )
    return cast_decimals_to_double(top_products_df)


def hourly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, staff and revenue for each hour of the week."""
    lines_df = Dataset(spark, data_dir, by_customer=True).summary_lines
    return cast_decimals_to_double(breakdowns.compute_hourly_profile(lines_df))


def discount_level_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and discount amount by discount level, category and product class."""
    discount_levels_df = breakdowns.aggregate_by_discount_level(
        Dataset(spark, data_dir).priced_lines
    )
    return cast_decimals_to_double(discount_levels_df, keep=["discount"])


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returns per product, which are not visible in net units and revenue."""
    return cast_decimals_to_double(
        breakdowns.compute_product_returns(Dataset(spark, data_dir).priced_lines)
    )


def employee_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople by monthly revenue, alongside their rank in the previous month."""
    rankings_df = breakdowns.employee_monthly_rank(
        Dataset(spark, data_dir).summary_lines
    )
    return cast_decimals_to_double(rankings_df)


def category_moving_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's daily, rolling seven-day and cumulative revenue for every calendar day."""
    moving_revenue_df = breakdowns.category_moving_revenue(
        Dataset(spark, data_dir).summary_lines
    )
    return cast_decimals_to_double(moving_revenue_df)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and day, week or month from stored daily sketches."""
    dataset = Dataset(spark, data_dir)
    lines_df = priced_lines(dataset.sales_with_repeats, dataset.products)
    sketches_df = write_and_read_back(
        tables.CUSTOMER_SKETCHES, estimates.build_daily_customer_sketches(lines_df)
    )
    return estimates.estimate_active_customers(sketches_df)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per month, to help choose band edges."""
    return estimates.estimate_order_value_quantiles(
        Dataset(spark, data_dir, by_customer=True).priced_lines
    )
