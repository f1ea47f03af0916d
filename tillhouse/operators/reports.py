"""Headline reports for the dashboard.

``summary_df`` is either the stored sales summary or the summary lines it is built from. Rankings
break ties by name, with nulls last.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import GRAINS, month_start, explode_periods
from tillhouse.operators.ranking import get_top_n, get_top_n_per_group
from tillhouse.storage.scratch import checkpoint_eagerly

# Inclusive lower bounds of the dashboard's average order value bands.
BAND_EDGES = (10, 15, 20, 30)


def sum_revenue() -> Column:
    """Return the sum of net revenue, aliased as ``revenue``."""
    return F.sum("net_revenue").alias("revenue")


def sum_units() -> Column:
    """Return the sum of quantities, net of returns, aliased as ``units``."""
    return F.sum("quantity").alias("units")


def filter_date_range(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Filter to an inclusive date range. Prunes partitions if the table is partitioned by day."""
    return df.filter(f"sales_day BETWEEN DATE '{first_day}' AND DATE '{last_day}'")


def get_top_customers(summary_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue. Customers without a name form a single group."""
    return _get_top_by_measure(
        summary_df.groupBy("customer").agg(sum_revenue()), "revenue", ["customer"], n
    )


def get_top_employees(employee_mart_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` salespeople by revenue from the employee mart."""
    name_cols = ["employee_name", "city", "country"]
    totals_df = employee_mart_df.select(*name_cols, "total_sale_rev")
    return _get_top_by_measure(totals_df, "total_sale_rev", name_cols, n)


def top_cities(summary_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customer cities by revenue."""
    name_cols = ["city_name", "country_name"]
    return _get_top_by_measure(
        summary_df.groupBy(*name_cols).agg(sum_revenue()), "revenue", name_cols, n
    )


def hot_products(summary_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` product names by units sold, with their revenue."""
    totals_df = summary_df.groupBy("product_name").agg(sum_units(), sum_revenue())
    return _get_top_by_measure(totals_df, "units", ["product_name"], n)


def _get_top_by_measure(
    totals_df: DataFrame, measure_col: str, name_cols: Sequence[str], n: int
) -> DataFrame:
    return get_top_n(
        totals_df,
        [F.desc_nulls_last(measure_col), *map(F.asc_nulls_last, name_cols)],
        n,
    )


def revenue_trend(summary_df: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Compute gross and net revenue per day, week and month by rolling up daily totals."""
    agg_exprs = [
        F.sum(col_name).alias(col_name) for col_name in ("gross_revenue", "net_revenue")
    ]
    daily_df = summary_df.groupBy("sales_day").agg(*agg_exprs)
    periods_df = daily_df.select("*", explode_periods("sales_day", grains))
    return periods_df.groupBy("grain", "period_start").agg(*agg_exprs)


def category_revenue(summary_df: DataFrame) -> DataFrame:
    """Compute each category's revenue and its share of the total."""
    totals_df = checkpoint_eagerly(
        summary_df.groupBy("category_name").agg(sum_revenue())
    )
    total_revenue = totals_df.select(F.sum("revenue").cast("double")).scalar()
    return totals_df.withColumn("revenue_share", F.try_divide("revenue", total_revenue))


def region_revenue(summary_df: DataFrame) -> DataFrame:
    """Compute revenue per customer country."""
    return summary_df.groupBy("country_name").agg(sum_revenue())


def compute_order_value_bands(
    customer_mart_df: DataFrame, edges: Sequence[int | Decimal] = BAND_EDGES
) -> DataFrame:
    """Count customers per average order value band, indexed by the number of edges <= the value."""
    avg_order_value = F.col("average_order_value")
    band = sum(
        ((avg_order_value >= edge).cast("int") for edge in edges),
        F.when(avg_order_value.isNotNull(), 0),
    )
    return customer_mart_df.groupBy(band.alias("band")).agg(
        F.count("*").alias("customers")
    )


def summarize_repeat_customers(fixed_customer_mart_df: DataFrame) -> DataFrame:
    """Aggregate customer count, orders and spend for repeat and non-repeat customers."""
    return fixed_customer_mart_df.groupBy("is_repeat_customer").agg(
        F.count("*").alias("customers"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_spent").alias("total_spent"),
    )


def compute_tile_rankings(
    summary_df: DataFrame, group_cols: Sequence[str] = (), n: int = 10
) -> DataFrame:
    """Compute the top ``n`` for all five dashboard tiles in one pass, overall or per ``group_cols``.

    Products rank by units; customers, employees, cities and categories by revenue.
    """
    labelled_df = summary_df.withColumns(
        {
            "city": F.concat("city_name", F.lit(", "), "country_name"),
            "product": F.col("product_name"),
            "category": F.col("category_name"),
        }
    )
    tile_cols = ["customer", "employee", "city", "product", "category"]
    totals_df = (
        labelled_df.unpivot(
            [*group_cols, "quantity", "net_revenue"], tile_cols, "tile", "label"
        )
        .groupBy(*group_cols, "tile", "label")
        .agg(sum_units(), sum_revenue())
    )
    order_by = [
        F.expr("if(tile = 'product', units, revenue)").desc(),
        F.asc_nulls_last("label"),
    ]
    return get_top_n_per_group(totals_df, [*group_cols, "tile"], order_by, n).select(
        *group_cols, "tile", "position", "label", "units", "revenue"
    )


def compute_monthly_rankings(summary_df: DataFrame, n: int = 10) -> DataFrame:
    """Apply :func:`compute_tile_rankings` per month."""
    with_month_df = summary_df.withColumn("month_start", month_start("sales_day"))
    return compute_tile_rankings(with_month_df, ["month_start"], n)
