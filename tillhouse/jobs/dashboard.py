"""Dashboard reports and precomputed aggregates over a warehouse built by the daily job."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.jobs.models import read_dimensions
from tillhouse.operators import estimates, lines, marts, reports
from tillhouse.operators.customers import compute_customer_spend
from tillhouse.session import run_concurrently
from tillhouse.storage import tables
from tillhouse.storage.warehouse import Warehouse


class ReportPeriod:
    """Priced and summary lines for an inclusive date range. Other date partitions are not read.

    The marts cover the full history, so date-filtered reports use these lines instead.

    Args:
        band_edges: Boundaries of the average order value bands.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        first_day: date = date.min,
        last_day: date = date.max,
        band_edges: Sequence[int] = reports.BAND_EDGES,
    ):
        self.band_edges = band_edges
        sales = reports.filter_date_range(
            warehouse.read(tables.STG_SALES), first_day, last_day
        )
        customers, self.employees, products = read_dimensions(warehouse)
        self.priced = lines.priced_lines(sales, products)
        self.summary = lines.summary_lines(sales, customers, self.employees, products)


REPORTS: dict[str, Callable[[ReportPeriod], DataFrame]] = {
    "top_customers": lambda period: reports.get_top_customers(period.summary),
    "top_employees": lambda period: reports.get_top_employees(
        marts.employee_performance(period.priced, period.employees)
    ),
    "top_cities": lambda period: reports.top_cities(period.summary),
    "hot_products": lambda period: reports.hot_products(period.summary),
    "revenue_trend": lambda period: reports.revenue_trend(period.summary),
    "category_revenue": lambda period: reports.category_revenue(period.summary),
    "region_revenue": lambda period: reports.region_revenue(period.summary),
    "aov_segments": lambda period: reports.compute_order_value_bands(
        compute_customer_spend(period.priced), period.band_edges
    ),
    "repeat_customers": lambda period: reports.summarize_repeat_customers(
        compute_customer_spend(period.priced)
    ),
}


def refresh_dashboard(warehouse: Warehouse) -> None:
    """Overwrite the monthly rankings and daily customer sketches, used to avoid scanning sales."""
    rankings = reports.compute_monthly_rankings(warehouse.read(tables.SALES_SUMMARY))
    sales = warehouse.read(tables.STG_SALES)
    products = warehouse.read(tables.DIM_PRODUCTS)
    sketches = estimates.build_daily_customer_sketches(
        lines.priced_lines(sales, products)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(tables.DASHBOARD_RANKINGS, rankings),
        lambda: warehouse.overwrite(tables.CUSTOMER_SKETCHES, sketches),
    )
