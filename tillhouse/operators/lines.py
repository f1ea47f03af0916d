"""Staged sales joined to their dimensions: the two line types that marts and reports aggregate.

*Priced lines* keep every sale and leave its value unrounded. *Summary lines* keep only sales with
a matching customer, employee and product, and round each to whole units. Their totals differ;
:func:`tillhouse.operators.audits.mart_reconciliation` reports the difference.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import gross_amount, net_amount, round_to_whole_units
from tillhouse.operators.joins import (
    fits_broadcast,
    lookup,
    lookup_by_band,
    lookup_without_copies,
)
from tillhouse.storage import files, sizing

# Avoid seven bands, which would put every occurrence of the busiest weekday in one band.
_DAY_BANDS = 8
_MAX_DAYS_PER_BAND = 32


def priced_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add price, category and ``net`` value to every sale; these are null for unknown products."""
    product_lookup = products.select(
        "product_id", "price", "category_name", "product_class"
    )
    return lookup(sales, product_lookup, "product_id", "left").withColumn(
        "net", net_amount()
    )


def summary_lines(
    sales: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    products: DataFrame,
    *,
    drop_repeats: bool = False,
) -> DataFrame:
    """Inner-join sales to all three dimensions, adding names, customer location and revenue.

    Args:
        drop_repeats: Deduplicate the sales as part of the customer join, which leaves each
            customer's lines co-located.
    """
    # Join customers first: that join may need a shuffle, so the rows should still be narrow.
    join_customers = lookup_without_copies if drop_repeats else lookup
    return _enrich_lines(
        join_customers(sales, _select_customer_columns(customers), "customer_id"),
        employees,
        products,
    )


def build_summary_lines_by_day(
    sales: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    products: DataFrame,
    num_days: int,
) -> DataFrame | None:
    """Build :func:`summary_lines` spanning ``num_days`` days, with few days in each partition.

    The shuffle that joins the narrow sales rows to customers also buckets the days into bands, so
    the wide rows can be written partitioned by day without a second shuffle. Returns ``None`` when
    this is not worthwhile: too few sales, a day count out of range, too many customers, or other
    dimensions that are too large to broadcast.
    """
    num_tasks = sizing.task_count(sales)
    if (
        not num_tasks
        or not _DAY_BANDS <= num_days <= _DAY_BANDS * _MAX_DAYS_PER_BAND
        or _DAY_BANDS * files.estimate_input_bytes(customers)
        > files.estimate_input_bytes(sales)
        or not (fits_broadcast(employees) and fits_broadcast(products))
    ):
        return None
    band = F.pmod(F.unix_date("sales_day"), F.lit(_DAY_BANDS))
    lines = lookup_by_band(
        sales,
        _select_customer_columns(customers),
        "customer_id",
        band,
        _DAY_BANDS,
        num_tasks,
    )
    return _enrich_lines(lines, employees, products)


def _select_customer_columns(customers: DataFrame) -> DataFrame:
    return customers.selectExpr(
        "customer_id",
        "customer_name AS customer",
        "city_id",
        "city_name",
        "country_name",
    )


def _enrich_lines(
    lines: DataFrame, employees: DataFrame, products: DataFrame
) -> DataFrame:
    employee_lookup = employees.selectExpr(
        "employee_id AS sales_person_id", "employee_name AS employee"
    )
    product_lookup = products.select(
        "product_id", "product_name", "category_name", "price"
    )
    lines = lookup(lines, employee_lookup, "sales_person_id")
    lines = lookup(lines, product_lookup, "product_id")
    return lines.withColumns(
        {
            "gross_revenue": round_to_whole_units(gross_amount()),
            "net_revenue": round_to_whole_units(net_amount()),
        }
    )
