"""Queries for the warehouse models: staged sales, dimensions and marts."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.jobs import history
from tillhouse.jobs.models import build_models, publish_dimensions
from tillhouse.operators import marts
from tillhouse.operators.reports import filter_date_range
from tillhouse.plans.dataset import (
    FIRST_DAY,
    LAST_DAY,
    OPTIONS,
    RUN_DATE,
    Dataset,
    create_staged_warehouse,
    write_and_read_back,
)
from tillhouse.storage import tables
from tillhouse.storage.warehouse import Table, Warehouse


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the staged sales, partitioned by day and clustered by customer and product."""
    return cast_decimals_to_double(
        create_staged_warehouse(spark, data_dir).read(tables.STG_SALES)
    )


def sales_in_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the stored staged sales in an inclusive date range, using partition pruning."""
    return filter_date_range(stg_sales(spark, data_dir), first_day, last_day)


def test_run_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven models in test mode and return the 100 staged sales."""
    warehouse = Warehouse.scratch(spark, raw_location=data_dir)
    build_models(warehouse, replace(OPTIONS, test_mode=True))
    return cast_decimals_to_double(warehouse.read(tables.STG_SALES))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension view: display name, city, country and address."""
    return _build_and_read_view(spark, data_dir, tables.DIM_CUSTOMERS).drop("city_id")


def dim_employees(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the employee dimension view: name, gender, hire date, age, city and country."""
    return _build_and_read_view(spark, data_dir, tables.DIM_EMPLOYEES, as_of)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension view: cleaned price, category and attributes."""
    return _build_and_read_view(spark, data_dir, tables.DIM_PRODUCTS)


def dimension_history(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return all customer and product versions after applying two exports taken a week apart."""
    warehouse = Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    for table_prefix, export_date in (
        ("raw", as_of - timedelta(weeks=1)),
        ("later", as_of),
    ):
        export_dfs = dataset.raw(f"{table_prefix}_customers"), dataset.raw(
            f"{table_prefix}_products"
        )
        history.apply_export_to_history(warehouse, *export_dfs, export_date)
    return history.list_history_versions(warehouse)


def _build_and_read_view(
    spark: SparkSession, data_dir: str, view: Table, as_of: date = RUN_DATE
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, raw_location=data_dir)
    publish_dimensions(warehouse, replace(OPTIONS, as_of=as_of), view)
    return cast_decimals_to_double(warehouse.read(view))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales mart, with each sale enriched with names, location and price."""
    return write_and_read_back(
        tables.SALES_SUMMARY,
        marts.sales_summary(Dataset(spark, data_dir).summary_lines),
    )


def employee_performance(
    spark: SparkSession, data_dir: str, fixed: bool = False
) -> DataFrame:
    """Write and return the employee mart, with one row per name and location."""
    dataset = Dataset(spark, data_dir, by_customer=True)
    mart_df = marts.employee_performance(
        dataset.priced_lines, dataset.employees, fixed=fixed
    )
    return write_and_read_back(tables.EMPLOYEE_PERFORMANCE, mart_df)


def employee_performance_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the employee mart, with one row per salesperson id."""
    return employee_performance(spark, data_dir, fixed=True)


def customer_behavior(
    spark: SparkSession, data_dir: str, fixed: bool = False
) -> DataFrame:
    """Write and return the customer mart, with spend and discount rate scaled by categories * weeks."""
    dataset = Dataset(spark, data_dir, by_customer=True)
    mart_df = marts.customer_behavior(
        dataset.priced_lines, dataset.customers, fixed=fixed
    )
    return write_and_read_back(tables.CUSTOMER_BEHAVIOR, mart_df)


def customer_behavior_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer mart keyed by customer id, with actual spend and discount rate."""
    return customer_behavior(spark, data_dir, fixed=True)
