"""Queries that apply the daily loads in ``sales_deliveries`` to the staged sales and aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.jobs import sales
from tillhouse.jobs.models import publish_dimensions
from tillhouse.operators.deliveries import LOADED_AT_COLUMN, build_change_audit
from tillhouse.plans.dataset import OPTIONS, Dataset, create_staged_warehouse
from tillhouse.sources.tables import read_table
from tillhouse.storage import deltas, tables


def stg_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every load into the staged sales, replay the latest load, and return the table."""
    warehouse = create_staged_warehouse(spark, data_dir)
    deliveries_df = read_table(spark, data_dir, "sales_deliveries")
    sales.apply_deliveries(warehouse, deliveries_df)
    latest_loaded_at = deliveries_df.select(F.max(LOADED_AT_COLUMN)).scalar()
    sales.apply_deliveries(
        warehouse, deliveries_df.filter(F.col(LOADED_AT_COLUMN) == latest_loaded_at)
    )
    return cast_decimals_to_double(warehouse.read(tables.STG_SALES))


def daily_revenue_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored revenue per day and category, updated incrementally with each load."""
    warehouse = create_staged_warehouse(spark, data_dir)
    publish_dimensions(warehouse, OPTIONS, tables.DIM_PRODUCTS)
    sales.start_daily_revenue(warehouse)
    sales.apply_deliveries(warehouse, read_table(spark, data_dir, "sales_deliveries"))
    return cast_decimals_to_double(warehouse.read(tables.DAILY_CATEGORY_REVENUE))


def customer_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored orders, units and purchase date range per customer, updated incrementally."""
    warehouse = create_staged_warehouse(spark, data_dir)
    sales.start_customer_totals(warehouse)
    sales.apply_deliveries(warehouse, read_table(spark, data_dir, "sales_deliveries"))
    return deltas.read(warehouse, tables.CUSTOMER_TOTALS)


def delivery_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each load's changes to the staged sales: inserts, updates, moves and rejects."""
    dataset = Dataset(spark, data_dir)
    return build_change_audit(dataset.sales, dataset.raw("sales_deliveries"))
