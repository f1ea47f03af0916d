"""Audit job that stores data quality results for the sources and the sales excluded from models."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.jobs.models import read_dimensions
from tillhouse.operators import audits
from tillhouse.operators.lines import priced_lines
from tillhouse.session import map_concurrently
from tillhouse.sources.schemas import ENTITY_TABLES, LOOKUP_TABLES
from tillhouse.storage import files, tables
from tillhouse.storage.warehouse import Warehouse


def write_audit_tables(warehouse: Warehouse, check_time: datetime) -> None:
    """Overwrite the freshness, profile, orphan key, excluded sales and reconciliation tables."""
    entities = {name: warehouse.read(tables.raw(name)) for name in ENTITY_TABLES}
    lookups = {name: warehouse.read(tables.raw(name)) for name in LOOKUP_TABLES}
    customers, employees, products = read_dimensions(warehouse)
    priced_df = priced_lines(warehouse.read(tables.STG_SALES), products)
    sources = dict(entities)
    deliveries_table = tables.raw("sales_deliveries")
    if files.exists(warehouse.spark, warehouse.path(deliveries_table)):
        sources[deliveries_table.name] = warehouse.read(deliveries_table)
    audit_dfs = {
        tables.SOURCE_FRESHNESS: audits.table_freshness(sources, check_time),
        tables.COLUMN_PROFILE: audits.column_profile(entities),
        tables.ORPHAN_KEYS: audits.orphan_keys(entities | lookups),
        tables.EXCLUDED_SALES: audits.excluded_sales(
            entities, customers, employees, products
        ),
        tables.MART_RECONCILIATION: audits.mart_reconciliation(
            priced_df, customers, employees
        ),
    }
    map_concurrently(
        warehouse.spark, lambda item: warehouse.overwrite(*item), audit_dfs.items()
    )


def count_exclusions_by_reason(warehouse: Warehouse) -> DataFrame:
    """Count the excluded sales in the latest audit by reason."""
    return (
        warehouse.read(tables.EXCLUDED_SALES)
        .groupBy("reason")
        .count()
        .orderBy("reason")
    )
