"""Data quality checks on the sources, and audits and reconciliations of the models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.operators import audits
from tillhouse.operators.estimates import find_heavy_hitters
from tillhouse.plans.dataset import Dataset, write_and_read_back
from tillhouse.sources.landing import find_archived_bad_lines
from tillhouse.sources.schemas import ENTITY_TABLES, LOOKUP_TABLES
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.storage import tables


def source_freshness(
    spark: SparkSession, data_dir: str, check_time: datetime = datetime(2024, 4, 5, 9)
) -> DataFrame:
    """Return the age of each source's latest record and whether it exceeds six hours."""
    return audits.table_freshness(
        read_tables(spark, data_dir, audits.LOAD_TIMES), check_time
    )


def landing_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the archived landing lines that do not match their schema."""
    lines_df = read_table(spark, data_dir, "landing_lines")
    return write_and_read_back(
        tables.QUARANTINED_LINES, find_archived_bad_lines(lines_df)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, duplicate, null and distinct counts for every column of the four entity tables."""
    return audits.column_profile(read_tables(spark, data_dir, ENTITY_TABLES))


def orphan_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each of the seven foreign keys for null and orphaned values."""
    return audits.orphan_keys(
        read_tables(spark, data_dir, ENTITY_TABLES + LOOKUP_TABLES)
    )


def sales_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales excluded from the sales summary and the reasons for exclusion."""
    dataset = Dataset(spark, data_dir)
    raw_tables = read_tables(spark, data_dir, ENTITY_TABLES)
    return audits.excluded_sales(
        raw_tables, dataset.customers, dataset.employees, dataset.products
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily revenue between the employee mart and the sales summary."""
    dataset = Dataset(spark, data_dir)
    reconciliation_df = audits.mart_reconciliation(
        dataset.priced_lines, dataset.customers, dataset.employees
    )
    return cast_decimals_to_double(reconciliation_df)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers, products and salespeople that appear in at least 0.5% of raw sales rows."""
    sales_df = read_table(spark, data_dir, "raw_sales")
    return find_heavy_hitters(
        sales_df, ["customer_id", "product_id", "sales_person_id"]
    )
