"""SCD Type 2 history of the prices, categories and home cities that each full export overwrites."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.operators.history import apply_scd2_snapshot
from tillhouse.session import map_concurrently
from tillhouse.storage import tables
from tillhouse.storage.progress import Ledger
from tillhouse.storage.warehouse import Table, Warehouse


def apply_export_to_history(
    warehouse: Warehouse, customers: DataFrame, products: DataFrame, export_date: date
) -> None:
    """Apply a full export to the customer and product history tables.

    Raises:
        ValueError: If a later export has already been recorded.
    """
    ledger = Ledger(warehouse, "recorded_exports")
    if (latest_ordinal := max(ledger.entries(), default=0)) > export_date.toordinal():
        raise ValueError(
            f"the export of {date.fromordinal(latest_ordinal)} has been recorded already"
        )
    ledger.add([export_date.toordinal()])
    snapshots = {tables.CUSTOMER_HISTORY: customers, tables.PRODUCT_HISTORY: products}

    def update_history(table: Table) -> None:
        warehouse.create(table)
        warehouse.overwrite(
            table,
            apply_scd2_snapshot(warehouse.read(table), snapshots[table], export_date),
        )

    map_concurrently(warehouse.spark, update_history, snapshots)


def list_history_versions(warehouse: Warehouse) -> DataFrame:
    """Union the customer history (city, address) and the product history (price, category)."""
    validity_cols = ["valid_from", "valid_to"]
    customers = warehouse.read(tables.CUSTOMER_HISTORY).selectExpr(
        "'customer' AS entity",
        "customer_id AS entity_id",
        *validity_cols,
        "city_id",
        "address",
    )
    products = warehouse.read(tables.PRODUCT_HISTORY).selectExpr(
        "'product' AS entity",
        "product_id AS entity_id",
        *validity_cols,
        "price",
        "category_id",
    )
    return customers.unionByName(products, allowMissingColumns=True)
