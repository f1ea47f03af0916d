"""Queries over the nested point-of-sale exports in ``receipt_records``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.loads import load_receipts
from tillhouse.sources.inference import infer_schema
from tillhouse.sources.tables import read_table
from tillhouse.storage import tables
from tillhouse.storage.warehouse import Warehouse


def infer_nested_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the path, warehouse type and mode of every field present in any receipt."""
    return infer_schema(read_table(spark, data_dir, "receipt_records"), "record_json")


def load_nested_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the receipts into typed sale lines, then write and return them."""
    warehouse = Warehouse.scratch(spark)
    load_receipts(warehouse, read_table(spark, data_dir, "receipt_records"))
    return warehouse.read(tables.RECEIPT_LINES)
