"""Readers for raw tables stored as Parquet."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.schemas import STANDARD_SCHEMAS
from tillhouse.storage.versions import TableVersions


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema to avoid a schema inference job."""
    path = TableVersions(spark, f"{folder}/{name}.parquet").current()
    return spark.read.schema(STANDARD_SCHEMAS[name]).parquet(path)


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple tables from a folder and return them keyed by name."""
    return {name: read_table(spark, folder, name) for name in names}
