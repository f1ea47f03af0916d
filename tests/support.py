"""Helpers for building test inputs and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.schemas import STANDARD_SCHEMAS

# Disable broadcast joins and partition coalescing so small inputs exercise large-data code paths.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in STANDARD_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(name)
    return connection


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted_rows((frame.select(*columns) if columns else frame).collect())


def assert_matches_sql(frame: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that columns and rows match DuckDB's result, allowing floating-point error."""
    expected = connect_duckdb(data_dir).sql(statement)
    assert frame.columns == expected.columns
    actual_rows = rows_of(frame)
    expected_rows = sorted_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, wanted) -> bool:
    if type(actual) is not type(wanted):
        return False
    if isinstance(actual, float):
        return math.isclose(actual, wanted, rel_tol=1e-14)
    return actual == wanted


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def physical_plan(frame: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def write_file(path: Path, *lines: str) -> None:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def local_path(location: str) -> Path:
    """Convert a warehouse location to a local filesystem path."""
    return Path(location.removeprefix("file:"))


def generate_skewed_sales(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ten days of raw sales, with ``customer_id`` 1 in a third and null in a third."""
    return spark.range(count, numPartitions=2).selectExpr(
        "id AS sales_id",
        "id % 3 AS sales_person_id",
        "CASE id div 7 % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 200 END AS customer_id",
        "id % 7 AS product_id",
        "nullif(id % 4, 3) AS quantity",
        "id % 5 / 8 AS discount",
        "0D AS total_price",
        "TIMESTAMP_NTZ '2024-03-01 10:00:00' + make_dt_interval(int(id div 4 % 10)) AS sales_date",
        "string(nullif(id div 6, 5)) AS transaction_number",
    )
