"""Readers for the landing zone. Each delivery is a numbered *drop*: ``<drop_id>/<file_name>``."""

import re
from collections.abc import Collection, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.operators.joins import union_all
from tillhouse.sources.csv_files import (
    CheckedFiles,
    check_files,
    check_lines,
    located_lines,
)
from tillhouse.sources.schemas import ENTITY_TABLES, STANDARD_SCHEMAS, file_name_of
from tillhouse.storage import files

EXPECTED_FILES = tuple(map(file_name_of, ENTITY_TABLES))

_DROP_ID_SQL = "try_cast(split_part(file_path, '/', -2) AS bigint)"


def build_manifest(
    spark: SparkSession, root: str, prefix: str = "", contains: str = "."
) -> DataFrame:
    """List files recursively, returning ``file_path`` (relative to ``root``) and ``size_bytes``.

    File contents are not read. Empty files and hidden or metadata files (names starting with ``_``
    or ``.``) are excluded.

    Args:
        prefix: Required prefix of the relative path. Only its directory part is listed.
        contains: Literal substring that the file name must contain.
    """
    root = files.qualify_path(spark, root).rstrip("/")
    folder = f"{root}/{prefix.rpartition('/')[0]}"
    if not files.exists(spark, folder):
        return spark.createDataFrame([], "file_path string, size_bytes bigint")
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return (
        listing.select(
            F.substr("path", F.lit(len(root) + 2)).alias("file_path"),
            F.col("length").alias("size_bytes"),
        )
        .filter(F.col("file_path").startswith(prefix))
        .filter(F.substring_index("file_path", "/", -1).contains(contains))
    )


def find_missing_files(
    spark: SparkSession,
    landing_dir: str,
    expected_names: Sequence[str] = EXPECTED_FILES,
) -> DataFrame:
    """Return the ``drop_id`` and ``file_name`` of each expected file that is missing from a drop.

    File names must match exactly. A zero-byte file has no header and counts as missing.
    """
    folders = pa.table(
        {"folder": pa.array(list(list_drop_folders(spark, landing_dir)), pa.string())}
    )
    file_name_col = F.explode(F.lit(list(expected_names)))
    expected_files = spark.createDataFrame(folders).withColumn(
        "file_name", file_name_col
    )
    landed_files = build_manifest(spark, landing_dir, contains="")
    join_condition = F.col("file_path") == F.concat_ws("/", "folder", "file_name")
    return expected_files.join(landed_files, join_condition, "left_anti").select(
        F.col("folder").cast("bigint").alias("drop_id"), "file_name"
    )


def list_drop_folders(spark: SparkSession, landing_dir: str) -> dict[str, int]:
    """Return a mapping of folder name to drop ID."""
    numeric_names = filter(
        re.compile(r"[+-]?[0-9]+").fullmatch, files.list_names(spark, landing_dir)
    )
    return {name: int(name) for name in numeric_names if abs(int(name)) < 2**63}


def read_drop_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    landing_dir: str,
    table: str,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Read a table's raw lines and their source locations from ``folders`` (default: all drops)."""
    paths = [f"{landing_dir}/{folder}" for folder in folders] or landing_dir
    text_df = reader.text(
        paths, recursiveFileLookup=True, pathGlobFilter=file_name_of(table)
    )
    depth = len(re.findall("[^/]+", files.qualify_path(spark, landing_dir))) + 2
    is_drop_file = (
        f"regexp_count(file_path, '[^/]+') = {depth} AND {_DROP_ID_SQL} IS NOT NULL"
    )
    return located_lines(text_df).filter(is_drop_file)


def read_drops(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    schemas: Mapping[str, str] = STANDARD_SCHEMAS,
    skip_drop_ids: Collection[int] = (),
) -> CheckedFiles:
    """Read a table's file from every drop and validate it against its schema in ``schemas``.

    Args:
        skip_drop_ids: IDs of drops whose files should not be read.
    """
    skipped_ids = set(skip_drop_ids)
    new_folders = [
        name
        for name, drop_id in list_drop_folders(spark, landing_dir).items()
        if drop_id not in skipped_ids
    ]
    lines = read_drop_lines(
        spark, spark.read, landing_dir, table, new_folders if skipped_ids else ()
    )
    return check_files(lines if new_folders else lines.limit(0), schemas[table])


def find_archived_bad_lines(landing_lines: DataFrame) -> DataFrame:
    """Return the invalid lines from an archive table that stores landed files one row per line."""
    data_lines = landing_lines.filter("line_no > 1 AND line_text != ''")
    return union_all(
        check_lines(
            data_lines.filter(F.col("file_name") == file_name_of(table)),
            STANDARD_SCHEMAS[table],
        )
        .filter("reason IS NOT NULL")
        .select("drop_id", "file_name", "line_no", "reason", "bad_column", "line_text")
        for table in ENTITY_TABLES
    )


def replace_path_with_drop_id(df: DataFrame) -> DataFrame:
    """Replace the ``file_path`` column with a leading ``drop_id`` column parsed from it."""
    return df.selectExpr(f"{_DROP_ID_SQL} AS drop_id", "*").drop("file_path")
