"""Three layers of Parquet tables under one location, registered in the Spark catalog."""

import hashlib
import secrets
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.literals import quote_sql_string
from tillhouse.session import default_settings
from tillhouse.storage import files
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.sizing import task_count
from tillhouse.storage.versions import TableVersions

RAW, SILVER, GOLD = "raw", "silver", "gold"

COMPRESSION = "zstd"

_COMPLETE_MARKER = "_COMPLETE"
_ATTEMPT_ID_SETTING = "mapreduce.job.application.attempt.id"

# Up to this input size, every partition fits in one task and one file.
_SMALL_WRITE_BYTES = 2 * 2**20
_SMALL_WRITE_TASKS = 16


class UnfinishedTableError(RuntimeError):
    """The first version of a table is still being written, or the job that wrote it has failed."""


@dataclass(frozen=True)
class Table:
    """The name and layout of a stored table or view.

    Attributes:
        columns: The schema as DDL. Required for partitioned tables, which have no files when empty.
        key: The primary key columns, for tables that are upserted.
        partition: The partition column. It must never be null.
        cluster: The columns that rows are sorted by within a partition.
        gathered: Whether to rebalance rows by the partition column to reduce the file count.
        in_place: Whether the caller has ensured that each task holds rows of only a few partitions,
            so they can be written without a shuffle. Ignored when comparing tables.
    """

    layer: str
    name: str
    columns: str | None = None
    key: tuple[str, ...] = ()
    partition: str | None = None
    cluster: tuple[str, ...] = ()
    gathered: bool = False
    in_place: bool = field(default=False, compare=False)

    @cached_property
    def column_names(self) -> list[str]:
        """The column names parsed from ``columns``."""
        return StructType.fromDDL(self.columns).fieldNames()

    def in_partitions(self, df: DataFrame, values: Iterable) -> DataFrame:
        """Filter ``df`` to the given partition values, which must not be empty."""
        # Use SQL, since ``isin`` calls the JVM for each value and fails on years before 1000.
        data_type = dict(df.dtypes)[self.partition]
        in_list = ", ".join(
            f"CAST({quote_sql_string(str(value))} AS {data_type})" for value in values
        )
        return df.filter(f"{self.partition} IN ({in_list})")

    def written_in_place(self) -> "Table":
        """Return a copy of this table definition that is written without a shuffle."""
        return replace(self, in_place=True)

    @property
    def order(self) -> list[str]:
        """The sort columns of a keyed table."""
        return list(dict.fromkeys([self.partition, *self.cluster, *self.key]))

    def distributed(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` for writing, co-locating rows with the same key.

        Range partitioning on the partition, cluster and key columns balances tasks even when a day
        or customer is skewed, and gives each file a narrow value range for data skipping. Sampling
        the range boundaries takes an extra pass, so small writes use hash partitioning instead.
        """
        if self.in_place:
            return df
        if not self.key:
            # Rebalancing splits a partition that is too large for one task.
            return df.hint("rebalance", self.partition) if self.gathered else df
        if files.input_size_within(df, _SMALL_WRITE_BYTES):
            return df.repartition(_SMALL_WRITE_TASKS, self.partition)
        if num_tasks := task_count(df):
            return df.repartitionByRange(num_tasks, *self.order)
        return df.repartitionByRange(*self.order)


class Warehouse:
    """Reads and writes tables by layer and name.

    A table is stored under ``<location>/<layer>/<table>.parquet`` and registered in the catalog as
    ``<name>_<layer>.<table>``. The files are the source of truth: a table missing from a session's
    catalog is registered on first use. Each table supports one writer at a time.

    Args:
        name: The prefix of the three namespaces. By default it is derived from the location.
        raw_location: A directory of externally loaded raw tables, used as a read-only raw layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        name: str | None = None,
        raw_location: str | None = None,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.name = (
            name
            or f"tillhouse_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self.raw_location = raw_location and files.qualify_path(spark, raw_location)

    @classmethod
    def scratch(
        cls, spark: SparkSession, raw_location: str | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the checkpoint directory."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), raw_location=raw_location
        )

    def path(self, table: Table) -> str:
        """Return the path of a table's current version."""
        return self._versions(table).current()

    def catalog_name(self, table: Table) -> str:
        """Return a table's qualified name for use in SQL."""
        return f"`{self.name}_{table.layer}`.`{table.name}`"

    def is_listed(self, table: Table) -> bool:
        """Return whether a table or view is registered in the session's catalog."""
        return self.spark.catalog.tableExists(self.catalog_name(table))

    def is_complete(self, table: Table) -> bool:
        """Return whether :meth:`overwrite` has finished writing the table."""
        return files.exists(self.spark, self._marker(table))

    def partitions(self, table: Table) -> list[str]:
        """Return a table's partition values as they appear in its directory names."""
        self._register(table, table.columns)
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.catalog_name(table)}"
        ).collect()
        return [row[0].partition("=")[2] for row in partition_rows]

    def read(self, table: Table) -> DataFrame:
        """Read a table or view. Filters on the partition column prune the directory listing.

        Raises:
            FileNotFoundError: If it has been neither created nor published.
            UnfinishedTableError: If its first version is only partially written.
        """
        self._require_finished(table)
        self._register(table, table.columns)
        df = self.spark.table(self.catalog_name(table))
        # Restore the declared column order; the catalog moves the partition column to the end.
        return df.selectExpr(*table.column_names) if table.partition else df

    def create(self, table: Table, schema_ddl: str | None = None) -> None:
        """Create an empty table and its namespace if they do not exist."""
        self._require_own(table)
        self._require_finished(table)
        if table.partition:
            files.make_folder(self.spark, self.path(table))
        else:
            files.touch(self.spark, self._marker(table))
        self._register(table, table.columns or schema_ddl)

    def overwrite(
        self, table: Table, df: DataFrame, *, deduplicate: bool = False
    ) -> None:
        """Overwrite a whole table, creating it and its namespace if needed.

        The old version stays readable until the new one is complete, so ``df`` may read from it.

        Args:
            deduplicate: Drop duplicate rows of a keyed table. Sorting makes them adjacent, so this
                needs no extra shuffle, but all duplicates of a row go to one task.
        """
        self.draft(table, _prepare_for_write(table, df, deduplicate))
        self.publish(table, df.schema.toNullable().toDDL())

    def draft(self, table: Table, df: DataFrame) -> str:
        """Write a table's next version without publishing it, and return its path."""
        self._require_own(table)
        path = self._versions(table).draft()
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            path, mode="overwrite", partitionBy=table.partition, compression=COMPRESSION
        )
        files.touch(self.spark, f"{path}/{_COMPLETE_MARKER}")
        return path

    def publish(self, table: Table, schema_ddl: str | None = None) -> None:
        """Make a table's draft its current version and update the catalog."""
        self._versions(table).publish()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name(table)}")
        self._register(table, table.columns or schema_ddl)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, creating it and its namespace if needed."""
        # Randomize the attempt ID, or this write would also commit a killed write's finished tasks.
        with default_settings(
            self.spark, {_ATTEMPT_ID_SETTING: str(secrets.randbits(31))}
        ):
            self._insert(table, df, overwrite=False)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave all others untouched."""
        if table.partition is None:
            raise ValueError(f"{table.name} is not partitioned")
        self._insert(table, df, overwrite=True)

    def drop_partitions(self, table: Table, values: Iterable) -> None:
        """Truncate the given partitions and drop them from the table."""
        name = self.catalog_name(table)
        for value in values:
            partition_spec = (
                f"PARTITION ({table.partition} = {quote_sql_string(str(value))})"
            )
            nulls = ", ".join(["NULL"] * (len(table.column_names) - 1))
            self.spark.sql(
                f"INSERT OVERWRITE {name} {partition_spec} SELECT {nulls} WHERE false"
            )
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition_spec}")

    def publish_view(self, view: Table, query: str, **sources: Table) -> None:
        """Publish a query as a catalog view, resolving its ``{placeholders}`` from ``sources``."""
        for table in sources.values():
            self._require_finished(table)
            self._register(table, table.columns)
        self._create_namespace(view.layer)
        view_sql = query.format(
            **{alias: self.catalog_name(table) for alias, table in sources.items()}
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name(view)} AS {view_sql}"
        )

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        self.create(table, df.schema.toNullable().toDDL())
        name = self.catalog_name(table)
        aligned_df = df.select(self.spark.table(name).columns)
        _prepare_for_write(table, aligned_df).write.insertInto(name, overwrite)
        # A micro-batch writes through its own session, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(name)

    def _register(self, table: Table, schema_ddl: str | None) -> None:
        name = self.catalog_name(table)
        path = self.path(table)
        version = f"version {self._versions(table).latest()}"
        if self.is_listed(table):
            # Another session may have published a newer version. Views have no description.
            if self.spark.catalog.getTable(name).description in (None, version):
                return
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        if not files.exists(self.spark, path):
            raise FileNotFoundError(
                f"there is no {table.layer} table {table.name} at {path}"
            )
        self._create_namespace(table.layer)
        schema_clause = f"({schema_ddl})" if schema_ddl else ""
        options = f"partitionOverwriteMode 'dynamic', compression '{COMPRESSION}'"
        partition_clause = f"OPTIONS ({options}) PARTITIONED BY ({table.partition})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {schema_clause} USING parquet "
            f"{partition_clause if table.partition else ''} LOCATION {quote_sql_string(path)} COMMENT '{version}'"
        )
        if table.partition:
            self.spark.catalog.recoverPartitions(name)

    def _create_namespace(self, layer: str) -> None:
        quoted_path = quote_sql_string(f"{self.location}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}_{layer}` LOCATION {quoted_path}"
        )

    def _versions(self, table: Table) -> TableVersions:
        layer_path = (
            self.raw_location
            if self._is_borrowed(table)
            else f"{self.location}/{table.layer}"
        )
        return TableVersions(self.spark, f"{layer_path}/{table.name}.parquet")

    def _is_borrowed(self, table: Table) -> bool:
        return table.layer == RAW and self.raw_location is not None

    def _marker(self, table: Table) -> str:
        return f"{self.path(table)}/{_COMPLETE_MARKER}"

    def _require_finished(self, table: Table) -> None:
        """Raise if a table is partially written.

        Partitioned tables are exempt, because the next upsert or load repairs them.
        """
        if table.partition or self._is_borrowed(table) or self.is_complete(table):
            return
        if files.exists(self.spark, self.path(table)):
            raise UnfinishedTableError(
                f"{table.name} is half written; run its job again"
            )

    def _require_own(self, table: Table) -> None:
        if self._is_borrowed(table):
            raise PermissionError(f"the raw layer at {self.raw_location} is read-only")


def _prepare_for_write(
    table: Table, df: DataFrame, deduplicate: bool = False
) -> DataFrame:
    """Repartition ``df`` for writing; for a keyed table, also sort and optionally deduplicate."""
    df = table.distributed(df)
    sort_columns = table.order
    if not table.key:
        return df
    return (
        df.dropDuplicates(sort_columns) if deduplicate else df
    ).sortWithinPartitions(*sort_columns)
