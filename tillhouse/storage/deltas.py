"""Merge-on-read tables for updates that span the whole key space, such as per-customer totals.

Partitioning cannot isolate such updates, so a copy-on-write upsert would rewrite the entire table.
Instead, each batch of changes is appended as a new ``version``, and readers select the latest row
per key. Deltas are compacted into the base (oldest) version only once they are large relative to
it, which keeps write cost proportional to the amount of changed data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Table, Warehouse

MOST_VERSIONS = 16


def define_delta_table(layer: str, name: str, columns: str, key: str) -> Table:
    """Define a merge-on-read table with the given columns. Null is treated as a valid key."""
    return Table(
        layer, name, f"{columns}, deleted boolean, version bigint", (key,), "version"
    )


def reset(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Overwrite the table with ``df`` as the new base version."""
    warehouse.overwrite(
        table, _add_version_column(df.withColumn("deleted", F.lit(False)), 0)
    )


def apply_changes(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    delete_where: Column | None = None,
) -> None:
    """Idempotently upsert ``changes``, which must contain at most one row per key.

    Args:
        delete_where: Condition for rows whose key should be deleted rather than upserted.
    """
    warehouse.create(table)
    is_deleted = F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
    _add_version(warehouse, table, changes.withColumn("deleted", is_deleted))
    if len(_versions(warehouse, table)) > MOST_VERSIONS:
        compact(warehouse, table)


def read(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the latest row for each key, excluding deleted keys."""
    latest = _merge_versions(warehouse, table, _versions(warehouse, table))
    return latest.filter("NOT deleted").drop("deleted")


def compact(warehouse: Warehouse, table: Table) -> None:
    """Merge the deltas into one version, including the base if they total at least half its rows.

    Safe to interrupt: the merged version is fully written before the versions it replaces are
    dropped, oldest first.
    """
    row_counts = dict(warehouse.read(table).groupBy("version").count().collect())
    base_version, *delta_versions = versions = sorted(row_counts)
    if 2 * sum(map(row_counts.get, delta_versions)) < row_counts[base_version]:
        versions = delta_versions
    _add_version(
        warehouse, table, materialize(_merge_versions(warehouse, table, versions))
    )
    warehouse.drop_partitions(table, versions)


def _merge_versions(
    warehouse: Warehouse, table: Table, versions: list[int]
) -> DataFrame:
    """Return the latest row for each key across ``versions``.

    The oldest version is the largest, so it is filtered with an anti join instead of being ranked.
    """
    stored = warehouse.read(table)
    base_version = min(versions, default=0)
    [key] = table.key
    changes = stored.filter(F.col("version") > base_version)
    row_num = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("version")))
    latest_changes = changes.withColumn("age", row_num).filter("age = 1").drop("age")
    changed_keys = changes.select(F.col(key).alias("changed"))
    unchanged_rows = stored.filter(F.col("version") == base_version).join(
        changed_keys, F.col(key).eqNullSafe(F.col("changed")), "left_anti"
    )
    return unchanged_rows.union(latest_changes).drop("version")


def _versions(warehouse: Warehouse, table: Table) -> list[int]:
    return sorted(map(int, warehouse.partitions(table)))


def _add_version(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    version = max(_versions(warehouse, table), default=0) + 1
    warehouse.replace_partitions(table, _add_version_column(df, version))


def _add_version_column(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn("version", F.lit(version).cast("bigint"))
