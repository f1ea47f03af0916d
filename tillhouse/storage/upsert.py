"""Keyed upserts into partitioned Parquet tables.

Plain Parquet has no ``MERGE``, and replacing several partitions is not atomic. An upsert therefore
first stages the merged content of the candidate partitions, and only then publishes those that
changed. Publishing is idempotent, so the next run completes an interrupted upsert.

For a large table, only the changed partitions are staged. Rows unaffected by the batch are copied
from file to file without a shuffle; in partitions that only receive new keys, they are not copied
at all. The batch's rows are written to separate files until the file count exceeds a threshold, at
which point the partitions are compacted.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.storage import files, sieve, sizing
from tillhouse.storage.key_ranges import KeyRangeIndex
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.warehouse import COMPRESSION, Table, Warehouse

_STAGED, _PUBLISHED = ".staged", ".published"
# Suffix of a staging directory that can be published without a shuffle.
_IN_PLACE_SUFFIX = "-in-place"

# Average number of extra files allowed per partition, beyond what its size requires.
_SPARE_FILES = 16

# Aggregate expressions that classify a partition by the merge actions (``_fate``) of its rows.
_HAS_CHANGED = """
    bool_or(_fate IN ('replaced', 'appended'))
    OR count_if(_fate = 'sent') > count_if(_fate = 'matched')"""
_IS_EMPTIED = "bool_and(_fate = 'replaced')"
_IS_APPEND_ONLY = "bool_and(_fate = 'appended')"


@dataclass(frozen=True)
class ChangeSet:
    """The changes an upsert made to a table.

    Attributes:
        partitions: The partitions whose content changed, including emptied ones.
        rows: The full content of those partitions after the upsert.
        before: The row versions that were replaced or deleted.
        after: The row versions that were added.
        emptied: The partitions that have no rows left.
    """

    partitions: list
    rows: DataFrame
    before: DataFrame
    after: DataFrame
    emptied: list


ChangeListener = Callable[[ChangeSet], None]


def upsert(
    warehouse: Warehouse,
    table: Table,
    batch: DataFrame,
    *,
    candidate_partitions: list | None = None,
    delete_where: Column | None = None,
    follower: ChangeListener | None = None,
) -> None:
    """Update the stored rows that match a key in ``batch``, and insert the rest of ``batch``.

    The first call creates the table. A row may move to another partition. Unchanged partitions
    keep their files, so replaying a batch writes nothing.

    Args:
        batch: At most one row per key. It is read more than once.
        candidate_partitions: All partitions that the batch's rows may enter or leave, if known.
            Defaults to a lookup in the table's :class:`KeyRangeIndex`, or a key scan without one.
        delete_where: Condition selecting the rows of ``batch`` whose key should be deleted.
        follower: Callback that updates derived tables. It is part of the upsert and is rerun
            after an interruption, so it must be idempotent.
    """
    deleted = F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
    warehouse.create(table)
    complete_pending(warehouse, table, follower)
    index = KeyRangeIndex(warehouse, table)
    has_index = index.exists()
    if follower is None and not has_index and not warehouse.partitions(table):
        # Skip staging: an empty table has no rows to merge with or to lose on failure.
        warehouse.overwrite(table, batch.filter(~deleted))
        return

    stored = warehouse.read(table)
    candidates = candidate_partitions or _find_candidate_partitions(
        table, stored, batch, index if has_index else None
    )
    if not candidates:
        return
    if has_index:
        index.add(batch)
    stored = table.in_partitions(stored, candidates)
    merge_fn = _merge
    if _can_merge_in_place(stored, len(candidates)):
        table = table.written_in_place()
        merge_fn = partial(_merge_in_place, warehouse)

    spark = warehouse.spark
    suffix = _IN_PLACE_SUFFIX if table.in_place else ""
    staging_path = f"{_get_staging_root(warehouse, table)}/{uuid.uuid4().hex}{suffix}"
    with scratch_scope(spark), sizing.sized_scans(stored):
        merged = merge_fn(table, stored, batch, deleted)
        merged.write.parquet(staging_path, compression=COMPRESSION)
    files.touch(spark, staging_path + _STAGED)
    _publish(
        warehouse,
        table,
        spark.read.schema(merged.schema).parquet(staging_path),
        follower,
    )

    # This call created both paths. Delete the marker first so partial data is never published.
    for path in (staging_path + _STAGED, staging_path):
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        if not file_system.delete(hadoop_path, True):
            raise OSError(f"could not remove {path}")


def complete_pending(
    warehouse: Warehouse, table: Table, follower: ChangeListener | None = None
) -> None:
    """Publish any upsert that an earlier run staged but did not finish.

    That run's staged files are marked as published but not deleted.
    """
    staging_root = _get_staging_root(warehouse, table)
    names = files.list_names(warehouse.spark, staging_root)
    for name in names:
        if name + _STAGED in names and name + _PUBLISHED not in names:
            merged = warehouse.spark.read.parquet(f"{staging_root}/{name}")
            target = (
                table.written_in_place() if name.endswith(_IN_PLACE_SUFFIX) else table
            )
            _publish(warehouse, target, merged, follower, resumed=True)
            files.touch(warehouse.spark, f"{staging_root}/{name}{_PUBLISHED}")


def rewrite_partitions(
    warehouse: Warehouse, table: Table, partitions: list, df: DataFrame
) -> None:
    """Overwrite the given partitions with ``df``, dropping those that receive no rows."""
    df = materialize(df)
    non_empty_partitions = df.agg(F.collect_set(table.partition)).first()[0]
    warehouse.replace_partitions(table, df)
    warehouse.drop_partitions(table, set(partitions) - set(non_empty_partitions))


def _get_staging_root(warehouse: Warehouse, table: Table) -> str:
    return f"{warehouse.location}/_upserts/{table.layer}/{table.name}"


def _find_candidate_partitions(
    table: Table, stored: DataFrame, batch: DataFrame, index: KeyRangeIndex | None
) -> list:
    """Return the batch's partitions, plus those that may already contain one of its keys."""
    partitions_df = batch.select(table.partition)
    if index is not None:
        partitions_df = partitions_df.union(index.holders(batch))
    elif table.partition not in table.key:
        matched_df = stored.alias("old").join(
            batch.alias("new"), _build_key_condition(table), "left_semi"
        )
        partitions_df = partitions_df.union(matched_df.select(table.partition))
    return partitions_df.agg(F.collect_set(table.partition)).first()[0]


def _can_merge_in_place(stored: DataFrame, num_partitions: int) -> bool:
    """Return whether the stored data is large and not fragmented into small files."""
    num_tasks = sizing.task_count(stored)
    return (
        bool(num_tasks)
        and files.count_input_files(stored) <= num_tasks + _SPARE_FILES * num_partitions
    )


def _merge_in_place(
    warehouse: Warehouse,
    table: Table,
    stored: DataFrame,
    batch: DataFrame,
    deleted: Column,
) -> DataFrame:
    """Like :func:`_merge`, but shuffle only the stored rows that may match a key in the batch.

    These rows determine which partitions change; the other partitions are omitted. So are the
    stored rows of a partition that only receives new keys, whose batch rows are ``appended``.
    """
    candidate_df, unaffected_df = sieve.split(
        stored, batch.select(table.key[-1]), table.key[-1]
    )
    merged = materialize(_merge(table, candidate_df, batch, deleted))
    changed = {change.value for change in _collect_partition_changes(table, merged)}
    # After an interruption, rows appended to a partition missing from the catalog are not visible.
    registered = set(warehouse.partitions(table))
    append_only = {
        value
        for value in changed - _find_matched_partitions(table, merged)
        if str(value) in registered
    }
    to_rewrite = changed - append_only
    appended_df = _filter_partitions(
        table, _filter_by_merge_action(merged, "sent"), append_only
    ).select("*", F.lit("appended"))
    rebalanced_df = (
        _filter_partitions(table, merged, to_rewrite)
        .union(appended_df)
        .hint("rebalance", table.partition)
    )
    return (
        _filter_partitions(table, unaffected_df, to_rewrite)
        .withColumn("_fate", F.lit("kept"))
        .union(rebalanced_df)
    )


def _find_matched_partitions(table: Table, merged: DataFrame) -> set:
    """Return the old and new partitions of keys present in both the table and the batch."""
    old_df = _filter_by_merge_action(merged, "matched", "replaced")
    new_df = _filter_by_merge_action(merged, "sent")
    updates_df = new_df.alias("new").join(
        old_df.alias("old"), _build_key_condition(table), "left_semi"
    )
    return set(old_df.union(updates_df).agg(F.collect_set(table.partition)).first()[0])


def _merge(
    table: Table, stored: DataFrame, batch: DataFrame, deleted: Column
) -> DataFrame:
    """Union the stored and batch rows, tagging each with its merge action in ``_fate``.

    A stored row is ``kept`` if its key is not in the batch, ``matched`` if the batch has an
    identical row, and otherwise ``replaced``. Batch rows other than deletes are ``sent``. Unlike a
    full outer join, this lets Spark broadcast a small batch and avoid shuffling the stored rows.
    """
    columns = stored.columns
    new_df = batch.select(
        *table.key, F.struct(*columns).alias("row"), deleted.alias("deleted")
    )
    is_unchanged = ~F.col("new.deleted") & (F.col("new.row") == F.struct("old.*"))
    merge_action = (
        F.when(F.isnull("new.deleted"), "kept")
        .when(is_unchanged, "matched")
        .otherwise("replaced")
    )
    return (
        stored.alias("old")
        .join(new_df.alias("new"), _build_key_condition(table), "left")
        .select("old.*", merge_action.alias("_fate"))
        .union(batch.filter(~deleted).select(*columns, F.lit("sent")))
    )


def _build_key_condition(table: Table) -> Column:
    return F.expr(
        " AND ".join(f"old.{column} <=> new.{column}" for column in table.key)
    )


def _filter_by_merge_action(merged: DataFrame, *actions: str) -> DataFrame:
    return merged.filter(F.col("_fate").isin(*actions)).drop("_fate")


def _filter_partitions(
    table: Table, df: DataFrame, partitions: Collection
) -> DataFrame:
    return table.in_partitions(df, partitions) if partitions else df.limit(0)


def _collect_partition_changes(table: Table, merged: DataFrame) -> list[Row]:
    """Return each changed partition's ``value``, ``emptied`` and ``extended`` (append-only)."""
    return (
        merged.groupBy(F.col(table.partition).alias("value"))
        .agg(
            F.expr(_HAS_CHANGED).alias("changed"),
            F.expr(_IS_EMPTIED).alias("emptied"),
            F.expr(_IS_APPEND_ONLY).alias("extended"),
        )
        .filter("changed")
        .collect()
    )


def _publish(
    warehouse: Warehouse,
    table: Table,
    merged: DataFrame,
    follower: ChangeListener | None,
    *,
    resumed: bool = False,
) -> None:
    partition_changes = _collect_partition_changes(table, merged)
    changed = sorted(change.value for change in partition_changes)
    if not changed:
        return

    to_rewrite = [change.value for change in partition_changes if not change.extended]
    current_df = _filter_partitions(
        table, _filter_by_merge_action(merged, "kept", "sent"), to_rewrite
    )
    if to_rewrite:
        with sizing.sized_scans(current_df):
            warehouse.replace_partitions(table, current_df)
    emptied = [change.value for change in partition_changes if change.emptied]
    warehouse.drop_partitions(table, emptied)
    if append_only := [change.value for change in partition_changes if change.extended]:
        appended_df = _filter_by_merge_action(merged, "appended")
        if resumed:
            appended_df = _find_unwritten_rows(
                warehouse, table, appended_df, append_only
            )
        with sizing.sized_scans(merged):
            warehouse.append(table, appended_df)
        current_df = current_df.unionByName(
            table.in_partitions(warehouse.read(table), append_only)
        )
    if follower is not None:
        added_df = _filter_by_merge_action(merged, "sent", "appended").subtract(
            _filter_by_merge_action(merged, "matched")
        )
        follower(
            ChangeSet(
                changed,
                current_df,
                _filter_by_merge_action(merged, "replaced"),
                added_df,
                emptied,
            )
        )


def _find_unwritten_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, partitions: list
) -> DataFrame:
    """Return the rows that an interrupted append did not write to their partitions."""
    stored = table.in_partitions(warehouse.read(table), partitions)
    # An interrupted write leaves the session's cached file listing stale.
    warehouse.spark.catalog.refreshTable(warehouse.catalog_name(table))
    candidate_df, _ = sieve.split(stored, df.select(table.key[-1]), table.key[-1])
    missing_df = df.alias("new").join(
        candidate_df.alias("old"), _build_key_condition(table), "left_anti"
    )
    return missing_df.hint("rebalance", table.partition)
