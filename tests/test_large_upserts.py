"""Tests that upserts into large tables shuffle only the rows affected by a batch."""

import pytest
from pyspark.sql import functions as F
from tests.support import (
    assert_matches_sql,
    sorted_rows,
    local_path,
    rows_of,
)
from tillhouse.operators.staging import clean_sales
from tillhouse.plans.catalog import QUERIES
from tillhouse.plans.crosscheck import load_statements
from tillhouse.storage import sizing, tables
from tillhouse.storage import upsert as upserts
from tillhouse.storage.warehouse import SILVER, Table, Warehouse
from tillhouse.streaming.deliveries import start_sales_upsert
from tillhouse.streaming.runner import read_parquet_stream

STOCK_TABLE = Table(
    SILVER, "stock", "item bigint, shelf int, label string", ("item",), "shelf"
)


@pytest.fixture(autouse=True)
def in_place(monkeypatch) -> dict[Table, list[bool]]:
    """Treat small tables as large, and record per table whether each rewrite avoided a shuffle."""
    shuffle_free_writes = {}
    original_replace_partitions = Warehouse.replace_partitions

    def spy_replace_partitions(warehouse, table, rows):
        shuffle_free_writes.setdefault(table, []).append(
            table.distributed(rows) is rows
        )
        original_replace_partitions(warehouse, table, rows)

    monkeypatch.setattr(Warehouse, "replace_partitions", spy_replace_partitions)
    monkeypatch.setattr(sizing, "task_count", lambda df: 3 if df.inputFiles() else None)
    return shuffle_free_writes


@pytest.fixture
def staged(monkeypatch) -> list[list[tuple]]:
    """Record the ``(item, shelf)`` pairs staged by each upsert."""
    staged_batches = []
    original_publish = upserts._publish

    def spy_publish(warehouse, table, merged_df, *args, **kwargs):
        staged_batches.append(rows_of(merged_df, "item", "shelf"))
        original_publish(warehouse, table, merged_df, *args, **kwargs)

    monkeypatch.setattr(upserts, "_publish", spy_publish)
    return staged_batches


def send(warehouse, *rows):
    batch_df = warehouse.spark.createDataFrame(rows, STOCK_TABLE.columns)
    upserts.upsert(
        warehouse, STOCK_TABLE, batch_df, delete_where=F.col("label") == "gone"
    )


def test_joins_only_rows_affected_by_batch(warehouse, in_place, monkeypatch):
    existing_rows = [(item, item % 2, "old") for item in range(2000)] + [
        (None, 2, "alone")
    ]
    batch = [
        (None, 0, "moved"),
        (1, 1, "old"),
        (2, 1, None),
        (3, 1, "gone"),
        (-1, 3, "new"),
    ]
    send(warehouse, *existing_rows)
    joined_row_counts = []
    original_merge = upserts._merge

    def spy_merge(table, df, *args):
        joined_row_counts.append(df.count())
        return original_merge(table, df, *args)

    monkeypatch.setattr(upserts, "_merge", spy_merge)
    send(warehouse, *batch)
    written_files = set(warehouse.read(STOCK_TABLE).inputFiles())
    send(warehouse, *batch)

    latest_rows = {row[0]: row for row in existing_rows + batch}.values()
    assert rows_of(warehouse.read(STOCK_TABLE)) == sorted_rows(
        row for row in latest_rows if row[2] != "gone"
    )
    assert sorted(warehouse.partitions(STOCK_TABLE)) == ["0", "1", "3"]
    assert set(warehouse.read(STOCK_TABLE).inputFiles()) == written_files
    assert max(joined_row_counts) < 50 and in_place[STOCK_TABLE] == [True]


def test_compacts_fragmented_partitions(warehouse, in_place, monkeypatch):
    monkeypatch.setattr(upserts, "_SPARE_FILES", 0)
    for item in range(4):
        warehouse.append(
            STOCK_TABLE,
            warehouse.spark.createDataFrame([(item, 1, "a")], STOCK_TABLE.columns),
        )
    send(warehouse, (4, 1, "a"))
    assert (
        in_place[STOCK_TABLE] == [False]
        and len(warehouse.read(STOCK_TABLE).inputFiles()) == 1
    )
    assert rows_of(warehouse.read(STOCK_TABLE)) == [(item, 1, "a") for item in range(5)]


def test_incremental_daily_revenue_matches_sql_with_in_place_upserts(
    spark, edge_dir, in_place
):
    name = "daily_revenue_incremental"
    assert_matches_sql(
        QUERIES[name](spark, edge_dir), edge_dir, load_statements()[name]
    )
    assert any(in_place[tables.STG_SALES])


def test_interrupted_in_place_upsert_preserves_unchanged_rows(warehouse, monkeypatch):
    def drop_partition_and_fail(table, rows):
        assert table.in_place
        warehouse.drop_partitions(table, [2])
        raise InterruptedError

    send(warehouse, (1, 1, "moves"), (2, 2, "stays"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "replace_partitions", drop_partition_and_fail)
        send(warehouse, (1, 2, "moves"))
    upserts.complete_pending(warehouse, STOCK_TABLE)
    assert rows_of(warehouse.read(STOCK_TABLE)) == [(1, 2, "moves"), (2, 2, "stays")]


def test_unchanged_partitions_are_not_staged(warehouse, staged):
    send(warehouse, (1, 1, "a"), (2, 1, "a"), (3, 2, "a"), (4, 2, "a"))
    for _ in range(2):
        send(warehouse, (1, 1, "b"), (3, 2, "a"))
    assert staged == [[(1, 1), (1, 1), (2, 1)], []]
    assert rows_of(warehouse.read(STOCK_TABLE)) == [
        (1, 1, "b"),
        (2, 1, "a"),
        (3, 2, "a"),
        (4, 2, "a"),
    ]


def test_insert_only_partition_keeps_existing_files(warehouse, staged):
    existing_rows = [(1, 1, "a"), (2, 2, "a")]
    batch = [(2, 2, "b"), (3, 3, "b"), (None, 1, "b")]
    send(warehouse, *existing_rows)
    original_files = {
        path for path in warehouse.read(STOCK_TABLE).inputFiles() if "shelf=1" in path
    }
    captured = []

    def capture_change(change):
        captured.extend(
            [
                change.partitions,
                *map(rows_of, (change.rows, change.before, change.after)),
            ]
        )

    batch_df = warehouse.spark.createDataFrame(batch, STOCK_TABLE.columns)
    upserts.upsert(warehouse, STOCK_TABLE, batch_df, follower=capture_change)
    assert original_files and original_files < set(
        warehouse.read(STOCK_TABLE).inputFiles()
    )
    assert staged == [[(2, 2), (2, 2), (3, 3), (None, 1)]]
    assert captured == [[1, 2, 3], existing_rows[:1] + batch, existing_rows[1:], batch]
    assert rows_of(warehouse.read(STOCK_TABLE)) == existing_rows[:1] + batch


def test_interrupted_append_recovers_without_data_loss_or_duplicates(
    warehouse, monkeypatch
):
    def append_partially_and_fail(table, rows):
        """Simulate a partial commit: one task's file is in the table, another's is uncommitted."""
        table_dir = local_path(warehouse.path(table))
        rows = rows.drop("shelf")
        rows.filter("label = 'in'").write.parquet(f"{table_dir}/shelf=1", mode="append")
        rows.filter("label = 'out'").write.parquet(
            f"{table_dir}/_temporary/0/task_1_1_m_1/shelf=1"
        )
        raise InterruptedError

    batch = [(2, 1, "in"), (3, 1, "out"), (None, 1, "in")]
    send(warehouse, (1, 1, "stays"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "append", append_partially_and_fail)
        send(warehouse, *batch)
    upserts.complete_pending(warehouse, STOCK_TABLE)
    assert rows_of(warehouse.read(STOCK_TABLE)) == [(1, 1, "stays"), *batch]


def test_interrupted_upsert_recovers_without_shuffle(warehouse, in_place, monkeypatch):
    def raise_interrupted(table, rows):
        raise InterruptedError

    send(warehouse, (1, 1, "a"), (2, 1, "a"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "replace_partitions", raise_interrupted)
        send(warehouse, (1, 1, "b"))
    upserts.complete_pending(warehouse, STOCK_TABLE)
    assert in_place[STOCK_TABLE] == [True]
    assert rows_of(warehouse.read(STOCK_TABLE)) == [(1, 1, "b"), (2, 1, "a")]
