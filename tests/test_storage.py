"""Test warehouse reads and writes, upserts and scratch storage."""

import random
from contextlib import suppress
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import sorted_rows, local_path, rows_of, settings
from tillhouse.storage import deltas
from tillhouse.storage.scratch import get_checkpoint_folder, materialize, scratch_scope
from tillhouse.storage.upsert import upsert
from tillhouse.storage.warehouse import (
    GOLD,
    RAW,
    SILVER,
    Table,
    UnfinishedTableError,
    Warehouse,
)

STOCK_TABLE = Table(
    SILVER,
    "stock",
    "item bigint, shelf int, label string",
    ("item",),
    "shelf",
    cluster=("label",),
)
NOTES_TABLE = Table(GOLD, "notes")


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def create_stock_df(spark, *rows):
    return spark.createDataFrame(rows, STOCK_TABLE.columns)


def list_data_files(warehouse, table) -> dict[str, set[str]]:
    folders = local_path(warehouse.path(table)).glob("*=*")
    return {
        folder.name: {file.name for file in folder.glob("part-*")} for folder in folders
    }


def test_overwrite_replaces_and_append_adds_rows(spark, warehouse):
    warehouse.append(NOTES_TABLE, spark.range(2))
    warehouse.append(NOTES_TABLE, spark.range(1))
    assert rows_of(warehouse.read(NOTES_TABLE)) == [(0,), (0,), (1,)]
    warehouse.overwrite(NOTES_TABLE, spark.range(1).selectExpr("'new' AS other"))
    assert rows_of(spark.sql(f"SELECT other FROM {warehouse.name}_gold.notes")) == [
        ("new",)
    ]


def test_new_catalog_discovers_existing_tables(spark, warehouse):
    warehouse.overwrite(STOCK_TABLE, create_stock_df(spark, (1, 1, "a"), (2, 2, "b")))
    warehouse.overwrite(NOTES_TABLE, spark.range(1))
    reopened = Warehouse(spark, warehouse.location, name=f"{warehouse.name}_again")
    reopened.append(NOTES_TABLE, spark.range(1))
    assert rows_of(reopened.read(STOCK_TABLE)) == [(1, 1, "a"), (2, 2, "b")]
    assert reopened.read(NOTES_TABLE).count() == 2


def test_view_is_not_materialized_and_reflects_source_changes(spark, warehouse):
    view = Table(SILVER, "note_count")
    warehouse.overwrite(NOTES_TABLE, spark.range(2))
    warehouse.publish_view(view, "SELECT count(*) AS n FROM {notes}", notes=NOTES_TABLE)
    warehouse.overwrite(NOTES_TABLE, spark.range(5))
    assert rows_of(warehouse.read(view)) == [(5,)]
    assert not local_path(warehouse.path(view)).exists()


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="no silver table stock"):
        warehouse.read(STOCK_TABLE)
    warehouse.create(STOCK_TABLE)
    assert warehouse.read(STOCK_TABLE).isEmpty()


def run_failing_overwrite(warehouse):
    failing_df = warehouse.spark.range(2).filter(
        "assert_true(id = 0, 'disk full') IS NULL"
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.overwrite(NOTES_TABLE, failing_df)


def test_failed_overwrite_preserves_previous_data(spark, warehouse):
    other_warehouse = Warehouse(
        spark, warehouse.location, name=f"{warehouse.name}_elsewhere"
    )
    for row_count in (2, 3, 4):
        warehouse.overwrite(NOTES_TABLE, spark.range(row_count))
        run_failing_overwrite(warehouse)
        assert spark.table(f"{warehouse.name}_gold.notes").count() == row_count
        assert other_warehouse.read(NOTES_TABLE).count() == row_count


def test_overwrite_can_read_from_target_table(spark, warehouse):
    warehouse.append(NOTES_TABLE, spark.range(2))
    for _ in range(3):
        warehouse.overwrite(
            NOTES_TABLE, warehouse.read(NOTES_TABLE).selectExpr("id + 1 AS id")
        )
    assert rows_of(warehouse.read(NOTES_TABLE)) == [(3,), (4,)]


def test_failed_initial_write_blocks_read_and_append_until_rebuilt(spark, warehouse):
    run_failing_overwrite(warehouse)
    with pytest.raises(UnfinishedTableError):
        warehouse.read(NOTES_TABLE)
    with pytest.raises(UnfinishedTableError):
        warehouse.append(NOTES_TABLE, spark.range(1))
    warehouse.overwrite(NOTES_TABLE, spark.range(3))
    assert warehouse.read(NOTES_TABLE).count() == 3


def test_external_raw_layer_is_read_only(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "own"), raw_location=str(tmp_path / "theirs")
    )
    with pytest.raises(PermissionError):
        warehouse.overwrite(Table(RAW, "raw_sales"), spark.range(1))


def test_large_partition_is_written_as_sorted_files_with_disjoint_ranges(
    spark, warehouse
):
    df = spark.range(4000).selectExpr(
        "id AS item", "1 AS shelf", "string(id % 3) AS label"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.overwrite(STOCK_TABLE, df)
    paths = sorted(local_path(warehouse.path(STOCK_TABLE)).glob("shelf=1/part-*"))
    written = [
        (r.label, r.item)
        for path in paths
        for r in spark.read.parquet(str(path)).collect()
    ]
    assert len(paths) == 8
    assert written == sorted(written)


def test_upsert_rewrites_only_changed_partitions_and_drops_empty_ones(spark, warehouse):
    upsert(
        warehouse,
        STOCK_TABLE,
        create_stock_df(spark, (1, 1, "a"), (2, 2, "b"), (3, 3, "c"), (4, 4, "d")),
    )
    before = list_data_files(warehouse, STOCK_TABLE)
    batch_df = create_stock_df(spark, (1, 2, None), (3, 3, "c"), (None, 5, "e"))
    upsert(warehouse, STOCK_TABLE, batch_df)

    after = list_data_files(warehouse, STOCK_TABLE)
    assert rows_of(warehouse.read(STOCK_TABLE)) == [
        (1, 2, None),
        (2, 2, "b"),
        (3, 3, "c"),
        (4, 4, "d"),
        (None, 5, "e"),
    ]
    assert "shelf=1" not in after
    assert [after[shelf] == before[shelf] for shelf in ("shelf=3", "shelf=4")] == [
        True,
        True,
    ]

    upsert(warehouse, STOCK_TABLE, batch_df)
    assert list_data_files(warehouse, STOCK_TABLE) == after


def test_upserts_and_change_feed_match_reference_dict(spark, warehouse):
    rng = random.Random(4)
    expected, replica = {}, set()

    def apply_change(change):
        replica.difference_update(rows_of(change.before))
        replica.update(rows_of(change.after))

    for _ in range(5):
        items = rng.sample(range(9), 5)
        batch = [
            (item, rng.randint(1, 6), rng.choice(["a", None, "gone"])) for item in items
        ]
        expected.update((row[0], row) for row in batch)
        is_deleted = F.col("label") == "gone"
        upsert(
            warehouse,
            STOCK_TABLE,
            create_stock_df(spark, *batch),
            delete_where=is_deleted,
            follower=apply_change,
        )
        remaining = sorted_rows(row for row in expected.values() if row[2] != "gone")
        assert rows_of(warehouse.read(STOCK_TABLE)) == sorted_rows(replica) == remaining


def test_upsert_moves_row_out_of_min_date_partition(spark, warehouse):
    table = Table(SILVER, "visits", "id bigint, day date", ("id",), "day")
    for day in (date.min, date(2024, 3, 1)):
        upsert(warehouse, table, spark.createDataFrame([(1, day)], table.columns))
    assert rows_of(warehouse.read(table)) == [(1, date(2024, 3, 1))]


def test_upsert_preserves_appended_rows(spark, warehouse):
    warehouse.append(STOCK_TABLE, create_stock_df(spark, (1, 1, "a")))
    upsert(warehouse, STOCK_TABLE, create_stock_df(spark, (2, 2, "b")))
    assert rows_of(warehouse.read(STOCK_TABLE)) == [(1, 1, "a"), (2, 2, "b")]


def test_first_upsert_keeps_rows_when_delete_condition_is_null(spark, warehouse):
    batch_df = create_stock_df(spark, (1, 1, None), (2, 1, "gone"))
    upsert(warehouse, STOCK_TABLE, batch_df, delete_where=F.col("label") == "gone")
    assert rows_of(warehouse.read(STOCK_TABLE)) == [(1, 1, None)]


@pytest.mark.parametrize(
    "point", ["before writing", "between delete and rename", "before dropping"]
)
def test_next_upsert_completes_interrupted_upsert(spark, warehouse, monkeypatch, point):
    upsert(
        warehouse, STOCK_TABLE, create_stock_df(spark, (1, 1, "moves"), (2, 2, "stays"))
    )
    replace_partitions = warehouse.replace_partitions

    def crash_during_replace(table, rows):
        if point == "between delete and rename":
            warehouse.drop_partitions(table, [2])
        if point == "before dropping":
            replace_partitions(table, rows)
        raise SimulatedCrash

    monkeypatch.setattr(warehouse, "replace_partitions", crash_during_replace)
    with pytest.raises(SimulatedCrash):
        upsert(warehouse, STOCK_TABLE, create_stock_df(spark, (1, 2, "moves")))

    restarted = Warehouse(spark, warehouse.location, name=f"{warehouse.name}_restarted")
    upsert(restarted, STOCK_TABLE, create_stock_df(spark, (3, 3, "new")))
    upsert(restarted, STOCK_TABLE, create_stock_df(spark, (2, 2, "edited")))
    upsert(restarted, STOCK_TABLE, create_stock_df(spark, (3, 3, "new")))
    assert rows_of(restarted.read(STOCK_TABLE)) == [
        (1, 2, "moves"),
        (2, 2, "edited"),
        (3, 3, "new"),
    ]


def test_deltas_match_reference_dict_across_compactions_and_crashes(
    spark, warehouse, monkeypatch
):
    def crash_during_drop(table, versions):
        Warehouse.drop_partitions(warehouse, table, versions[:1])
        raise SimulatedCrash

    monkeypatch.setattr(deltas, "MOST_VERSIONS", 2)
    rng = random.Random(2)
    schema = "item bigint, label string"
    table = deltas.define_delta_table(GOLD, "labels", schema, "item")
    expected = dict.fromkeys([None, *range(14)], "first")
    deltas.reset(warehouse, table, spark.createDataFrame(expected.items(), schema))
    for step in range(5):
        batch = {
            item: rng.choice([str(step), "gone"])
            for item in rng.sample(list(expected), 3)
        }
        expected |= batch
        with monkeypatch.context() as patch, suppress(SimulatedCrash):
            if step == 2:
                patch.setattr(warehouse, "drop_partitions", crash_during_drop)
            batch_df = spark.createDataFrame(batch.items(), schema)
            deltas.apply_changes(warehouse, table, batch_df, F.col("label") == "gone")
        remaining = sorted_rows(row for row in expected.items() if row[1] != "gone")
        assert rows_of(deltas.read(warehouse, table)) == remaining
    assert len(warehouse.partitions(table)) <= 2


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with suppress(SimulatedCrash), scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
        raise SimulatedCrash
    assert outer_df.count() == 3
    assert scoped_files and not any(local_path(path).exists() for path in scoped_files)
    assert local_path(scoped_files[0]).is_relative_to(
        local_path(get_checkpoint_folder(spark))
    )
