"""End-to-end tests for the batch jobs. The malformed input files are synthetic."""

from datetime import date

import pytest

from tests import edge_cases
from tests.support import rows_of
from tillhouse import cli
from tillhouse.jobs import drops, history, models
from tillhouse.operators.history import get_versions_as_of
from tillhouse.plans import quality
from tillhouse.sources.schemas import ENTITY_TABLES, LOOKUP_TABLES
from tillhouse.sources.tables import read_table
from tillhouse.storage import tables
from tillhouse.storage.warehouse import Warehouse

BUILD_OPTIONS = models.BuildOptions(as_of=date(2024, 4, 5))
MODEL_TABLES = [
    tables.STG_SALES,
    tables.DIM_CUSTOMERS,
    tables.DIM_EMPLOYEES,
    tables.DIM_PRODUCTS,
    tables.SALES_SUMMARY,
    tables.EMPLOYEE_PERFORMANCE,
    tables.CUSTOMER_BEHAVIOR,
]


def raise_interrupted(*args, **kwargs):
    raise InterruptedError


def fail_on_rerun(*args, **kwargs):
    raise AssertionError("a finished stage ran again")


def simulate_restart(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse files under a new catalog name to simulate a new Spark application."""
    return Warehouse(
        warehouse.spark,
        warehouse.location,
        name=f"{warehouse.name}_restarted",
        raw_location=warehouse.raw_location,
    )


def no_raw_tables_published(warehouse: Warehouse) -> bool:
    return not any(
        map(warehouse.is_complete, map(tables.raw, ENTITY_TABLES + LOOKUP_TABLES))
    )


def test_test_mode_deterministically_limits_models_to_100_rows(
    spark, medium_dir, tmp_path
):
    def build_and_collect(raw_location):
        warehouse = Warehouse.scratch(spark, raw_location)
        models.build_models(warehouse, models.BuildOptions(test_mode=True))
        return [rows_of(warehouse.read(model)) for model in MODEL_TABLES]

    for name in ENTITY_TABLES + LOOKUP_TABLES:
        repartitioned_df = read_table(spark, medium_dir, name).repartition(3)
        repartitioned_df.write.parquet(f"{tmp_path}/{name}.parquet")
    baseline = build_and_collect(medium_dir)
    assert build_and_collect(str(tmp_path)) == baseline
    assert list(map(len, baseline[:4])) == [100] * 4
    assert all(10 < len(mart) <= 100 for mart in baseline[4:])


def test_history_reconstructs_each_export_as_of_its_date(spark, warehouse):
    def apply_export(export, day):
        export_dfs = [
            edge_cases.table(spark, f"{export}_{name}")
            for name in ("customers", "products")
        ]
        history.apply_export_to_history(warehouse, *export_dfs, date(2024, 4, day))

    for export, day in [
        ("raw", 1),
        ("later", 2),
        ("later", 2),
        ("later", 9),
        ("raw", 9),
    ]:
        apply_export(export, day)
    history_df = warehouse.read(tables.CUSTOMER_HISTORY)
    for export, day in [("raw", 1), ("later", 2), ("later", 8), ("raw", 9)]:
        snapshot_df = get_versions_as_of(history_df, date(2024, 4, day)).drop(
            "valid_from", "valid_to"
        )
        assert rows_of(snapshot_df) == rows_of(
            edge_cases.table(spark, f"{export}_customers").distinct()
        )
    assert history_df.filter("customer_id = 2").count() == 1
    with pytest.raises(ValueError, match="2024-04-09"):
        apply_export("raw", 3)


def test_quarantine_results_match_for_landing_directory_and_archive(
    spark, warehouse, edge_dir, tmp_path
):
    landing_dir = edge_cases.write_drops(tmp_path / "raw")
    cli.main(["quarantine", "--source", landing_dir, "--warehouse", warehouse.location])
    expected_df = quality.landing_bad_lines(spark, edge_dir)
    assert rows_of(warehouse.read(tables.QUARANTINED_LINES)) == rows_of(expected_df)


def test_check_drops_fails_when_files_are_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="10 expected files"):
        cli.main(["check-drops", "--source", edge_cases.write_drops(tmp_path)])


def test_query_command_writes_parquet_output(spark, edge_dir, tmp_path):
    cli.main(
        [
            "query",
            "region_revenue",
            "--source",
            edge_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert rows_of(result_df) == [("Côte d'Est", 210), ("Northland", 31)]
