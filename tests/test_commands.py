"""Tests that CLI commands on a built warehouse match the catalog queries on its raw tables."""

from datetime import date

import pytest

from tests.support import rows_of
from tillhouse import cli
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.jobs import dashboard
from tillhouse.operators.estimates import estimate_active_customers
from tillhouse.plans.catalog import QUERIES
from tillhouse.storage import tables
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture(scope="module")
def shop(spark, edge_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("shop")), raw_location=edge_dir
    )
    cli.main(["build", "--warehouse", warehouse.location, "--raw", edge_dir])
    return warehouse


def run(warehouse: Warehouse, command: str, *args: str) -> None:
    """Run a CLI command under its own catalog name to simulate a new Spark application."""
    location_args = ["--warehouse", warehouse.location, "--raw", warehouse.raw_location]
    cli.main([command, *args, *location_args, "--name", f"{warehouse.name}_{command}"])


@pytest.mark.parametrize("name", dashboard.REPORTS)
def test_reports_match_queries_over_full_date_range(spark, shop, edge_dir, name):
    report_df = cast_decimals_to_double(
        dashboard.REPORTS[name](dashboard.ReportPeriod(shop))
    )
    assert rows_of(report_df) == rows_of(QUERIES[name](spark, edge_dir))


def test_report_prunes_date_partitions_and_writes_csv(spark, shop, tmp_path):
    period = dashboard.ReportPeriod(shop, date(2024, 1, 7), date(2024, 1, 8))
    assert sum("sales_day=" in path for path in period.summary.inputFiles()) == 2

    date_args = ["--first-day", "2024-01-07", "--last-day", "2024-01-08"]
    run(
        shop,
        "report",
        "region_revenue",
        *date_args,
        "--output",
        f"{tmp_path}/out",
        "--format",
        "csv",
    )
    assert rows_of(spark.read.csv(f"{tmp_path}/out", header=True)) == [
        ("Northland", "28")
    ]


def test_dashboard_command_precomputes_rankings_and_sketches(spark, shop, edge_dir):
    run(shop, "dashboard")
    rankings_df = shop.read(tables.DASHBOARD_RANKINGS)
    sketches_df = shop.read(tables.CUSTOMER_SKETCHES)
    assert rows_of(rankings_df) == rows_of(
        QUERIES["dashboard_refresh"](spark, edge_dir)
    )
    estimates_df = QUERIES["approx_active_customers"](spark, edge_dir)
    assert rows_of(estimate_active_customers(sketches_df)) == rows_of(estimates_df)


def test_audit_command_writes_audit_tables(spark, shop, edge_dir):
    run(shop, "audit", "--check-time", "2024-04-05 09:00")
    for table, query_name in (
        (tables.SOURCE_FRESHNESS, "source_freshness"),
        (tables.COLUMN_PROFILE, "raw_column_profile"),
        (tables.ORPHAN_KEYS, "orphan_key_checks"),
        (tables.EXCLUDED_SALES, "sales_exclusion_audit"),
        (tables.MART_RECONCILIATION, "mart_reconciliation"),
    ):
        actual_df = cast_decimals_to_double(shop.read(table))
        assert rows_of(actual_df) == rows_of(QUERIES[query_name](spark, edge_dir))


def test_query_command_applies_options_and_defaults_to_current_time(
    spark, edge_dir, tmp_path_factory
):
    def run_query(*args):
        output_path = f"{tmp_path_factory.mktemp('query')}/out"
        cli.main(["query", *args, "--source", edge_dir, "--output", output_path])
        return spark.read.parquet(output_path)

    assert run_query("source_freshness").filter("NOT is_stale").isEmpty()
    assert (
        run_query("source_freshness", "--check-time", "2024-03-10 03:00")
        .filter("is_stale")
        .isEmpty()
    )
    assert rows_of(run_query("dim_employees", "--as-of", "2030-01-01"), "age") == [
        (40,),
        (70,),
    ]
    assert rows_of(
        run_query("sales_in_range", "--first-day", "2024-03-02"), "sales_id"
    ) == [(10,)]
    assert (
        run_query("aov_segments", "--edges", "5").count()
        < run_query("aov_segments").count()
    )


def test_load_receipts_command_writes_receipt_lines(spark, warehouse, edge_dir):
    source_path = f"{edge_dir}/receipt_records.parquet"
    cli.main(
        ["load-receipts", "--source", source_path, "--warehouse", warehouse.location]
    )
    expected_df = QUERIES["load_nested_receipts"](spark, edge_dir)
    assert rows_of(warehouse.read(tables.RECEIPT_LINES)) == rows_of(expected_df)
