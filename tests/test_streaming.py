"""Check that streaming results match batch despite out-of-order data, duplicates and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import edge_cases
from tests.support import local_path, rows_of, write_file
from tillhouse.jobs.models import publish_dimensions
from tillhouse.operators import customers, rfm
from tillhouse.plans.dataset import OPTIONS, Dataset, create_staged_warehouse
from tillhouse.storage import tables
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import deliveries, landing, runner, sales


@pytest.fixture
def shop(spark, edge_dir) -> Warehouse:
    warehouse = Warehouse.scratch(spark, raw_location=edge_dir)
    publish_dimensions(warehouse, OPTIONS)
    return warehouse


def run_and_crash_before_commit(warehouse: Warehouse, start_query) -> None:
    """Run a streaming query that writes rows and then fails before committing its checkpoint."""
    replace_partitions = warehouse.replace_partitions

    def write_then_fail(table, rows):
        replace_partitions(table, rows)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse, "replace_partitions", write_then_fail)
        start_query().awaitTermination()


def replay_with_failure(warehouse: Warehouse, input_dir, table: str, start_job) -> None:
    """Stream the second half of a table, then the first half with a crash, then duplicate rows."""
    spark = warehouse.spark
    lines = edge_cases.CSV_LINES[table]

    def write_batch(batch):
        edge_cases.table(spark, table, batch).coalesce(1).write.parquet(
            str(input_dir), mode="append"
        )

    def start_query():
        return start_job(
            warehouse, runner.read_parquet_stream(spark, str(input_dir), table, 1)
        )

    write_batch(lines[7:])
    start_query().awaitTermination()
    write_batch(lines[:7])
    run_and_crash_before_commit(warehouse, start_query)
    write_batch(lines[:9])
    start_query().awaitTermination()


def test_weekly_activity_matches_batch(spark, shop, edge_dir, tmp_path):
    replay_with_failure(shop, tmp_path, "raw_sales", sales.start_weekly_activity)
    expected = customers.compute_weekly_activity(Dataset(spark, edge_dir).priced_lines)
    assert rows_of(shop.read(sales.LIVE_WEEKLY_ACTIVITY)) == rows_of(expected)


def test_rfm_features_match_batch(spark, shop, edge_dir, tmp_path):
    replay_with_failure(shop, tmp_path, "raw_sales", sales.start_rfm_totals)
    dataset = Dataset(spark, edge_dir)
    expected = rfm.compute_rfm_features(
        dataset.raw("raw_sales"), dataset.raw("raw_products")
    )
    assert rows_of(sales.get_live_rfm_features(shop)) == rows_of(expected)


def test_top_products_per_window(shop, tmp_path):
    replay_with_failure(shop, tmp_path, "raw_sales", sales.start_daily_units)
    ranked_df = sales.get_live_top_products(shop, n=2)

    def get_top_products(start_date: str):
        return rows_of(
            ranked_df.filter(F.col("window_start") == start_date).drop("window_start")
        )

    assert get_top_products("2023-12-30") == []
    assert get_top_products("2023-12-31") == [(1, 1, 1)]
    assert get_top_products("2024-01-04") == [(1, 1, 5), (2, 4, 3)]
    assert get_top_products("2024-01-08") == [(1, 4, 3), (2, 2, 1)]
    assert get_top_products("2024-01-10") == [(1, 2, -1)]


def test_late_stale_version_does_not_overwrite_correction(spark, edge_dir, tmp_path):
    warehouse = create_staged_warehouse(spark, edge_dir)
    replay_with_failure(
        warehouse, tmp_path, "sales_deliveries", deliveries.start_sales_upsert
    )
    staged_df = warehouse.read(tables.STG_SALES)
    staged_df = staged_df.selectExpr("sales_id", "quantity", "string(sales_day)")
    assert staged_df.count() == 14
    assert rows_of(staged_df.filter("sales_id IN (1, 3, 7, 20)")) == [
        (1, 1, "2024-01-09"),
        (3, 7, "2024-01-08"),
        (7, -1, "2024-01-10"),
        (20, 0, "2024-03-08"),
    ]


def test_micro_batch_reads_only_affected_partitions(spark, edge_dir, tmp_path):
    warehouse = create_staged_warehouse(spark, edge_dir)

    def run_query():
        stream_df = runner.read_parquet_stream(spark, str(tmp_path), "sales_deliveries")
        deliveries.start_sales_upsert(warehouse, stream_df).awaitTermination()

    run_query()
    # Corrupt every other partition so that reading any of them fails.
    for path in map(local_path, warehouse.read(tables.STG_SALES).inputFiles()):
        if path.parent.name not in ("sales_day=2024-01-06", "sales_day=2024-03-01"):
            path.write_bytes(bytes(path.stat().st_size))
    correction = ["1,1,1,1,1,0.0,0,2024-03-01 07:00:00,T1,2024-04-01 05:00:00"]
    edge_cases.table(spark, "sales_deliveries", correction).write.parquet(
        str(tmp_path), mode="append"
    )
    run_query()
    target_partition_df = warehouse.read(tables.STG_SALES).filter(
        "sales_day = '2024-03-01'"
    )
    assert rows_of(target_partition_df, "sales_id") == [(1,), (9,)]
    assert "2024-01-06" not in warehouse.partitions(tables.STG_SALES)


def test_date_correction_retracts_revenue_from_original_day(spark, shop, tmp_path):
    replay_with_failure(
        shop, tmp_path, "sales_deliveries", deliveries.start_corrected_revenue
    )
    correction = ["2,1,1,1,5,0.2,0,2024-01-08 01:00:00,T2,2024-04-01 05:00:00"]
    edge_cases.table(spark, "sales_deliveries", correction).write.parquet(
        str(tmp_path), mode="append"
    )
    stream_df = runner.read_parquet_stream(spark, str(tmp_path), "sales_deliveries")
    deliveries.start_corrected_revenue(shop, stream_df).awaitTermination()

    revenue_df = shop.read(deliveries.LIVE_DAILY_REVENUE)
    assert rows_of(
        revenue_df.selectExpr("string(sales_day)", "line_count", "net_revenue")
    ) == [
        ("2024-01-08", 3, 80),
        ("2024-01-09", 2, 2.5),
        ("2024-01-10", 1, 10),
        ("2024-03-08", 1, 0),
    ]


def test_landed_lines_are_loaded_or_quarantined_exactly_once(warehouse, tmp_path):
    landing_dir = edge_cases.write_drops(tmp_path / "raw")

    def start_query():
        return landing.start_landing_load(warehouse, landing_dir, files_per_batch=2)

    run_and_crash_before_commit(warehouse, start_query)
    start_query().awaitTermination()
    write_file(tmp_path / "raw" / "5" / "sales.csv", "header", ",,,,3,,,,")
    start_query().awaitTermination()
    assert rows_of(landing.compute_drop_totals(warehouse).drop("newest_sale")) == [
        (1, 14, 0, 318),
        (2, 2, 10, 4),
        (5, 1, 0, 3),
        (10, 2, 0, 1),
    ]
