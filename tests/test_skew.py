"""Check correctness, partition balance and shuffle counts with hot keys and heavy duplication."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, local_path, physical_plan, rows_of, settings
from tillhouse.jobs.models import BuildOptions, build_staged_sales
from tillhouse.operators import skew
from tillhouse.operators.joins import lookup_without_copies
from tillhouse.operators.staging import stage_sales
from tillhouse.storage import tables
from tillhouse.storage.scratch import materialize

SALES_COUNT = 30_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def raw_sales(spark, num_hot_duplicates: int) -> DataFrame:
    """Generate skewed sales: a third for customer 1, a third with no customer, 10% duplicated."""
    hot_duplicates = spark.range(num_hot_duplicates).select(F.lit(5))
    ids = (
        spark.range(SALES_COUNT)
        .union(spark.range(0, SALES_COUNT, 10))
        .union(hot_duplicates)
    )
    return materialize(
        ids.selectExpr(
            "id AS sales_id",
            "id % 5 AS sales_person_id",
            "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 1000 END AS customer_id",
            "id % 2 AS product_id",
            "nullif(id % 4, 3) AS quantity",
            "id % 7 / 8 AS discount",
            "0D AS total_price",
            "TIMESTAMP_NTZ '2024-03-01 10:00:00' AS sales_date",
            "string(id div 4) AS transaction_number",
        )
    )


def max_partition_rows(df: DataFrame) -> int:
    partition_counts = (
        df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    return partition_counts.agg(F.max("count")).first()[0]


@pytest.mark.parametrize(("copies_of_one", "shuffles"), [(0, 1), (SALES_COUNT // 2, 2)])
def test_staging_by_customer_deduplicates_and_balances_partitions(
    spark, copies_of_one, shuffles
):
    raw_df = raw_sales(spark, copies_of_one)
    staged_df = stage_sales(raw_df, by_customer=True)
    assert physical_plan(staged_df).count("Exchange") == shuffles
    assert (
        skew.drop_hot_duplicates(raw_df, "sales_id").count()
        == SALES_COUNT + SALES_COUNT // 10
    )
    assert rows_of(staged_df) == rows_of(stage_sales(raw_df.distinct()))
    assert max_partition_rows(staged_df) < SALES_COUNT / 5


def test_only_hot_customers_are_split_across_partitions(spark):
    staged_df = stage_sales(raw_sales(spark, 0), by_customer=True)
    customer_partitions = staged_df.select(
        "customer_id", F.spark_partition_id()
    ).distinct()
    split_customers = (
        customer_partitions.groupBy("customer_id").count().filter("count > 1")
    )
    assert rows_of(split_customers, "customer_id") == [(1,), (None,)]


@pytest.mark.parametrize(
    "kept", ["true", "customer_id > 1"], ids=["hot keys", "no hot key"]
)
def test_deduplication_and_large_dimension_join_share_one_shuffle(spark, kept):
    raw_df = raw_sales(spark, 0).filter(kept)
    customers_df = materialize(
        spark.range(900).selectExpr("id AS customer_id", "-id AS label")
    )
    joined_df = lookup_without_copies(raw_df, customers_df, "customer_id")
    # Expect one shuffle for the sales and one for the customers.
    assert physical_plan(joined_df).count("Exchange") == 2
    assert rows_of(joined_df) == rows_of(
        raw_df.distinct().join(customers_df, "customer_id")
    )


def test_empty_input_has_no_hot_keys(spark):
    empty_df = raw_sales(spark, 0).filter("sales_id < 0")
    assert skew.drop_hot_duplicates(empty_df, "sales_id") is empty_df
    assert stage_sales(empty_df, by_customer=True).isEmpty()


@pytest.mark.parametrize("copies_of_one", [0, SALES_COUNT // 2])
def test_large_partition_is_written_once_in_balanced_files(
    spark, warehouse, monkeypatch, copies_of_one
):
    monkeypatch.setattr("tillhouse.storage.warehouse._SMALL_WRITE_BYTES", 0)
    raw_df = raw_sales(spark, copies_of_one)
    warehouse.overwrite(tables.raw("raw_sales"), raw_df)
    build_staged_sales(warehouse, BuildOptions())
    data_files = set(local_path(warehouse.path(tables.STG_SALES)).glob("*/part-*"))

    staged_df = warehouse.read(tables.STG_SALES)
    assert rows_of(staged_df) == rows_of(stage_sales(raw_df))
    assert (
        max(spark.read.parquet(str(path)).count() for path in data_files)
        < SALES_COUNT / 5
    )

    # An unchanged export is detected without a row-level comparison.
    monkeypatch.delattr("tillhouse.jobs.sales.upsert_sales")
    build_staged_sales(warehouse, BuildOptions())
    assert (
        set(local_path(warehouse.path(tables.STG_SALES)).glob("*/part-*")) == data_files
    )
