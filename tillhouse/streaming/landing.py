"""Streaming ingestion of sales files from the landing directory, validated line by line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources import landing
from tillhouse.sources.csv_files import check_files
from tillhouse.sources.schemas import STANDARD_SCHEMAS
from tillhouse.storage.warehouse import RAW, SILVER, Table, Warehouse
from tillhouse.streaming import runner

STREAMED_SALES = Table(
    RAW,
    "streamed_sales",
    f"drop_id bigint, {STANDARD_SCHEMAS['raw_sales']}, batch_id bigint",
    partition="batch_id",
)
STREAMED_BAD_LINES = Table(
    SILVER,
    "streamed_bad_lines",
    """drop_id bigint, line_no bigint, reason string, bad_column string, line_text string,
       batch_id bigint""",
    partition="batch_id",
)


def start_landing_load(
    warehouse: Warehouse,
    landing_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the valid lines of each drop's sales file to a raw table and quarantine the rest."""
    spark = warehouse.spark
    reader = runner.create_stream_reader(spark, files_per_batch)
    lines_df = landing.read_drop_lines(spark, reader, landing_dir, "raw_sales")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = check_files(batch_df, STANDARD_SCHEMAS["raw_sales"])
        runner.append_batch(
            warehouse,
            STREAMED_SALES,
            landing.replace_path_with_drop_id(validated.rows),
            batch_id,
        )
        bad_lines_df = landing.replace_path_with_drop_id(validated.bad_lines)
        runner.append_batch(warehouse, STREAMED_BAD_LINES, bad_lines_df, batch_id)

    warehouse.create(STREAMED_BAD_LINES)
    return runner.start(warehouse, STREAMED_SALES, lines_df, write_batch, interval)


def compute_drop_totals(warehouse: Warehouse) -> DataFrame:
    """Return each drop's loaded and quarantined row counts, units loaded and latest sale date."""
    valid_df = warehouse.read(STREAMED_SALES).select(
        "drop_id", "quantity", "sales_date"
    )
    quarantined_df = warehouse.read(STREAMED_BAD_LINES).select("drop_id", "reason")
    return (
        valid_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy("drop_id")
        .agg(
            F.count_if(F.isnull("reason")).alias("rows_loaded"),
            F.count("reason").alias("rows_quarantined"),
            F.zeroifnull(F.sum("quantity")).alias("units"),
            F.max("sales_date").alias("newest_sale"),
        )
    )
