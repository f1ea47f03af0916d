"""Helpers for reading file streams and writing them to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillhouse.session import default_settings
from tillhouse.sources.schemas import STANDARD_SCHEMAS
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.warehouse import Table, Warehouse

BatchWriter = Callable[[DataFrame, int], None]

# State grows with the data, so store it in RocksDB rather than on the executor heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of modification time."""
    # By default Spark ignores files more than a week older than the newest one that it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory recursively, using the table's declared schema."""
    reader = create_stream_reader(spark, files_per_batch).schema(
        STANDARD_SCHEMAS[table_name]
    )
    return reader.parquet(source_dir, recursiveFileLookup=True)


def start(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    interval: str | None,
) -> StreamingQuery:
    """Start the streaming query for a table, or resume it from its checkpoint in the warehouse.

    Args:
        batch_writer: Writes the new or changed rows of a micro-batch. A batch may be replayed
            after a restart, so it must be idempotent.
        interval: The trigger interval, such as ``1 minute``. If ``None``, the query processes all
            available data and then stops.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_writer(batch_df, batch_id)

    warehouse.create(table)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.location}/_streams/{table.name}")
        .trigger(**trigger)
        .start()
    )


def start_stateful(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    interval: str | None,
) -> StreamingQuery:
    """Like :func:`start`, for a stateful query.

    Each batch is materialized, since every action on it would otherwise rerun the stateful
    operators. ``batch_writer`` receives it in the warehouse's session, because adaptive query
    execution is disabled in the stream's session.
    """

    def write_materialized_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_writer(materialize(batch_df, warehouse.spark), batch_id)

    with default_settings(stream_df.sparkSession, _STATE_STORE_CONFIG):
        return start(warehouse, table, stream_df, write_materialized_batch, interval)


def append_batch(
    warehouse: Warehouse, table: Table, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a batch exactly once by writing it to its own partition, which a replay overwrites."""
    warehouse.replace_partitions(
        table, batch_df.withColumn("batch_id", F.lit(batch_id))
    )
