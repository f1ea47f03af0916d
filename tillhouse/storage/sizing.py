"""Scale the task count with input size to keep the data per task bounded.

AQE coalesces shuffle partitions but does not add more, and it sizes them by compressed bytes. A
task that sorts or aggregates needs at least ten times that much memory, and otherwise spills.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillhouse.session import default_settings, get_shuffle_partitions
from tillhouse.storage import files

# Target Parquet input size per task, roughly 500,000 sales rows.
BYTES_PER_TASK = 8 * 2**20
# Cap on the task count, unless the session is configured with more shuffle partitions.
_MAX_TASKS = 20_000


def task_count(rows: DataFrame) -> int | None:
    """Return a task count based on the input size of ``rows``, or ``None`` to let Spark decide."""
    spark = rows.sparkSession
    num_tasks = round(files.estimate_input_bytes(rows) / BYTES_PER_TASK)
    if num_tasks < 2:
        return None
    max_tasks = max(_MAX_TASKS, get_shuffle_partitions(spark))
    return min(max(num_tasks, spark.sparkContext.defaultParallelism), max_tasks)


def hash_repartition(
    rows: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Hash partition ``rows`` by ``keys``. Spark picks the count if ``num_partitions`` is None."""
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


@contextmanager
def sized_scans(rows: DataFrame) -> Iterator[None]:
    """Temporarily set the minimum number of scan partitions from the input size of ``rows``.

    Use this for queries that have no shuffle to control their parallelism.
    """
    num_tasks = task_count(rows)
    scan_settings = (
        {"spark.sql.files.minPartitionNum": str(num_tasks)} if num_tasks else {}
    )
    with default_settings(rows.sparkSession, scan_settings):
        yield
