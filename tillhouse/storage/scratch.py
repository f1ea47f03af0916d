"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

Nothing is stored on executor-local disks, so results survive executor loss. Because results are
read lazily, those created outside a :func:`scratch_scope` outlive the call that created them; clean
up the folder with an age-based retention policy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, set from ``spark.checkpoint.dir`` if needed.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if shared_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch scope, or else the checkpoint folder."""
    return f"{_scope.get() or get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created in this context to a new folder that is deleted on exit."""
    folder = new_scratch_path(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best for data that is reread in full."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, in ``read_session`` if given.

    Unlike a checkpoint, the table supports column pruning and has a known size, so Spark can decide
    whether to broadcast it in joins.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)
