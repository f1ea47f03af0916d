"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_MAX_SAMPLED_FILES = 250


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def input_size_within(df: DataFrame, max_bytes: int) -> bool:
    """Return whether a DataFrame has input files and their total size is at most ``max_bytes``."""
    # Iterate over the Java array to allow an early exit; DataFrame.inputFiles() would copy it all.
    paths = df._jdf.inputFiles()
    for path in paths:
        max_bytes -= _get_file_size(df.sparkSession, path)
        if max_bytes < 0:
            return False
    return len(paths) > 0


def count_input_files(df: DataFrame) -> int:
    """Return the number of input files of a DataFrame."""
    return len(df._jdf.inputFiles())


def estimate_input_bytes(df: DataFrame) -> float:
    """Return a DataFrame's total input size, extrapolated from a sample if there are many files."""
    paths = df._jdf.inputFiles()
    num_files = len(paths)
    sample_indices = range(0, num_files, num_files // _MAX_SAMPLED_FILES + 1)
    return sum(
        _get_file_size(df.sparkSession, paths[i]) * num_files / len(sample_indices)
        for i in sample_indices
    )


def _get_file_size(spark: SparkSession, uri: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a folder's direct children, or an empty set if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return set()
    return {
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    }


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents. Does nothing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parents. Does nothing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)
