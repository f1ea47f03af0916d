"""Row hashing, for comparing rows without shuffling all their columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns, including null flags since ``xxhash64`` skips nulls."""
    return F.xxhash64(*df.columns, *map(F.isnull, df.columns))
