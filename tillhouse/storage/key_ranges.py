"""Min/max key index for pruning partitions without scanning them.

The index stores each partition's min and max ID per block of consecutive IDs, so a late-arriving
sale widens only the range of its own block. Ranges are added before rows are written and never
shrink, so lookups can return false positives but never false negatives. The index is stored in the
table's folder, so replacing the table invalidates it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.storage import files
from tillhouse.storage.warehouse import Table, Warehouse

_BLOCK_BITS = 16


class KeyRangeIndex:
    """Min/max index for a partitioned table with a single non-null integer key."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self._warehouse, self._table = warehouse, table
        self._folder = f"{warehouse.path(table)}/_key_ranges"

    def exists(self) -> bool:
        """Return whether the index has been fully built."""
        return files.exists(self._warehouse.spark, f"{self._folder}/complete")

    def build(self) -> None:
        """Build the index from the stored rows if it is missing. Later upserts keep it current."""
        if not self.exists():
            self.add(self._warehouse.read(self._table))
            files.touch(self._warehouse.spark, f"{self._folder}/complete")

    def add(self, df: DataFrame) -> None:
        """Append the key ranges of ``df`` to the index. Call this before writing the rows."""
        ranges = self._in_blocks(df).groupBy("block", self._table.partition)
        ranges = ranges.agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
        ranges.write.parquet(f"{self._folder}/ranges", mode="append")

    def holders(self, df: DataFrame) -> DataFrame:
        """Return the partitions that may contain a key from ``df``, possibly with duplicates."""
        ranges = self._warehouse.spark.read.parquet(f"{self._folder}/ranges")
        lookup_keys = self._in_blocks(df).select(
            F.col("block").alias("own_block"), "id"
        )
        is_in_range = F.expr("block = own_block AND id >= lowest AND id <= highest")
        return ranges.join(lookup_keys, is_in_range, "left_semi").select(
            self._table.partition
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        [key] = self._table.key
        block = F.shiftright(key, _BLOCK_BITS).alias("block")
        return df.select(block, F.col(key).alias("id"), self._table.partition)
