"""Skew handling for shuffles dominated by a few hot keys or heavily duplicated rows.

Hot values are detected from a sample. The sample only guides partitioning, so a bad estimate
affects performance but never correctness.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.literals import nested_literal
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage import sizing

SALT_COLUMN = "_salt"

_SAMPLE_ONE_IN = 100
_SAMPLE_SEED = 0
# A value must reach both this share of the sample and this many sampled rows to count as hot.
_MIN_HOT_KEY_SHARE = 1e-4
_MIN_HOT_KEY_ROWS = 10
# Salts are hash-partitioned, so each task needs many of them for the load to balance.
_SALTS_PER_TASK = 32
_STREAM_SALTS = 16
# Caps the number of tile tasks, as a multiple of the shuffle partition count.
_TILE_WAVES = 4


@dataclass(frozen=True)
class SaltedRows:
    """A salted DataFrame. Each ``key`` value is split into ``salts`` buckets, usually just one."""

    rows: DataFrame
    key: str
    salts: Column

    def join(self, dim_df: DataFrame, how: str) -> DataFrame:
        """Join to a dimension on the key and salt."""
        return self.rows.join(self.copied(dim_df), [self.key, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )

    def copied(self, dim_df: DataFrame) -> DataFrame:
        """Replicate each dimension row once per salt of its key."""
        return dim_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self.salts - 1))
        )


def salt_hot_keys(df: DataFrame, key: str, spread_by: str) -> SaltedRows:
    """Salt the hot values of ``key``, including null. Streams are not sampled, so all keys are salted.

    Args:
        spread_by: The column hashed to derive the salt. Needs high cardinality within each key.
    """
    if df.isStreaming:
        return _add_salt(df, key, spread_by, F.lit(_STREAM_SALTS))
    # Sample with a hash filter: unlike sample(), Spark can push it down below upstream shuffles.
    sample_df = df.filter(F.pmod(F.xxhash64(spread_by), F.lit(_SAMPLE_ONE_IN)) == 0)
    [hot_keys] = _hot_values(sample_df, [key])
    return _add_salt(df, key, spread_by, _allocate_salts(key, hot_keys))


def gathered(
    df: DataFrame, key: str, id_col: str, condition: str = "true"
) -> SaltedRows:
    """Deduplicate rows and repartition them by salted ``key`` in a single shuffle.

    Duplicates share a key, so they land in the same partition. A downstream join on the key then
    needs no further shuffle, and an aggregation emits only fully aggregated groups.

    Args:
        condition: The row filter. It is applied after sampling, so the sample reads only two columns.
    """
    hot_keys, hot_ids = _hot_values(_sample(df), [key, id_col])
    df = df.filter(condition)
    salted = _add_salt(
        _deduplicate_hot_ids(df, id_col, hot_ids),
        key,
        id_col,
        _allocate_salts(key, hot_keys),
    )
    partitioned_df = sizing.hash_repartition(
        salted.rows, sizing.task_count(df), key, SALT_COLUMN
    )
    return SaltedRows(
        partitioned_df.dropDuplicates([id_col, key, SALT_COLUMN]), key, salted.salts
    )


def drop_hot_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate only the ids frequent enough to skew a task; other duplicates are kept."""
    [hot_ids] = _hot_values(_sample(df), [id_col])
    return _deduplicate_hot_ids(df, id_col, hot_ids)


def aggregate_by_key(
    df: DataFrame, key: str, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an aggregation in which every step includes ``key`` in its grouping columns.

    Intended for groups too small to benefit from map-side partial aggregation. A large input is
    repartitioned by ``key`` once, unaggregated, and every step then runs within its partition. Only
    hot keys use the regular aggregation plan, which distributes their groups across all tasks.
    """
    if not (num_tasks := sizing.task_count(df)):
        return agg_fn(df)
    [hot_keys] = _hot_values(_sample(df), [key])
    is_hot = F.xxhash64(key).isin(list(hot_keys))
    non_hot_agg_df = agg_fn(df.filter(~is_hot).repartition(num_tasks, key))
    return (
        non_hot_agg_df.union(agg_fn(df.filter(is_hot))) if hot_keys else non_hot_agg_df
    )


def repartition_by_tile(df: DataFrame, num_tiles: int) -> DataFrame:
    """Assign tiles to partitions round-robin, by ``tile`` number.

    A tile is far more expensive than its byte size suggests, so Spark would otherwise coalesce
    many into one task.
    """
    num_tasks = min(num_tiles, _TILE_WAVES * get_shuffle_partitions(df.sparkSession))
    return df.repartitionById(num_tasks, "tile")


def _sample(df: DataFrame) -> DataFrame:
    return df.sample(1 / _SAMPLE_ONE_IN, _SAMPLE_SEED)


def _deduplicate_hot_ids(
    df: DataFrame, id_col: str, hot_ids: dict[int, float]
) -> DataFrame:
    """Deduplicate the hot ids. Each map task emits one row per hot id, so the shuffle is tiny."""
    if not hot_ids:
        return df
    is_hot = F.xxhash64(id_col).isin(list(hot_ids))
    return df.filter(~is_hot).union(df.filter(is_hot).dropDuplicates([id_col]))


def _hot_values(sample_df: DataFrame, columns: Sequence[str]) -> list[dict[int, float]]:
    """For each column, map the hash of each value filling at least half a task to its size in tasks."""
    num_tasks = max(
        get_shuffle_partitions(sample_df.sparkSession),
        sizing.task_count(sample_df) or 0,
    )
    min_share = max(1 / (2 * num_tasks), _MIN_HOT_KEY_SHARE)
    hashes = F.posexplode(F.array(*map(F.xxhash64, columns))).alias("column", "hash")
    top_counts = (
        sample_df.select(hashes)
        .groupingSets([["column", "hash"], []], "column", "hash")
        .count()
        .filter(F.col("count") >= _MIN_HOT_KEY_ROWS)
        .orderBy(F.desc("count"))
        # At most this many values can reach min_share, plus the grand total row, which sorts first.
        .take(round(len(columns) / min_share) + 1)
    )
    hot_by_column = [{} for _ in columns]
    for col_index, value_hash, count in top_counts:
        value_share = count * len(columns) / top_counts[0]["count"]
        if col_index is not None and value_share >= min_share:
            hot_by_column[col_index][value_hash] = value_share * num_tasks
    return hot_by_column


def _allocate_salts(key: str, hot_keys: dict[int, float]) -> Column:
    """Return each key's salt count: a fixed number per task that a hot key would fill, otherwise 1."""
    salt_counts = [
        round(_SALTS_PER_TASK * num_tasks) for num_tasks in hot_keys.values()
    ]
    salt_count_by_hash = F.map_from_arrays(
        nested_literal(list(hot_keys), "array<bigint>"),
        nested_literal(salt_counts, "array<int>"),
    )
    # Spark map lookups are linear scans, so only look up hot keys.
    return F.when(
        F.xxhash64(key).isin(list(hot_keys)), salt_count_by_hash[F.xxhash64(key)]
    ).otherwise(1)


def _add_salt(df: DataFrame, key: str, spread_by: str, num_salts: Column) -> SaltedRows:
    # Use a hash rather than a random number so that partitioning is deterministic on task retries.
    return SaltedRows(
        df.withColumn(SALT_COLUMN, F.pmod(F.hash(spread_by), num_salts)), key, num_salts
    )
