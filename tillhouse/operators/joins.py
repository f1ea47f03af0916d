"""Union helper and fact-to-dimension joins that handle large dimensions and skewed keys."""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import skew
from tillhouse.session import broadcast_limit
from tillhouse.storage import files


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by position."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are within the session's broadcast threshold.

    The input size is an upper bound for any result no larger than its inputs, such as a dimension.
    Spark's own estimate multiplies the sizes of joined tables, which rules out broadcasting even
    a tiny result.
    """
    return files.input_size_within(df, broadcast_limit(df.sparkSession))


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str = "sales_id",
) -> DataFrame:
    """Join facts to a dimension that has one row per ``key``.

    A dimension within the broadcast threshold is broadcast. A larger one uses a shuffle join in
    which hot keys, such as a walk-in customer account, are salted across many tasks.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: The column of ``facts`` to salt by. It needs high cardinality within each key.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    return skew.salt_hot_keys(facts, key, spread_by).join(dimension, how)


def lookup_without_copies(
    facts: DataFrame, dimension: DataFrame, key: str, row_id: str = "sales_id"
) -> DataFrame:
    """Deduplicate the facts and run an inner :func:`lookup`, shuffling them once for both steps."""
    deduplicated = skew.gathered(facts, key, row_id)
    if fits_broadcast(dimension):
        return deduplicated.rows.drop(skew.SALT_COLUMN).join(
            F.broadcast(dimension), key
        )
    return deduplicated.join(dimension, "inner")


def lookup_by_band(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    band: Column,
    num_bands: int,
    num_tasks: int,
) -> DataFrame:
    """Run an inner :func:`lookup` as a shuffle join with a single band of facts per partition.

    Roughly ``num_tasks`` partitions are split evenly among the bands, and the dimension is
    replicated once per band.

    Args:
        band: The bucket each fact belongs to, from 0 to ``num_bands - 1``.
    """
    salted = skew.salt_hot_keys(facts, key, "sales_id")
    tasks_per_band = math.ceil(num_tasks / num_bands)
    base_task_id = (
        F.pmod(F.hash(key, skew.SALT_COLUMN), F.lit(tasks_per_band)) * num_bands
    )
    left = salted.rows.withColumn("_task", base_task_id + band)
    replica_task_ids = F.explode(F.sequence(base_task_id, base_task_id + num_bands - 1))
    right = salted.copied(dimension).withColumn("_task", replica_task_ids)
    left, right = (
        side.repartitionById(tasks_per_band * num_bands, "_task")
        for side in (left, right)
    )
    return left.join(right, [key, skew.SALT_COLUMN, "_task"]).drop(
        skew.SALT_COLUMN, "_task"
    )
