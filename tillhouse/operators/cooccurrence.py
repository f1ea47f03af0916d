"""Exact product co-occurrence counts over baskets or customer purchase histories.

A self-join would shuffle a number of rows quadratic in the group size, and one walk-in account
buys nearly the whole catalogue. The counts are instead computed as a tiled sparse multiplication
of the group-by-product matrix with its transpose: products are hashed into blocks and groups into
shards, and each task multiplies two blocks of one shard. A task's input and output are bounded by
the constants below, regardless of group size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import repartition_by_tile
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

PRODUCTS_PER_BLOCK = 2048
ENTRIES_PER_TILE = 4_000_000

_MIN_ENTRIES_PER_TASK = 50_000


@dataclass(frozen=True)
class ProductSets:
    """The distinct products of each group, partitioned into blocks.

    Attributes:
        stripes: One row per ``group`` and ``block``, with its ``products``.
        groups: The number of groups.
        entries: The total number of elements across all sets.
        blocks: The number of blocks.
    """

    stripes: DataFrame
    groups: int
    entries: int
    blocks: int


def build_product_sets(
    sales: DataFrame, group_col: str, products_per_block: int = PRODUCTS_PER_BLOCK
) -> ProductSets:
    """Collect the products for each value of ``group_col``, ignoring nulls and duplicates."""
    entries = sales.select(F.col(group_col).alias("group"), "product_id").dropna()
    catalogue_size = sales.agg(F.approx_count_distinct("product_id")).first()[0]
    num_blocks = max(1, math.ceil(catalogue_size / products_per_block))
    stripes = materialize(
        entries.groupBy(
            "group", F.pmod(F.hash("product_id"), F.lit(num_blocks)).alias("block")
        ).agg(F.collect_set("product_id").alias("products"))
    )
    group_count = F.count("*") if num_blocks == 1 else F.count_distinct("group")
    counts = stripes.agg(group_count, F.zeroifnull(F.sum(F.size("products")))).first()
    return ProductSets(stripes, *counts, num_blocks)


def count_groups_per_product(product_sets: ProductSets) -> DataFrame:
    """Count the ``groups`` that contain each ``product_id``."""
    entries = product_sets.stripes.select(F.explode("products").alias("product_id"))
    return entries.groupBy("product_id").agg(F.count("*").alias("groups"))


def pair_counts(
    product_sets: ProductSets, entries_per_tile: int = ENTRIES_PER_TILE
) -> DataFrame:
    """Count the ``groups`` that contain each pair of product ids, ``low`` and ``high``."""
    stripes = product_sets.stripes
    operands = stripes.selectExpr(
        "group",
        "block",
        "products",
        "block AS other_block",
        "products AS other_products",
    )
    if product_sets.blocks > 1:
        other_stripes = stripes.toDF("group", "other_block", "other_products")
        operands = operands.union(
            stripes.join(other_stripes, "group").filter("block < other_block")
        )

    num_block_pairs = math.comb(product_sets.blocks + 1, 2)
    num_shards = _choose_shard_count(product_sets, num_block_pairs, entries_per_tile)
    block_pair_index = "other_block * (other_block + 1) div 2 + block"
    tiled = operands.selectExpr(
        f"int(({block_pair_index}) * {num_shards} + pmod(xxhash64(group), {num_shards})) AS tile",
        "block = other_block AS on_diagonal",
        "products",
        "other_products",
    )
    return (
        repartition_by_tile(tiled, num_block_pairs * num_shards)
        .groupBy("tile")
        .applyInArrow(_make_tile_multiplier(), "low bigint, high bigint, groups bigint")
        .groupBy("low", "high")
        .agg(F.sum("groups").alias("groups"))
    )


def _choose_shard_count(
    product_sets: ProductSets, num_block_pairs: int, entries_per_tile: int
) -> int:
    """Return enough shards for a tile to fit in memory, or more if that adds useful parallelism."""
    entries_per_block = product_sets.entries / product_sets.blocks
    shards_to_fill_cluster = (
        get_shuffle_partitions(product_sets.stripes.sparkSession) / num_block_pairs
    )
    shards_for_parallelism = min(
        shards_to_fill_cluster, entries_per_block / _MIN_ENTRIES_PER_TASK
    )
    return math.ceil(
        max(entries_per_block / entries_per_tile, shards_for_parallelism, 1)
    )


def _make_tile_multiplier():
    """Return a UDF that counts a tile's pairs by row-wise sparse multiplication (Gustavson, 1978).

    The function is nested so that it is pickled by value and executors do not need this package.
    """

    def multiply_tile(tile):
        on_diagonal = tile["on_diagonal"][0].as_py()
        left = tile["products"].combine_chunks()
        right = tile["other_products"].combine_chunks()
        right_ids, right_indices = np.unique(
            right.flatten().to_numpy(), return_inverse=True
        )
        right_indices_by_group = pa.ListArray.from_arrays(right.offsets, right_indices)

        left_products = left.flatten().to_numpy()
        sort_order = np.argsort(left_products)
        left_ids, starts = np.unique(left_products[sort_order], return_index=True)
        groups_by_product = np.split(
            left.value_parent_indices().to_numpy()[sort_order], starts[1:]
        )

        pair_arrays = []
        for product_id, group_indices in zip(left_ids, groups_by_product, strict=True):
            paired_indices = (
                right_indices_by_group.take(group_indices).flatten().to_numpy()
            )
            counts = np.bincount(paired_indices, minlength=len(right_ids))
            if on_diagonal:
                counts[right_ids <= product_id] = 0
            paired_ids = right_ids[counts > 0]
            pair_arrays.append(
                [
                    np.minimum(paired_ids, product_id),
                    np.maximum(paired_ids, product_id),
                    counts[counts > 0],
                ]
            )
        return pa.table(list(np.hstack(pair_arrays)), names=["low", "high", "groups"])

    return multiply_tile
