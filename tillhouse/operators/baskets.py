"""Market basket analysis. A basket is the set of products that share a transaction number.

All counts are exact, regardless of basket or purchase history size. Duplicate sales have no effect.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cooccurrence import (
    ProductSets,
    pair_counts,
    count_groups_per_product,
    build_product_sets,
)
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.ranking import get_top_n_per_group
from tillhouse.storage.scratch import materialize


def compute_basket_pairs(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return confidence and lift, in both directions, for product pairs in at least ``min_baskets``."""
    baskets = build_product_sets(sales, "transaction_number")
    pairs = pair_counts(baskets).filter(F.col("groups") >= min_baskets)
    confidence = F.col("shared") / F.col("own")
    return _symmetrize_pairs_with_totals(pairs, baskets).select(
        "product_id",
        "other_product_id",
        F.col("shared").alias("shared_baskets"),
        confidence.alias("confidence"),
        F.expr(f"double(shared) * {baskets.groups} / (double(own) * other)").alias(
            "lift"
        ),
    )


def find_similar_products(sales: DataFrame, n: int = 3) -> DataFrame:
    """Return each product's ``n`` most similar products, by Jaccard similarity of their buyers."""
    purchase_histories = build_product_sets(sales, "customer_id")
    scored = _symmetrize_pairs_with_totals(
        pair_counts(purchase_histories), purchase_histories
    ).selectExpr(
        "product_id",
        "other_product_id",
        "shared AS shared_buyers",
        "shared / (own + other - shared) AS similarity",
    )
    top_n = get_top_n_per_group(
        scored, ["product_id"], [F.desc("similarity"), "other_product_id"], n
    )
    return top_n.select(
        "product_id", "position", "other_product_id", "shared_buyers", "similarity"
    )


def _symmetrize_pairs_with_totals(
    pairs: DataFrame, product_sets: ProductSets
) -> DataFrame:
    """Emit each pair in both directions, with its ``shared`` group count and each product's total."""
    totals = materialize(count_groups_per_product(product_sets))
    pairs = pairs.join(totals.toDF("low", "low_groups"), "low")
    pairs = pairs.join(totals.toDF("high", "high_groups"), "high")
    return pairs.selectExpr(
        "groups AS shared",
        """stack(2, low, high, low_groups, high_groups, high, low, high_groups, low_groups)
           AS (product_id, other_product_id, own, other)""",
    )


def find_frequent_itemsets(
    sales: DataFrame, min_baskets: int = 5, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return all itemsets, of any size, whose support meets both ``min_baskets`` and ``min_share``.

    Itemsets are extended one product at a time, in ascending id order, until none is frequent. Each
    basket is represented by the frequent itemsets it contains, each with a ``tail`` of higher-id
    products that could still extend it. Every step is a join and a count, so unlike in FP-growth, no
    task has to hold all the baskets containing a best seller.
    """
    baskets = build_product_sets(sales, "transaction_number")
    is_frequent = F.col("groups") >= max(
        min_baskets, math.ceil(min_share * baskets.groups)
    )
    singletons = count_groups_per_product(baskets).selectExpr(
        "array(product_id) AS members", "groups"
    )
    levels = [materialize(singletons.filter(is_frequent))]
    baskets = _filter_basket_products(
        baskets, levels[0].selectExpr("members[0] AS product_id")
    )
    pairs = pair_counts(baskets).selectExpr("array(low, high) AS members", "groups")
    levels.append(materialize(pairs.filter(is_frequent)))

    basket_itemsets = _extend_itemsets(_init_itemsets(baskets))
    while not levels[-1].isEmpty():
        basket_itemsets = materialize(_prune_tails(basket_itemsets, levels[-1]))
        basket_itemsets = _extend_itemsets(basket_itemsets)
        candidates = basket_itemsets.select(
            "members", F.explode("tail").alias("product_id")
        )
        counts = candidates.groupBy("members", "product_id").agg(
            F.count("*").alias("groups")
        )
        level = counts.selectExpr(
            "array_append(members, product_id) AS members", "groups"
        )
        levels.append(materialize(level.filter(is_frequent)))

    return union_all(levels).selectExpr(
        "array_join(CAST(members AS array<string>), ',') AS product_ids",
        "size(members) AS set_size",
        "groups AS baskets",
    )


def _filter_basket_products(baskets: ProductSets, products: DataFrame) -> ProductSets:
    """Restrict baskets to ``products``, since no other product can be in a frequent itemset."""
    basket_items = baskets.stripes.select(
        "group", F.explode("products").alias("product_id")
    )
    return build_product_sets(
        lookup(basket_items, products, "product_id", "left_semi", "group"), "group"
    )


def _init_itemsets(baskets: ProductSets) -> DataFrame:
    """Initialize each basket as an empty itemset with all its products as the tail."""
    return (
        baskets.stripes.groupBy("group")
        .agg(F.sort_array(F.flatten(F.collect_list("products"))).alias("tail"))
        .selectExpr(
            "hash(group) AS basket", "CAST(array() AS array<bigint>) AS members", "tail"
        )
    )


def _extend_itemsets(basket_itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each tail product in turn, keeping the later products as the tail."""
    return (
        basket_itemsets.select("*", F.posexplode("tail").alias("index", "product_id"))
        .filter("index + 1 < size(tail)")
        .selectExpr(
            "basket",
            "array_append(members, product_id) AS members",
            "slice(tail, index + 2, size(tail)) AS tail",
        )
    )


def _prune_tails(basket_itemsets: DataFrame, level: DataFrame) -> DataFrame:
    """Prune each tail to the products that extend its itemset to a frequent itemset in ``level``."""
    extensions = level.groupBy(
        F.expr("slice(members, 1, size(members) - 1)").alias("members")
    ).agg(F.collect_list(F.element_at("members", -1)).alias("extensions"))
    return (
        lookup(basket_itemsets, extensions, "members", spread_by="basket")
        .select(
            "basket", "members", F.array_intersect("tail", "extensions").alias("tail")
        )
        .filter("size(tail) > 1")
    )
