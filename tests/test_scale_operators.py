"""Check joins, rankings and pair counts against brute-force results on the large-input paths."""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, sorted_rows, physical_plan, rows_of, settings
from tillhouse.operators import cooccurrence
from tillhouse.operators.baskets import find_frequent_itemsets
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import collect_rows_at_ranks, add_global_position
from tillhouse.storage.scratch import materialize


@pytest.fixture
def large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows have key 1 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(30_000).selectExpr("id AS sales_id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, large, skewed_facts, how):
    dim_df = spark.range(900).selectExpr("id AS key", "-id AS label")
    expected_df = skewed_facts.join(dim_df, "key", how)
    assert rows_of(lookup(skewed_facts, dim_df, "key", how)) == rows_of(expected_df)


def test_salted_lookup_distributes_hot_and_null_keys(spark, large, skewed_facts):
    joined_df = lookup(
        skewed_facts, materialize(spark.range(900).toDF("key")), "key", "left"
    )
    partition_counts = (
        joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts.collect()) < 30_000 / 4


@pytest.mark.parametrize(("limit", "expected"), [("1mb", True), ("100b", False)])
def test_lookup_broadcasts_only_within_threshold(spark, skewed_facts, limit, expected):
    dim_df = materialize(spark.range(900).toDF("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        plan = physical_plan(lookup(skewed_facts, dim_df, "key", "left"))
    assert ("BroadcastHashJoin" in plan) == expected


def test_positions_and_running_totals_span_range_partitions(spark, large):
    rng = random.Random(1)
    rows = [
        (i, Decimal(rng.choice([7, 7, rng.randint(-(10**30), 10**30)])))
        for i in range(500)
    ]
    df = spark.createDataFrame(rows, "id bigint, value decimal(38,0)")
    ranked_df = add_global_position(df, [F.desc("value"), "id"], {"total": "value"})

    rows.sort(key=lambda row: (-int(row[1]), row[0]))
    totals = accumulate(int(value) for _, value in rows)
    expected = [
        (n, row[0], total) for n, (row, total) in enumerate(zip(rows, totals), start=1)
    ]
    assert rows_of(ranked_df, "position", "id", "total") == expected


def test_rows_at_ranks_are_exact(spark, large):
    df = spark.range(300).selectExpr("id", "id % 7 AS few", "-id * 1.5 AS many")
    rows_by_rank = collect_rows_at_ranks(df, ["few", "many"], [1, 44, 300], "id", 300)
    assert {key: row.id for key, row in rows_by_rank.items()} == {
        ("few", 1): 0,
        ("few", 44): 1,
        ("few", 300): 293,
        ("many", 1): 299,
        ("many", 44): 256,
        ("many", 300): 0,
    }


def create_basket_sales_df(spark, baskets):
    lines = [
        (f"T{i}", product) for i, basket in enumerate(baskets) for product in basket
    ]
    edge_rows = [lines[0], (None, 1), ("T0", None), ("no product", None)]
    return spark.createDataFrame(
        lines + edge_rows, "transaction_number string, product_id bigint"
    )


@pytest.mark.parametrize(
    ("products_per_block", "entries_per_tile"), [(2048, 10**6), (7, 40)]
)
def test_pair_counts_are_independent_of_tiling(
    spark, products_per_block, entries_per_tile
):
    rng = random.Random(2)
    product_ids = [-5, *range(28), 2**40]
    baskets = [
        product_ids,
        *(rng.sample(product_ids, rng.randint(1, 6)) for _ in range(150)),
    ]
    sales_df = create_basket_sales_df(spark, baskets)
    product_sets = cooccurrence.build_product_sets(
        sales_df, "transaction_number", products_per_block
    )

    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert product_sets.groups == len(baskets)
    assert rows_of(
        cooccurrence.pair_counts(product_sets, entries_per_tile)
    ) == sorted_rows((*pair, count) for pair, count in pair_counts.items())


@pytest.mark.parametrize(
    ("min_share", "needed"), [(Fraction(1, 1000), 5), (Fraction(1, 20), 7)]
)
def test_finds_frequent_itemsets_of_all_sizes(spark, min_share, needed):
    rng = random.Random(3)
    baskets = [rng.sample(range(5, 17), rng.randint(1, 8)) for _ in range(120)]
    baskets += [[1, 2, 3, 9, 10, 2**40]] * 7
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    assert rows_of(
        find_frequent_itemsets(
            create_basket_sales_df(spark, baskets), min_share=min_share
        )
    ) == sorted_rows(
        (",".join(map(str, itemset)), len(itemset), count)
        for itemset, count in itemset_counts.items()
        if count >= needed
    )
