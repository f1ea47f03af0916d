"""Test ball-tree search against brute-force maximum inner product search."""

import math

import numpy as np

from tests.llm.corpus import with_conflicting_columns
from tests.support import rows_of
from tillhouse.llm import queries, search


def brute_force_top_k(query_rows, vector_rows, k):
    for query_id, query in sorted(query_rows):
        scored = [
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in vector_rows
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def table(spark, rows, element_type="long"):
    df = spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    return with_conflicting_columns(df)


def test_top_k_across_many_shards_and_rounds_with_ties_and_duplicates(spark):
    points = np.random.default_rng(0).integers(-3, 4, (600, 4))
    points[::3], points[1] = [3, 3, -3, 2], 0
    rows = list(enumerate(points.tolist(), -10))
    queries_df = table(spark, rows[:90])
    vectors_df = table(spark, rows)
    neighbors_df = search.top_k(queries_df, vectors_df, 5, shard_rows=30, leaf_rows=4)
    assert rows_of(neighbors_df) == list(brute_force_top_k(rows[:90], rows, 5))


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.5]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows, "float")
    neighbors_df = search.top_k(
        vectors_df.filter("vec_id NOT IN (2, 3)"), vectors_df, 5, exclude_own=False
    )
    assert rows_of(neighbors_df) == [(1, 1, 1, 5.0), (1, 2, 2, 0.5), (1, 3, 3, 0.0)]


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 1]), (3, [2**30, 2])]
    vectors_df = table(spark, rows)
    assert rows_of(search.top_k(vectors_df, vectors_df, 1)) == list(
        brute_force_top_k(rows, rows, 1)
    )


def test_bounds_prune_most_rows_in_clustered_shard():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(32, 8)), 64, axis=0) + rng.normal(
        0, 0.01, (2048, 8)
    )
    tree = search.Ball.around(points, np.arange(2048), 16)
    query_vectors = points[:1]
    top_k_buffer = search.TopKBuffer(np.array([-np.inf]), np.array([0]), 5)
    num_scanned = 0
    for row_indices, active_queries in search.iter_candidate_leaves(
        tree, query_vectors, top_k_buffer
    ):
        top_k_buffer.offer(
            active_queries, query_vectors @ points[row_indices].T, row_indices, True
        )
        num_scanned += len(row_indices)
    assert num_scanned < len(points) / 4
    assert (
        top_k_buffer.ids[0].tolist()
        == np.argsort(-points @ query_vectors[0])[:5].tolist()
    )


def test_query_matches_brute_force(spark, small_dir):
    embeddings = rows_of(
        queries.read(spark, small_dir, "embeddings"), "vec_id", "embedding"
    )
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    expected = brute_force_top_k(
        [row for row in quantized_rows if row[0] % 50 == 0], quantized_rows, 5
    )
    assert rows_of(queries.nearest_embeddings(spark, small_dir)) == list(expected)
