"""Exact top-k maximum inner product search with one ball tree per shard (Ram and Gray, 2012).

A query's score against any vector in a ball is bounded by its score against the centre plus the
query norm times the radius. Nodes are visited in descending order of this bound and pruned for
queries whose current kth score is higher. Shards are searched in rounds of increasing size, and
each query's kth score carries over between rounds, so later shards prune immediately and return
very few candidates.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.storage.scratch import materialize

_WAVE_GROWTH = 16
_INT64_INFO = np.iinfo(np.int64)
# Relative tolerance added to upper bounds so that rounding error never prunes a true result.
_ROUNDING_TOLERANCE = 1e-9


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own: bool = True,
    shard_rows: int = 16_384,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. If both have
    integer embeddings, scores are exact longs that saturate on overflow. Ties go to the smaller
    id. Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded, and rows are deduplicated by id, keeping the lexicographically
    smallest vector.

    Args:
        exclude_own: Whether to exclude the vector with the same id as the query.
        shard_rows: Approximate number of vectors, and of queries, that a task holds at a time.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries = materialize(
        _clean_vectors(queries, dtype).withColumnRenamed("vec_id", "query_id")
    )
    vectors = materialize(_clean_vectors(vectors, dtype))
    n_queries = queries.count()
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    schema = f"query_id long, vec_id long, score {dtype}"

    def search_cogroup(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, exclude_own, leaf_rows)

    top_df = _rank_top_k(queries.sparkSession.createDataFrame([], schema).limit(0), k)
    n_visited = 0
    while n_visited < n_shards:
        round_size = min(n_shards - n_visited, max(1, n_visited * _WAVE_GROWTH))
        n_blocks = max(1, math.ceil(n_queries * round_size / n_shards / shard_rows))
        kth_df = top_df.filter(F.col("rank") == k).select("query_id", "score", "vec_id")
        start_shard = F.pmod(F.xxhash64("query_id"), F.lit(n_shards))
        sharded_queries = (
            queries.join(kth_df, "query_id", "left")
            .withColumn(
                "step",
                F.explode(
                    F.sequence(F.lit(n_visited), F.lit(n_visited + round_size - 1))
                ),
            )
            .withColumn("shard", (start_shard + F.col("step")) % n_shards)
            .withColumn("block", F.pmod(F.hash("query_id"), F.lit(n_blocks)))
        )
        sharded_vectors = vectors.select(
            "*",
            F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).alias("shard"),
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
        )
        # Each group is CPU-heavy for its size in bytes, so set the partition count explicitly.
        left, right = (
            df.repartition(n_shards, "shard", "block").groupBy("shard", "block")
            for df in (sharded_queries, sharded_vectors)
        )
        candidates_df = left.cogroup(right).applyInArrow(search_cogroup, schema)
        top_df = materialize(
            _rank_top_k(candidates_df.unionByName(top_df.drop("rank")), k)
        )
        n_visited += round_size
    return top_df


@dataclass(frozen=True)
class Ball:
    """A ball tree node: its ``rows`` lie within ``radius`` of ``centre``.

    ``halves`` holds the two child nodes, and is empty for a leaf.
    """

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple["Ball", ...]

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> "Ball":
        """Build a tree by recursive median splits along the axis between two distant points.

        Splits stay balanced even when points are duplicated.
        """
        node_points = points[rows]
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        children = ()
        if len(rows) > leaf_rows:
            pivot_a = node_points[distances.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            sorted_rows = rows[
                np.argsort(node_points @ (pivot_a - pivot_b), kind="stable")
            ]
            children = tuple(
                cls.around(points, half, leaf_rows)
                for half in np.array_split(sorted_rows, 2)
            )
        return cls(rows, centre, distances.max(), children)

    def bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any vector in the ball."""
        tolerance = _ROUNDING_TOLERANCE * (self.radius + np.linalg.norm(self.centre))
        return queries @ self.centre + norms * (self.radius + tolerance)


class TopKBuffer:
    """The running top-k scores and ids of each query, sorted best first.

    ``won`` marks the entries filled from the current shard. The others hold the pruning
    threshold, which is the kth result from earlier shards.
    """

    def __init__(self, kth_scores: np.ndarray, kth_ids: np.ndarray, k: int):
        self.scores = np.repeat(kth_scores[:, None], k, axis=1)
        self.ids = np.repeat(kth_ids[:, None], k, axis=1)
        self.won = np.zeros(self.ids.shape, bool)

    def offer(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray, mask
    ) -> None:
        """Merge a score matrix of queries (rows) by candidate vectors (columns) into the top k."""
        kth_scores = self.scores[query_idx, -1:]
        kth_ids = self.ids[query_idx, -1:]
        is_better = mask & (
            (scores > kth_scores) | ((scores == kth_scores) & (ids <= kth_ids))
        )
        row, column = np.nonzero(is_better)
        changed = query_idx[np.unique(row)]
        k = self.ids.shape[1]
        group_ids = np.concatenate([np.repeat(changed, k), query_idx[row]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[row, column]])
        ids = np.concatenate([self.ids[changed].ravel(), ids[column]])
        from_shard = np.concatenate(
            [self.won[changed].ravel(), np.ones(len(row), bool)]
        )
        order = np.lexsort((~from_shard, ids, -scores, group_ids))
        top_idx = order[
            np.searchsorted(group_ids[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed] = scores[top_idx]
        self.ids[changed] = ids[top_idx]
        self.won[changed] = from_shard[top_idx]


def iter_candidate_leaves(tree: Ball, queries: np.ndarray, buffer: TopKBuffer):
    """Yield each leaf's rows and the indices of its unpruned queries, highest bound first."""
    norms = np.linalg.norm(queries, axis=1)
    heap = [(0.0, 0, tree, np.arange(len(queries)), tree.bounds(queries, norms))]
    while heap:
        _, _, node, active, bounds = heapq.heappop(heap)
        active = active[
            np.maximum(bounds, _INT64_INFO.min) >= buffer.scores[active, -1]
        ]
        if not len(active):
            continue
        if not node.halves:
            yield node.rows, active
        for child in node.halves:
            bounds = child.bounds(queries[active], norms[active])
            heapq.heappush(heap, (-bounds.max(), child.rows[0], child, active, bounds))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own: bool, leaf_rows: int
):
    """Search one shard for a block of queries, returning matches that improve their top k."""
    matrix = _to_matrix(
        pa.chunked_array(block["embedding"].chunks + shard["embedding"].chunks)
    )
    queries = matrix[: len(block)]
    vectors = matrix[len(block) :]
    query_ids = block["query_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    min_score = -_INT64_INFO.max if matrix.dtype.kind == "i" else -np.inf
    buffer = TopKBuffer(
        block["score"].fill_null(min_score).to_numpy(),
        block["vec_id"].fill_null(_INT64_INFO.max).to_numpy(),
        k,
    )
    if len(queries) and len(vectors):
        tree = Ball.around(
            vectors.astype(np.float64), np.arange(len(vectors)), leaf_rows
        )
        for rows, active in iter_candidate_leaves(
            tree, queries.astype(np.float64), buffer
        ):
            mask = ids[rows] != query_ids[active, None] if exclude_own else True
            buffer.offer(
                active, _dot_products(queries[active], vectors[rows]), ids[rows], mask
            )
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(buffer.won)[0]],
            "vec_id": buffer.ids[buffer.won],
            "score": buffer.scores[buffer.won],
        }
    )


def _dot_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    if queries.dtype.kind != "i":
        # Unlike matmul, einsum sums every pair in the same order, so duplicate vectors tie exactly.
        return np.einsum("qd,vd->qv", queries, vectors)
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**53:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _clean_vectors(df: DataFrame, dtype: str) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return (
        df.filter(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.col("embedding").cast(f"array<{dtype}>")).alias("embedding"))
    )


def _rank_top_k(df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
