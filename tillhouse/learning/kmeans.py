"""Euclidean k-means over a ``point`` column, an array of doubles.

MLlib handles fitting with random initialization. This module adds two features it lacks: custom
initial centres, and training multiple models in a single pass. For the latter, each point has a
``model`` column holding an index into a list of per-model centre lists.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.literals import nested_literal
from tillhouse.session import map_concurrently

Point = Sequence[float]
Centres = Sequence[Sequence[Point]]

# Random seed and iteration limit shared by all fits.
SEED = 42
MAX_ITERATIONS = 20

# Distances below this fraction of a centre's norm are treated as floating-point noise.
_COST_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Cluster:
    """Statistics for one cluster; ``cost`` is the sum of squared distances to its centre."""

    centre: Point
    size: int
    mean: Point
    cost: float

    @property
    def gain(self) -> float:
        """The cost reduction from moving the centre to the cluster mean."""
        return self.size * math.dist(self.centre, self.mean) ** 2

    @property
    def noise(self) -> float:
        """The tolerance below which a cost or gain is attributed to floating-point error."""
        return self.size * (_COST_TOLERANCE * math.hypot(*self.centre)) ** 2


def assign_clusters(points: DataFrame, centres: Centres) -> DataFrame:
    """Add each point's nearest ``cluster`` and squared ``distance``. Ties use the lowest index."""
    dims = _dimension_indices(centres)
    cluster_ids = range(max(map(len, centres)))
    flat_centres = [
        [value for centre in model for value in centre] for model in centres
    ]

    def build_distance_expr(cluster_id: int) -> str:
        diffs = [
            f"get(point, {dim}) - get(_flat, {cluster_id * len(dims) + dim})"
            for dim in dims
        ]
        return " + ".join(f"pow({diff}, 2)" for diff in diffs) + f" AS _to_{cluster_id}"

    when_clauses = " ".join(
        f"WHEN _to_{cluster_id} THEN {cluster_id}" for cluster_id in cluster_ids
    )
    return (
        points.withColumn(
            "_flat",
            F.get(nested_literal(flat_centres, "array<array<double>>"), "model"),
        )
        .selectExpr("*", *map(build_distance_expr, cluster_ids))
        .withColumn(
            "distance",
            F.least(F.lit(None), *[f"_to_{cluster_id}" for cluster_id in cluster_ids]),
        )
        .selectExpr(
            *points.columns, f"CASE distance {when_clauses} END AS cluster", "distance"
        )
    )


def compute_cluster_stats(points: DataFrame, centres: Centres) -> list[list[Cluster]]:
    """Compute cluster statistics for all models in one pass.

    An empty cluster uses its centre as its mean.
    """
    mean_exprs = ", ".join(f"avg(point[{dim}])" for dim in _dimension_indices(centres))
    stats_expr = F.expr(f"struct(count(*), array({mean_exprs}), sum(distance))")
    rows = (
        assign_clusters(points, centres)
        .groupBy("model", "cluster")
        .agg(stats_expr)
        .collect()
    )
    stats_by_cluster = {(model, index): stats for model, index, stats in rows}
    return [
        [
            Cluster(c, *stats_by_cluster.get((model, index), (0, c, 0.0)))
            for index, c in enumerate(model_centres)
        ]
        for model, model_centres in enumerate(centres)
    ]


def _dimension_indices(centres: Centres) -> range:
    return range(len(centres[0][0]))


def run_lloyd(
    points: DataFrame, centres: Centres, max_iterations: int = MAX_ITERATIONS
) -> tuple[Centres, list[list[Cluster]]]:
    """Run Lloyd's algorithm and return the centres and clusters of the final assignment step."""
    clusters = compute_cluster_stats(points, centres)
    for _ in range(max_iterations - 1):
        if all(
            cluster.gain <= cluster.noise for model in clusters for cluster in model
        ):
            break
        centres = [[cluster.mean for cluster in model] for model in clusters]
        clusters = compute_cluster_stats(points, centres)
    return centres, clusters


def fit(
    points: DataFrame, cluster_counts: Sequence[int], tolerance: float = math.inf
) -> list[list[Cluster]]:
    """Fit one model per cluster count on the same points. No ``model`` column is required.

    Returned clusters are never empty. A model has fewer clusters than requested only if there are
    too few distinct points.

    Args:
        tolerance: Keep iterating past ``MAX_ITERATIONS`` while moving the centres to their cluster
            means would reduce a model's cost by at least this fraction.
    """
    vectors = points.select(array_to_vector(F.col("point")).alias("features"))

    def fit_centres(k: int) -> list[Point]:
        model = KMeans(k=k, seed=SEED, maxIter=MAX_ITERATIONS).fit(vectors)
        return [centre.tolist() for centre in model.clusterCenters()]

    centres = map_concurrently(points.sparkSession, fit_centres, cluster_counts)
    points_per_model = points.withColumn(
        "model", F.explode(F.lit(list(range(len(cluster_counts)))))
    )
    while True:
        models = compute_cluster_stats(points_per_model, centres)
        new_centres = [
            _update_centres(points, model, k, tolerance)
            for model, k in zip(models, cluster_counts, strict=True)
        ]
        if new_centres == centres:
            return models
        centres = new_centres


def _update_centres(
    points: DataFrame, clusters: list[Cluster], k: int, tolerance: float
) -> list[Point]:
    """Return a model's next centres, or its current centres if it has converged."""
    non_empty = [cluster for cluster in clusters if cluster.size]
    centres = [cluster.centre for cluster in non_empty]
    splittable = {index: c for index, c in enumerate(non_empty) if c.cost > c.noise}
    if not splittable:
        return centres
    if len(non_empty) < k:
        # An extreme outlier dominates MLlib's random initialization, which can yield fewer than
        # k centres. Add the farthest point as a new centre.
        assigned_df = assign_clusters(points.withColumn("model", F.lit(0)), [centres])
        outliers = assigned_df.filter(F.col("cluster").isin(*splittable)).orderBy(
            F.desc("distance"), "point"
        )
        return [*centres, outliers.first()["point"]]
    if sum(c.gain for c in splittable.values()) >= tolerance * sum(
        c.cost for c in splittable.values()
    ):
        return [cluster.mean for cluster in non_empty]
    return centres
