"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two integer columns. Adjacency lists are never collected: each step is a
    min aggregation and a salted join. Every step is materialized, and the number of steps grows
    logarithmically with component size.
    """
    high, low = F.col("high"), F.col("low")
    oriented_df = edges.select(
        F.greatest(*edges.columns), F.least(*edges.columns)
    ).toDF("high", "low")
    edges = materialize(oriented_df.filter(high != low).distinct())
    while True:
        parents_df = _min_neighbours(edges).withColumnRenamed("high", "low")
        large_star_df = materialize(
            lookup(edges, parents_df, "low", "left", spread_by="high").select(
                high,
                F.coalesce("least", low).alias("low"),
                F.isnotnull("least").alias("moved"),
            )
        )
        small_star_df = materialize(
            lookup(
                large_star_df, _min_neighbours(large_star_df), "high", spread_by="low"
            )
        )
        if small_star_df.filter(F.col("moved") | (low != F.col("least"))).isEmpty():
            return edges.toDF("node", "root")
        child_node = F.when(low == F.col("least"), high).otherwise(low)
        edges = materialize(
            small_star_df.select(child_node, "least").toDF("high", "low").distinct()
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))
