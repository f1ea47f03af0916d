"""Customer segmentation: k-means over robustly scaled recency, frequency and monetary value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.learning import kmeans
from tillhouse.learning.scaling import Population, interquartile_ranges, scale_values
from tillhouse.operators.rfm import FEATURES
from tillhouse.storage.scratch import checkpoint_eagerly

# Segment names, ordered by cluster id and by descending customer value respectively.
NAMES_BY_CLUSTER_ID = ("Champ", "Potential Loyalist", "Needs Attention", "Promising")
NAMES_BY_VALUE = ("Champ", "Potential Loyalist", "Promising", "Needs Attention")
UNKNOWN_SEGMENT = "Unknown"

SEGMENT_COUNT = len(NAMES_BY_CLUSTER_ID)

_CLUSTER_STATS_SCHEMA = """
    k int, cluster int, centre_recency double, centre_frequency double, centre_monetary double,
    customers bigint, cost double"""


def segment_customers(features: DataFrame, *, by_worth: bool = False) -> DataFrame:
    """Add each customer's ``cluster`` id (0 to 3) and segment name (``segmentation``).

    By default, names are assigned by cluster id, which is arbitrary; with ``by_worth`` they are
    assigned by cluster value. Customers with a null monetary value get a null cluster and the
    ``Unknown`` segment.
    """
    unassigned_df = features.filter("monetary IS NULL").withColumns(
        {"cluster": F.lit(None).cast("int"), "segmentation": F.lit(UNKNOWN_SEGMENT)}
    )
    population = Population.of(features)
    if not population.count:
        return unassigned_df

    points = population.points(population.estimated_ranges())
    [clusters] = kmeans.fit(points, [SEGMENT_COUNT])
    names = name_clusters_by_value(clusters) if by_worth else list(NAMES_BY_CLUSTER_ID)
    centres = [cluster.centre for cluster in clusters]
    assigned_df = kmeans.assign_clusters(
        points.withColumn("model", F.lit(0)), [centres]
    ).select(
        *features.columns,
        "cluster",
        F.lit(names)[F.col("cluster")].alias("segmentation"),
    )
    return assigned_df.unionByName(unassigned_df)


def name_clusters_by_value(clusters: Sequence[kmeans.Cluster]) -> list[str]:
    """Name the clusters by ranking them on mean scaled ``frequency + monetary - recency``."""

    def value_score(index: int) -> float:
        recency, frequency, monetary = clusters[index].mean
        return frequency + monetary - recency

    ranked_ids = sorted(range(len(clusters)), key=value_score, reverse=True)
    return [NAMES_BY_VALUE[ranked_ids.index(index)] for index in range(len(clusters))]


def fit_deterministic_centres(features: DataFrame) -> DataFrame:
    """Fit four clusters deterministically and return their sizes and unscaled feature means.

    The result depends on neither a random seed nor the partitioning: the IQRs are exact, and the
    centres are initialised to the median customer of each frequency quartile. Empty clusters are
    omitted.
    """
    population = Population.of(features)
    assigned_df = population.rows.withColumn("cluster", F.lit(0))
    if population.count:
        octiles = population.octiles()
        iqrs = interquartile_ranges(octiles)
        initial_centres = [
            scale_values([customer[name] for name in FEATURES], iqrs)
            for customer in octiles["frequency"][::2]
        ]
        points = checkpoint_eagerly(
            population.points(iqrs).withColumn("model", F.lit(0))
        )
        centres, _ = kmeans.run_lloyd(points, [initial_centres])
        assigned_df = kmeans.assign_clusters(points, centres)
    means = [
        (F.sum(name).cast("double") / F.count("*")).alias(f"mean_{name}")
        for name in FEATURES
    ]
    return assigned_df.groupBy("cluster").agg(F.count("*").alias("customers"), *means)


def compare_segment_counts(
    features: DataFrame,
    cluster_counts: Sequence[int] = range(2, 9),
    max_gain: float = 0.05,
) -> DataFrame:
    """Fit a model for each ``k`` and return every cluster's scaled centre, size and cost.

    Each fit runs until another iteration would reduce its cost by a fraction less than
    ``max_gain``, so that the costs are comparable.
    """
    population = Population.of(features)
    cluster_stats = []
    if population.count:
        points = population.points(interquartile_ranges(population.octiles()))
        models = kmeans.fit(points, cluster_counts, max_gain)
        cluster_stats = [
            (k, index, *cluster.centre, cluster.size, cluster.cost)
            for k, clusters in zip(cluster_counts, models, strict=True)
            for index, cluster in enumerate(clusters)
        ]
    return features.sparkSession.createDataFrame(cluster_stats, _CLUSTER_STATS_SCHEMA)


def segment_category_revenue(
    summary_lines: DataFrame, segments: DataFrame
) -> DataFrame:
    """Aggregate customers and revenue by segment and category, with in-segment share and rank.

    Customers without a segment count as ``Unknown``, so revenue reconciles with the sales summary.
    """
    # Pre-aggregate to avoid join skew: even the largest customer has only one row per category.
    customer_revenue_df = summary_lines.groupBy("customer_id", "category_name").agg(
        F.sum("net_revenue").alias("revenue")
    )
    segment_window = Window.partitionBy("segmentation")
    revenue_share = F.try_divide(
        "revenue", F.sum("revenue").over(segment_window).cast("double")
    )
    revenue_rank = F.row_number().over(
        segment_window.orderBy(F.desc("revenue"), "category_name")
    )
    return (
        customer_revenue_df.join(
            segments.select("customer_id", "segmentation"), "customer_id", "left"
        )
        .fillna({"segmentation": UNKNOWN_SEGMENT})
        .groupBy("segmentation", "category_name")
        .agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
        .withColumns({"revenue_share": revenue_share, "position": revenue_rank})
    )
