"""Customer migration between segments, with segments refitted after every week that has sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import week_start
from tillhouse.functions.literals import nested_literal
from tillhouse.learning import kmeans
from tillhouse.learning.scaling import (
    QUANTILE_RELATIVE_ERROR,
    scale_values,
    scaled_feature_vector,
)
from tillhouse.learning.segments import name_clusters_by_value
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import add_global_position
from tillhouse.operators.rfm import FEATURES, compute_rfm_totals
from tillhouse.storage.scratch import checkpoint_eagerly, materialize

NEW_SEGMENT = "New"


def weekly_features(rfm_lines: DataFrame) -> DataFrame:
    """Compute each customer's RFM features at the end of every ``week`` since their first purchase.

    Weeks with no sales change no features and are skipped, so a sale with a bad point-of-sale
    timestamp adds only one week rather than every week in between.
    """
    totals = checkpoint_eagerly(
        compute_rfm_totals(rfm_lines, week_start("sales_day").alias("week"))
    )
    latest_sales = totals.groupBy("week").agg(F.max("last_sale").alias("latest"))
    weeks = materialize(add_global_position(latest_sales, ["week"]))
    customer_window = Window.partitionBy("customer_id").orderBy("position")
    # Forward-fill each row's values from its own week until the customer's next row.
    next_position = F.lead("position", 1, weeks.count() + 1).over(customer_window)
    running_totals = (
        lookup(totals, weeks.drop("latest"), "week", spread_by="customer_id")
        .select(
            "customer_id",
            F.max("last_purchase").over(customer_window).alias("last_purchase"),
            F.sum("frequency").over(customer_window).alias("frequency"),
            F.sum("monetary").over(customer_window).cast("double").alias("monetary"),
            F.sequence("position", next_position - 1).alias("positions"),
        )
        .filter("frequency > 0 AND monetary IS NOT NULL")
        .withColumn("position", F.explode("positions"))
    )
    return (
        lookup(running_totals, weeks, "position", spread_by="customer_id")
        .withColumn("recency", F.datediff("latest", "last_purchase"))
        .select("week", "customer_id", *FEATURES)
    )


def weekly_segments(features: DataFrame) -> DataFrame:
    """Assign a ``segmentation`` per ``week`` to each customer in :func:`weekly_features`.

    Each week is scaled and clustered independently, but all weeks share the same passes over the
    data. Centres are initialized at four evenly spaced RFM quantiles, from worst to best, and
    clusters are labelled by customer value so that labels are comparable across weeks.
    """
    features = materialize(features)
    probabilities = [step / 8 for step in range(1, 8)]
    quantile_exprs = [
        F.percentile_approx(name, probabilities, round(1 / QUANTILE_RELATIVE_ERROR))
        for name in FEATURES
    ]
    octiles = sorted(
        features.groupBy(F.unix_date("week")).agg(*quantile_exprs).collect()
    )
    if not octiles:
        return features.select(
            "week", "customer_id", F.lit(NEW_SEGMENT).alias("segmentation")
        )

    iqrs, initial_centres = [], []
    for _, recency, frequency, monetary in octiles:
        iqrs.append(
            [float(values[5] - values[1]) for values in (recency, frequency, monetary)]
        )
        unscaled_centres = zip(
            recency[::-2], frequency[::2], monetary[::2], strict=True
        )
        initial_centres.append(
            [scale_values(centre, iqrs[-1]) for centre in unscaled_centres]
        )

    week_iqrs = nested_literal(iqrs, "array<array<double>>")[F.col("model")]
    weeks = nested_literal([row[0] for row in octiles], "array<int>")
    points = features.withColumn(
        "model", (F.array_position(weeks, F.unix_date("week")) - 1).cast("int")
    ).withColumn(
        "point", scaled_feature_vector([week_iqrs[dim] for dim in range(len(FEATURES))])
    )
    centres, models = kmeans.run_lloyd(points, initial_centres)
    labels = nested_literal(
        [name_clusters_by_value(model) for model in models], "array<array<string>>"
    )
    return kmeans.assign_clusters(points, centres).select(
        "week",
        "customer_id",
        labels[F.col("model")][F.col("cluster")].alias("segmentation"),
    )


def segment_migration(rfm_lines: DataFrame) -> DataFrame:
    """Count customers per week for each ``from_segment`` to ``to_segment`` transition.

    In a customer's first week, ``from_segment`` is ``New``.
    """
    previous_segment = F.lag("segmentation", 1, NEW_SEGMENT).over(
        Window.partitionBy("customer_id").orderBy("week")
    )
    return (
        weekly_segments(weekly_features(rfm_lines))
        .select(
            F.col("week").alias("week_start"),
            previous_segment.alias("from_segment"),
            F.col("segmentation").alias("to_segment"),
        )
        .groupBy("week_start", "from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
    )
