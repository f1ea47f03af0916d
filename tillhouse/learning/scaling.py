"""Robust scaling: each RFM feature divided by its interquartile range (IQR), without centring.

Unlike the standard deviation, the IQR is robust to a few very large customers. A feature with an
IQR of zero is scaled to 0. Customers with a null monetary value cannot be scaled and are dropped.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import compute_quantile_rank, collect_rows_at_ranks
from tillhouse.operators.rfm import FEATURES
from tillhouse.storage.scratch import checkpoint_eagerly

QUANTILE_RELATIVE_ERROR = 0.0001

_CUSTOMERS_PER_TASK = 100_000
_MIN_TASKS = 4


@dataclass(frozen=True)
class Population:
    """The ``count`` customers with all three features, checkpointed for repeated passes."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, features: DataFrame) -> "Population":
        """Repartition and sort by id only, so input partitioning cannot affect a seeded fit."""
        complete_df = features.dropna(subset=FEATURES)
        count = complete_df.count()
        num_partitions = max(_MIN_TASKS, math.ceil(count / _CUSTOMERS_PER_TASK))
        partitioned_df = complete_df.repartition(
            num_partitions, "customer_id"
        ).sortWithinPartitions("customer_id")
        return cls(checkpoint_eagerly(partitioned_df), count)

    def estimated_ranges(self) -> list[float]:
        """Return the approximate IQR of each feature, computed in a single pass."""
        quartiles = self.rows.approxQuantile(
            FEATURES, [0.25, 0.75], QUANTILE_RELATIVE_ERROR
        )
        return [pair[1] - pair[0] if pair else 0.0 for pair in quartiles]

    def octiles(self) -> dict[str, list]:
        """Return the customer rows at the exact 1/8 to 7/8 quantiles of each feature."""
        ranks = [compute_quantile_rank(self.count, octile, 8) for octile in range(1, 8)]
        rows_by_rank = collect_rows_at_ranks(
            self.rows, FEATURES, ranks, "customer_id", self.count
        )
        return {name: [rows_by_rank[name, rank] for rank in ranks] for name in FEATURES}

    def points(self, iqrs: Sequence[float]) -> DataFrame:
        """Return the customers with their scaled feature vector in a ``point`` column."""
        return self.rows.withColumn(
            "point", scaled_feature_vector([F.lit(iqr) for iqr in iqrs])
        )


def interquartile_ranges(octiles: dict[str, list]) -> list[float]:
    """Compute the IQR of each feature from the result of :meth:`Population.octiles`."""
    return [float(octiles[name][5][name] - octiles[name][1][name]) for name in FEATURES]


def scaled_feature_vector(iqrs: Sequence[Column]) -> Column:
    """Build an array column of the features, each divided by its IQR."""
    scaled_cols = [
        F.zeroifnull(F.try_divide(F.col(name).cast("double"), iqr))
        for name, iqr in zip(FEATURES, iqrs, strict=True)
    ]
    return F.array(*scaled_cols)


def scale_values(values: Sequence, iqrs: Sequence[float]) -> list[float]:
    """Scale one customer's features in Python, matching :func:`scaled_feature_vector`."""
    return [
        float(value) / iqr if iqr else 0.0
        for value, iqr in zip(values, iqrs, strict=True)
    ]


def robust_scale(features: DataFrame) -> DataFrame:
    """Append a ``scaled_<feature>`` column for each feature."""
    population = Population.of(features)
    scaled_cols = [
        F.col("point")[index].alias(f"scaled_{name}")
        for index, name in enumerate(FEATURES)
    ]
    return population.points(population.estimated_ranges()).select(
        *features.columns, *scaled_cols
    )
