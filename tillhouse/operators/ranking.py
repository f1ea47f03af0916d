"""Ranking operators that avoid shuffling a whole table or group into a single partition."""

from collections.abc import Mapping, Sequence
from decimal import MAX_PREC, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.functions.literals import nested_literal
from tillhouse.storage.scratch import materialize

SortOrder = Sequence[Column | str]

# The low 33 bits of a monotonically increasing id hold the row index within its partition.
_ROW_INDEX_MASK = 2**33 - 1


def get_top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading 1-based ``position``; tasks emit at most ``n``."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based ``position``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def add_global_position(
    df: DataFrame, order_by: SortOrder, running_totals: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a global 1-based row number as ``position``, and optional running totals in that order.

    The rows are range-partitioned and sorted, and each partition is counted and summed by its own
    task. A row's values are those within its partition plus the totals of all preceding partitions.

    Args:
        order_by: Must define a total order, with no ties.
        running_totals: Maps each output column to the column it sums, which must have no nulls.
    """
    running_totals = running_totals or {}
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_ROW_INDEX_MASK} AS _row",
        )
    )
    partition_totals = partitioned.groupBy("_range").agg(
        F.count("*").alias("position"),
        *[F.sum(source).alias(name) for name, source in running_totals.items()],
    )
    offsets = _compute_partition_offsets(partition_totals)
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = {
        name: F.sum(source).over(running_window)
        for name, source in running_totals.items()
    }
    local_totals = {"position": F.col("_row") + 1, **local_totals}
    return partitioned.select(
        *df.columns,
        *[(offsets[name] + total).alias(name) for name, total in local_totals.items()],
    )


def _compute_partition_offsets(partition_totals: DataFrame) -> dict[str, Column]:
    """Return the exclusive prefix sum of each total, given one row per range partition."""
    by_partition = {row["_range"]: row for row in partition_totals.collect()}
    preceding_ids = range(max(by_partition, default=0))
    offsets = {}
    for name, data_type in partition_totals.dtypes[1:]:
        subtotals = [
            by_partition[i][name] if i in by_partition else 0 for i in preceding_ids
        ]
        with localcontext(prec=MAX_PREC):
            prefix_sums = list(accumulate(subtotals, initial=0))
        offsets[name] = nested_literal(prefix_sums, f"array<{data_type}>")[
            F.col("_range")
        ]
    return offsets


def compute_quantile_rank(row_count: int, numerator: int, denominator: int) -> int:
    """Return the smallest 1-based rank that covers the given fraction of ``row_count`` rows."""
    return -(-row_count * numerator // denominator)


def collect_rows_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    ranks: Sequence[int],
    tiebreaker_col: str,
    row_count: int,
) -> dict[tuple[str, int], Row]:
    """Collect the exact row at each 1-based rank, in ascending order of each column.

    All columns share one distributed sort, and only the requested rows are collected.

    Args:
        columns: Numeric columns without nulls.
        tiebreaker_col: A unique column used to order equal values.
        row_count: The number of rows in ``df``.
    """
    unpivoted = df.select(
        "*", F.posexplode(F.array(*columns)).alias("_column", "_value")
    )
    targets_by_position = {
        index * row_count + rank: (column, rank)
        for index, column in enumerate(columns)
        for rank in ranks
    }
    matched = add_global_position(
        unpivoted, ["_column", "_value", tiebreaker_col]
    ).filter(F.col("position").isin(list(targets_by_position)))
    return {targets_by_position[row["position"]]: row for row in matched.collect()}
