"""Approximate aggregations using sketches whose size is bounded regardless of data volume."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import GRAINS, month_start, explode_periods

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14
# A quantile's rank error is at most 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch tracking m items over n rows has an error below this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5
# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def build_daily_customer_sketches(priced_lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog customer ``sketch`` per day and category. Duplicates have no effect."""
    return (
        priced_lines.dropna(subset=["customer_id", "category_name"])
        .groupBy("sales_day", "category_name")
        .agg(F.hll_sketch_agg("customer_id", _HLL_PRECISION).alias("sketch"))
    )


def estimate_active_customers(
    sketches: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Estimate distinct customers per period and category by merging the daily sketches."""
    return (
        sketches.select("*", explode_periods("sales_day", grains))
        .groupBy("grain", "period_start", "category_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
    )


def estimate_order_value_quantiles(
    priced_lines: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute each month's approximate order value percentiles and exact order count."""
    orders = (
        priced_lines.dropna(subset=["net", "transaction_number"])
        .groupBy(
            month_start("sales_day").alias("month_start"),
            "customer_id",
            "transaction_number",
        )
        .agg(F.sum("net").cast("double").alias("value"))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        orders.groupBy("month_start")
        .agg(
            F.count("*").alias("order_count"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "order_value"
            ),
        )
        .select(
            "month_start",
            "order_count",
            F.inline(F.arrays_zip("percentile", "order_value")),
        )
        .select("month_start", "percentile", "order_count", "order_value")
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find id values that occur in at least ``min_share`` of all rows, with estimated counts.

    No value with a share below ``min_share - tolerance`` is returned, and the count error is less
    than ``tolerance`` times the row count, regardless of partitioning. The input is scanned once
    and its rows are not shuffled.
    """
    max_tracked = math.ceil(2 * _FREQUENT_ITEMS_ERROR / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    partial_sketches = df.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    ).agg(
        F.count("*").alias("_rows"),
        *[
            F.expr(f"approx_top_k_accumulate({name}, {max_tracked}) AS {name}")
            for name in columns
        ],
    )
    candidate_exprs = [
        f"approx_top_k_estimate(approx_top_k_combine({name}, {max_tracked}), {top_k}) AS {name}"
        for name in columns
    ]
    return (
        # Group by a constant: a global aggregate fails on partitions with no sketch to merge.
        partial_sketches.groupBy(F.lit("all"))
        .agg(F.sum("_rows").alias("_rows"), *map(F.expr, candidate_exprs))
        .unpivot("_rows", list(columns), "column_name", "candidates")
        .select("*", F.inline("candidates").alias("entity_id", "line_count"))
        .filter(F.col("line_count") >= F.col("_rows") * (min_share - tolerance / 2))
        .filter("entity_id IS NOT NULL")
        .select("column_name", "entity_id", "line_count")
    )
