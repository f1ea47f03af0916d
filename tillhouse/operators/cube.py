"""The drill-down sales cube, with exact distinct order and customer counts in every subtotal.

Distinct counts are not additive, so a plain ``cube`` would shuffle each line 24 times. Instead,
every order and every customer is pre-aggregated to one row per month and country, with a bitmask
of its categories. Even the largest has few such rows, and is rolled up within one task.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.literals import nested_literal
from tillhouse.functions.money import WHOLE_AMOUNT_TYPE

_CUBE_DIMENSIONS = ("month_start", "country_name")
# Each pre-aggregated row is keyed by one of these columns. The category rows supply the revenue.
_DISTINCT_COLUMNS = ("transaction_number", "customer_id", "category_name")
_WORD_BITS = 64


def build_sales_cube(summary_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and customers for every combination of month, country and category.

    A null dimension value marks a subtotal over that dimension.
    """
    category_names = products.agg(F.sort_array(F.collect_set("category_name"))).first()[
        0
    ]
    categories = nested_literal(category_names, "array<string>")
    bitmask_cols = [
        f"bits_{i}" for i in range(max(1, math.ceil(len(category_names) / _WORD_BITS)))
    ]
    bitmask_exprs = [
        f"if(slot div {_WORD_BITS} = {i}, shiftleft(1L, int(slot % {_WORD_BITS})), 0) AS {name}"
        for i, name in enumerate(bitmask_cols)
    ]
    lines = summary_lines.withColumns(
        {
            "month_start": month_start("sales_day"),
            "slot": F.array_position(categories, F.col("category_name")) - 1,
        }
    ).selectExpr(
        *_DISTINCT_COLUMNS,
        *_CUBE_DIMENSIONS,
        *bitmask_exprs,
        "bigint(net_revenue) AS revenue",
    )

    def is_bit_set(_, index):
        return (
            F.getbit(
                F.array(*bitmask_cols)[(index / _WORD_BITS).cast("int")],
                index % _WORD_BITS,
            )
            == 1
        )

    categories_with_total = F.array_append(
        F.filter(categories, is_bit_set), F.lit(None).cast("string")
    )
    return (
        _roll_up(lines, bitmask_cols)
        .withColumn("category_name", F.explode(categories_with_total))
        .groupBy(*_CUBE_DIMENSIONS, "category_name")
        .agg(
            F.sum("revenue").cast(WHOLE_AMOUNT_TYPE).alias("revenue"),
            F.sum("order_count").alias("order_count"),
            F.sum("customers").alias("customers"),
        )
    )


def _roll_up(lines: DataFrame, bitmask_cols: list[str]) -> DataFrame:
    """Aggregate the measures per category bitmask, for every subtotal of month and country."""
    agg_exprs = [
        F.sum("revenue").alias("revenue"),
        *[F.bit_or(name).alias(name) for name in bitmask_cols],
    ]
    dim_exprs = [
        f"if(getbit(subset, {i}) = 1, {dim}, NULL) AS {dim}"
        for i, dim in enumerate(_CUBE_DIMENSIONS)
    ]
    return (
        lines.groupingSets(
            [[key, *_CUBE_DIMENSIONS] for key in _DISTINCT_COLUMNS],
            *_DISTINCT_COLUMNS,
            *_CUBE_DIMENSIONS,
        )
        .agg(*agg_exprs)
        .repartition(*_DISTINCT_COLUMNS)
        .withColumn("subset", F.explode(F.lit(list(range(2 ** len(_CUBE_DIMENSIONS))))))
        .selectExpr(*_DISTINCT_COLUMNS, *dim_exprs, *bitmask_cols, "revenue")
        .groupBy(*_DISTINCT_COLUMNS, *_CUBE_DIMENSIONS)
        .agg(*agg_exprs)
        .groupBy(*_CUBE_DIMENSIONS, *bitmask_cols)
        .agg(
            F.expr("sum(revenue) FILTER (WHERE category_name IS NOT NULL)").alias(
                "revenue"
            ),
            F.count("transaction_number").alias("order_count"),
            F.count("customer_id").alias("customers"),
        )
    )
