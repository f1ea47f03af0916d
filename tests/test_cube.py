"""Compare the sales cube with Spark's ``cube``, including more categories than fit in 64 bits."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from tillhouse.operators.cube import build_sales_cube

LINE_SCHEMA = """sales_day date, country_name string, category_name string, transaction_number string,
          customer_id bigint, net_revenue bigint"""


@pytest.mark.parametrize("categories", [0, 1, 64, 130])
def test_subtotals_match_builtin_cube(spark, categories):
    rng = random.Random(categories)
    rows = [
        (
            date(2024, rng.randint(1, 3), rng.randint(1, 28)),
            rng.choice(["North", "north", "Côte"]),
            f'"kind" {i % categories}',
            rng.choice([None, "t1", *(f"T{n}" for n in range(20))]),
            rng.choice([2**40, *range(9)]),
            rng.randint(-5, 50),
        )
        for i in range(6 * categories)
    ]
    lines_df = spark.createDataFrame(rows, LINE_SCHEMA)
    expected_df = (
        lines_df.withColumn("month_start", F.trunc("sales_day", "month"))
        .cube("month_start", "country_name", "category_name")
        .agg(
            F.sum("net_revenue"),
            *map(F.count_distinct, ["transaction_number", "customer_id"]),
        )
    )
    assert rows_of(build_sales_cube(lines_df, products=lines_df)) == rows_of(
        expected_df
    )
