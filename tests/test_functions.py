"""Tests for money, date and parsing expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tillhouse.functions.dates import explode_periods, timestamp_ntz_literal
from tillhouse.functions.money import rounded_ratio, round_to_whole_units


def test_round_to_whole_units_rounds_half_away_from_zero(spark):
    amounts = [(Decimal(text),) for text in ("2.5", "-2.5", "3.5", "2.499999", "0")]
    df = spark.createDataFrame(amounts, "amount decimal(38,6)")
    assert [row[0] for row in df.select(round_to_whole_units(df.amount)).collect()] == [
        3,
        -3,
        4,
        2,
        0,
    ]


def test_rounded_ratio_equals_exact_division_rounded_once(spark):
    numerators = ["0.014999", "0.015", "-0.015", "1", "-2", "0", "123456789012.345678"]
    pairs = list(product(map(Decimal, numerators), [1, 3, -3, 8, 200]))
    df = spark.createDataFrame(pairs, "a decimal(38,6), b bigint")
    for a, b, ratio in df.withColumn("ratio", rounded_ratio(df.a, df.b)).collect():
        assert ratio == (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_rounded_ratio_is_null_for_zero_denominator(spark):
    assert (
        spark.range(1).select(rounded_ratio(F.lit(1), F.col("id"))).first()[0] is None
    )


@pytest.mark.parametrize(
    ("day", "week"),
    [(date(2024, 3, 2), date(2024, 2, 25)), (date(2024, 3, 3), date(2024, 3, 3))],
)
def test_weeks_start_on_sunday(spark, day, week):
    periods_df = spark.createDataFrame([(day,)], "day date").select(
        explode_periods("day")
    )
    assert dict(periods_df.collect()) == {
        "day": day,
        "week": week,
        "month": date(2024, 3, 1),
    }


def test_timestamp_ntz_literal_preserves_time_in_dst_gap(spark):
    timestamp = datetime(2024, 3, 10, 2, 30)
    assert (
        spark.range(1).select(timestamp_ntz_literal(timestamp)).first()[0] == timestamp
    )
