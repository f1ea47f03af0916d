"""Date and time expressions. Timestamps are naive, so the session time zone has no effect."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


_PERIOD_START = {"day": F.col, "week": week_start, "month": month_start}
GRAINS = tuple(_PERIOD_START)


def explode_periods(day: str, grains: Sequence[str] = GRAINS) -> Column:
    """Explode a date into one ``(grain, period_start)`` row per grain."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), _PERIOD_START[grain](day).alias("period_start")
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal.

    Passing the datetime directly to ``F.lit`` would interpret it in the system time zone.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
