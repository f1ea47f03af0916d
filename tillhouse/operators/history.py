"""Slowly changing dimension (SCD Type 2) history: every row version with its validity range."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_scd2_snapshot(
    history: DataFrame, snapshot: DataFrame, snapshot_date: date
) -> DataFrame:
    """Merge a full snapshot, keyed by its first column and possibly with duplicates, into history.

    A row that is new or changed in any column opens a version valid from ``snapshot_date``. A
    current version that changed or is missing from the snapshot is closed on that date. A snapshot
    replaces any earlier one with the same date, so the operation is idempotent.
    """
    effective_date = F.lit(snapshot_date)
    key = snapshot.columns[0]
    prior_versions = history.filter(F.col("valid_from") < effective_date)
    row = F.struct(*snapshot.columns)
    current = get_versions_as_of(prior_versions, F.date_sub(effective_date, 1)).select(
        key, row.alias("old"), "valid_from"
    )
    incoming = snapshot.distinct().select(key, row.alias("new"))
    is_changed = ~F.col("old").eqNullSafe(F.col("new"))

    def build_version(values: Column, start: Column, end: Column) -> Column:
        return F.struct(
            values.alias("row"), start.alias("valid_from"), end.alias("valid_to")
        )

    versions = F.array(
        build_version(
            F.col("old"), F.col("valid_from"), F.when(is_changed, effective_date)
        ),
        build_version(
            F.when(is_changed, F.col("new")), effective_date, F.lit(None).cast("date")
        ),
    )
    return (
        current.join(incoming, key, "full")
        .select(F.inline(versions))
        .filter(F.isnotnull("row"))
        .select("row.*", "valid_from", "valid_to")
        .union(prior_versions.filter(F.col("valid_to") < effective_date))
    )


def get_versions_as_of(history: DataFrame, as_of: date | Column) -> DataFrame:
    """Return the versions valid on ``as_of``. ``valid_to`` is exclusive."""
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of)
    return history.filter((F.col("valid_from") <= as_of) & not_expired)
