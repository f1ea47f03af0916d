"""Deliveries: incremental loads of new, late and corrected sales, keyed by ``record_loaded_at``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ranking import get_top_n_per_group
from tillhouse.operators.staging import clean_sales
from tillhouse.storage.scratch import materialize

LOADED_AT_COLUMN = "record_loaded_at"


@dataclass(frozen=True)
class ValidatedDeliveries:
    """Deduplicated, dated rows from one or more loads, split into accepted and rejected.

    Attributes:
        accepted: Rows in the staging schema plus the load timestamp; one per load and ``sales_id``.
        rejected: Rows as delivered, with the ``reason``: ``missing_id`` or ``conflicting_rows``.
    """

    accepted: DataFrame
    rejected: DataFrame


def validate_deliveries(deliveries: DataFrame) -> ValidatedDeliveries:
    """Drop undated and duplicate rows; reject rows with a null id or a conflict within a load."""
    dated = deliveries.filter("sales_date IS NOT NULL")
    key_cols = [LOADED_AT_COLUMN, "sales_id"]
    deduplicated = materialize(_deduplicate_per_load(dated, key_cols))
    conflicting = dated.join(deduplicated.filter("NOT agreed"), key_cols, "left_semi")
    rejected = dated.filter("sales_id IS NULL").unionByName(conflicting).distinct()
    reason = F.expr("if(sales_id IS NULL, 'missing_id', 'conflicting_rows')")
    return ValidatedDeliveries(
        accepted=clean_sales(deduplicated.filter("agreed"), LOADED_AT_COLUMN),
        rejected=rejected.withColumn("reason", reason),
    )


def get_latest_landed_records(landed: DataFrame) -> DataFrame:
    """Return the latest conflict-free record by ``drop_id`` for each id (the second column)."""
    id_col = landed.columns[1]
    conflict_free = _deduplicate_per_load(landed, ["drop_id", id_col]).filter("agreed")
    return get_top_n_per_group(conflict_free, [id_col], [F.desc("drop_id")], 1).select(
        landed.columns
    )


def _deduplicate_per_load(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep one row per load and non-null id, with ``agreed`` true if all its rows are identical."""
    values = F.struct(*df.drop(*key_cols).columns)
    # Use groupBy rather than a window so that skewed ids are partially aggregated before the shuffle.
    return (
        df.filter(F.isnotnull(key_cols[-1]))
        .groupBy(*key_cols)
        .agg(
            F.min(values).alias("values"),
            (F.min(values) == F.max(values)).alias("agreed"),
        )
        .select(*key_cols, "agreed", "values.*")
    )


def build_change_audit(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count each load's rows by outcome, as if the loads were upserted in order into ``sales``.

    ``received`` splits into ``undated``, ``repeated``, ``rejected``, ``inserted``, ``unchanged``
    and ``updated``; ``moved`` counts the updates that change ``sales_day``. The loads are not
    replayed: each version of a sale, at most one per load, is compared with the previous one.
    """
    validated = validate_deliveries(deliveries)
    existing_sales = sales.join(validated.accepted, "sales_id", "left_semi")
    version = F.struct(*sales.columns)
    version_window = Window.partitionBy("sales_id").orderBy(
        F.asc_nulls_first(LOADED_AT_COLUMN)
    )
    change_flags = (
        validated.accepted.unionByName(existing_sales, allowMissingColumns=True)
        .select(
            LOADED_AT_COLUMN,
            version.alias("new"),
            F.lag(version).over(version_window).alias("old"),
        )
        .filter(F.isnotnull(LOADED_AT_COLUMN))
        .selectExpr(
            LOADED_AT_COLUMN,
            "old IS NULL AS inserted",
            "new = old AS unchanged",
            "new != old AS updated",
            "new.sales_day != old.sales_day AS moved",
        )
    )
    outcomes = (
        deliveries.selectExpr(
            LOADED_AT_COLUMN, "true AS received", "sales_date IS NULL AS undated"
        )
        .unionByName(
            validated.rejected.selectExpr(LOADED_AT_COLUMN, "true AS rejected"), True
        )
        .unionByName(change_flags, True)
    )
    counts = outcomes.groupBy(LOADED_AT_COLUMN).agg(
        *[F.count_if(outcome).alias(outcome) for outcome in outcomes.columns[1:]]
    )
    return counts.selectExpr(
        LOADED_AT_COLUMN,
        "received",
        "undated",
        "received - undated - rejected - inserted - unchanged - updated AS repeated",
        "rejected",
        *change_flags.columns[1:],
    )
