"""Scheduled mart refresh that checks source freshness and catches up on pending loads."""

import logging
from datetime import UTC, datetime, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.jobs import models, sales
from tillhouse.jobs.models import BuildOptions
from tillhouse.operators.audits import MAX_AGE, source_freshness
from tillhouse.operators.deliveries import LOADED_AT_COLUMN
from tillhouse.storage import tables
from tillhouse.storage.progress import Ledger, Run
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunStatus(StrEnum):
    """Outcome of a scheduled run."""

    STALE = "stale"
    PUBLISHED = "published"
    FAILED = "failed"


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching the source timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def refresh_if_source_fresh(
    warehouse: Warehouse,
    check_time: datetime | None = None,
    *,
    deliveries: DataFrame | None = None,
    max_age: timedelta = MAX_AGE,
    fixed: bool = False,
) -> RunStatus:
    """Apply pending loads and rebuild the marts, unless the latest load is older than ``max_age``.

    Nothing is modified if the source is stale. If a rebuild fails, the last good marts stay
    readable, and the next run recovers from the data already in the warehouse.

    Args:
        check_time: Loads after this time are ignored. Defaults to the current UTC time.
        deliveries: Defaults to the raw layer's ``sales_deliveries`` table.
    """
    check_time = check_time or utc_now()
    if deliveries is None:
        deliveries = warehouse.read(tables.raw("sales_deliveries"))
    visible_df = deliveries.filter(
        F.col(LOADED_AT_COLUMN) <= timestamp_ntz_literal(check_time)
    )
    freshness = source_freshness(
        {"deliveries": visible_df.select(LOADED_AT_COLUMN)}, check_time, max_age
    ).first()
    if freshness.is_stale:
        log.warning(
            "at %s the newest load is of %s; nothing is done",
            check_time,
            freshness.newest,
        )
        return RunStatus.STALE

    options = BuildOptions(check_time.date(), fixed)
    models.publish_dimensions(warehouse, options)
    _apply_pending_loads(warehouse, visible_df)
    try:
        models.build_marts(warehouse, options, Run(warehouse, "scheduled"))
    except Exception:
        log.exception("the rebuild failed; the last good marts are still in place")
        return RunStatus.FAILED
    return RunStatus.PUBLISHED


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total net revenue of the published sales summary."""
    return warehouse.read(tables.SALES_SUMMARY).agg(
        F.count("*").alias("summary_lines"),
        F.zeroifnull(F.sum("net_revenue")).alias("net_revenue"),
    )


def _apply_pending_loads(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Apply pending loads, replaying all loads after a late-arriving one to preserve ordering."""
    epoch_seconds = (
        F.col(LOADED_AT_COLUMN) - timestamp_ntz_literal(datetime(1970, 1, 1))
    ).cast("decimal(20,6)")
    epoch_micros = (epoch_seconds * 1_000_000).cast("bigint")
    load_times = dict(
        deliveries.select(LOADED_AT_COLUMN)
        .distinct()
        .select(epoch_micros, LOADED_AT_COLUMN)
        .collect()
    )
    ledger = Ledger(warehouse, "applied_loads")
    if pending_ids := load_times.keys() - ledger.entries():
        batch_df = deliveries.filter(
            F.col(LOADED_AT_COLUMN)
            >= timestamp_ntz_literal(load_times[min(pending_ids)])
        )
        sales.apply_deliveries(warehouse, batch_df)
        ledger.add(pending_ids)
