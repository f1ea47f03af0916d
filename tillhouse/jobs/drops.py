"""Ingest newly landed drops and rebuild the marts, for a source that sends incremental data."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs import loads, models, sales
from tillhouse.jobs.models import BuildOptions
from tillhouse.operators.deliveries import get_latest_landed_records
from tillhouse.operators.staging import clean_sales
from tillhouse.session import map_concurrently
from tillhouse.sources.landing import find_missing_files
from tillhouse.storage import tables
from tillhouse.storage.progress import Ledger, Run
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_RAW_ENTITY_TABLES = ("raw_customers", "raw_employees", "raw_products")


def refresh_from_drops(
    warehouse: Warehouse, landing_dir: str, options: BuildOptions
) -> None:
    """Validate and append new drops, upsert them into the current tables, and rebuild the marts.

    Missing and failed files are recorded in ``drop_problems``; valid files from an incomplete drop
    are still loaded. Sales, customers, employees and products are upserted by id, and the highest
    ``drop_id`` takes precedence even if an earlier drop is repaired later. Each step records its
    progress, so the job can be safely rerun after an interruption at any point.
    """
    with scratch_scope(warehouse.spark):
        _log_drop_problems(
            warehouse, landing_dir, loads.append_files(warehouse, landing_dir)
        )
        map_concurrently(
            warehouse.spark, partial(_upsert_entities, warehouse), _RAW_ENTITY_TABLES
        )
        models.publish_dimensions(warehouse, options)
        sales.revalue_totals(warehouse)
        _upsert_sales(warehouse)
    models.build_marts(warehouse, options, Run(warehouse, "drops"))


def _log_drop_problems(
    warehouse: Warehouse, landing_dir: str, load_report: DataFrame
) -> None:
    missing_files = find_missing_files(warehouse.spark, landing_dir).withColumn(
        "status", F.lit("missing")
    )
    failed_files = load_report.filter("status = 'failed'").select(missing_files.columns)
    warehouse.overwrite(tables.DROP_PROBLEMS, missing_files.union(failed_files))
    for status, count in (
        warehouse.read(tables.DROP_PROBLEMS).groupBy("status").count().collect()
    ):
        log.warning(
            "%s files: %d, listed in %s", status, count, tables.DROP_PROBLEMS.name
        )


def _upsert_entities(warehouse: Warehouse, name: str) -> None:
    table = tables.raw(name)

    def upsert_by_id(updates_df: DataFrame) -> None:
        unchanged_df = warehouse.read(table).join(
            updates_df, updates_df.columns[0], "left_anti"
        )
        warehouse.overwrite(table, unchanged_df.union(updates_df))

    warehouse.create(table)
    _apply_new_drops(warehouse, name, upsert_by_id)


def _upsert_sales(warehouse: Warehouse) -> None:
    def clean_and_upsert(updates_df: DataFrame) -> None:
        sales.index_sales(warehouse)
        sales.upsert_sales(warehouse, clean_sales(updates_df))

    _apply_new_drops(
        warehouse, "raw_sales", clean_and_upsert, counting="sales_date IS NOT NULL"
    )


def _apply_new_drops(
    warehouse: Warehouse,
    name: str,
    upsert_fn: Callable[[DataFrame], None],
    counting: str = "true",
) -> None:
    """Pass the rows of pending drops to ``upsert_fn``, skipping ids superseded by a later drop.

    Only rows that match the SQL predicate ``counting`` are considered.
    """
    landed_table = tables.define_landed_table(name)
    ledger = Ledger(warehouse, f"applied_drops/{name}")
    if (
        pending_ids := set(map(int, warehouse.partitions(landed_table)))
        - ledger.entries()
    ):
        candidates_df = (
            warehouse.read(landed_table)
            .filter(F.col("drop_id") >= min(pending_ids))
            .filter(counting)
        )
        upsert_fn(
            materialize(
                landed_table.in_partitions(
                    get_latest_landed_records(candidates_df), pending_ids
                ).drop("drop_id")
            )
        )
        ledger.add(pending_ids)
