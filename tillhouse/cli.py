"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs import (
    audit,
    daily,
    dashboard,
    drops,
    history,
    loads,
    models,
    sales,
    scheduled,
    weekly,
)
from tillhouse.operators.reports import BAND_EDGES
from tillhouse.operators.staging import stage_sales
from tillhouse.plans.catalog import QUERIES
from tillhouse.session import build_session
from tillhouse.sources.landing import find_missing_files
from tillhouse.sources.schemas import ENTITY_TABLES, LOOKUP_TABLES, STANDARD_SCHEMAS
from tillhouse.storage import tables
from tillhouse.storage.scratch import scratch_scope
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import deliveries as delivery_streams
from tillhouse.streaming import sales as sales_streams
from tillhouse.streaming.landing import start_landing_load
from tillhouse.streaming.runner import read_parquet_stream

# Parquet stream name -> (table that defines the input schema, function that starts the query).
_STREAMS = {
    "sales-summary": ("raw_sales", sales_streams.start_sales_summary),
    "weekly-activity": ("raw_sales", sales_streams.start_weekly_activity),
    "rfm-totals": ("raw_sales", sales_streams.start_rfm_totals),
    "daily-units": ("raw_sales", sales_streams.start_daily_units),
    "sales-upsert": ("sales_deliveries", delivery_streams.start_sales_upsert),
    "corrected-revenue": ("sales_deliveries", delivery_streams.start_corrected_revenue),
}

_ARGUMENT_SPECS = {
    "--warehouse": {"required": True, "help": "the warehouse's location"},
    "--name": {"help": "prefix of the warehouse's namespaces in the catalog"},
    "--raw": {"help": "a folder of raw Parquet tables to use as a read-only raw layer"},
    "--source": {"required": True, "help": "the folder to read from"},
    "--output": {
        "help": "a new folder for the result; without it, the first rows are shown"
    },
    "--format": {"choices": ["parquet", "orc", "json", "csv"], "default": "parquet"},
    "--first-day": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "included",
    },
    "--last-day": {"type": date.fromisoformat, "default": date.max, "help": "included"},
    "--run-id": {"help": "repeat the id of a stopped run to resume it"},
    "--as-of": {"type": date.fromisoformat, "help": "the run date; today by default"},
    "--fixed": {"action": "store_true", "help": "use the corrected marts and segments"},
    "--test-mode": {
        "action": "store_true",
        "help": "for a trial warehouse: 100 rows per model",
    },
    "--check-time": {
        "type": datetime.fromisoformat,
        "help": "in UTC; the clock by default",
    },
    "--edges": {
        "type": int,
        "nargs": "+",
        "default": BAND_EDGES,
        "help": "of order value bands",
    },
    "--multiline": {
        "nargs": "+",
        "choices": ENTITY_TABLES + LOOKUP_TABLES,
        "default": (),
        "help": "the tables whose quoted CSV fields may hold line breaks",
    },
    "--by-history": {
        "action": "store_true",
        "help": "fit for products with millions of buyers",
    },
    "--tune": {
        "action": "store_true",
        "help": "first choose settings on held-out purchases",
    },
    "--interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--files-per-batch": {"type": int, "help": "the most files that a batch takes"},
    "stream": {"choices": ["landing", *_STREAMS]},
    "report": {"choices": list(dashboard.REPORTS)},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}
_WAREHOUSE_FLAGS = ("--warehouse", "--name")
_MODEL_FLAGS = ("--as-of", "--fixed", "--test-mode")
_OUTPUT_FLAGS = ("--output", "--format")
_EXPORT_FLAGS = ("--source", "--multiline")
_REPORT_FLAGS = ("--first-day", "--last-day", "--edges")
_TRIGGER_FLAGS = ("--interval", "--files-per-batch")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.spark = build_session(f"tillhouse {args.command}")
    with scratch_scope(args.spark):
        args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse."
    )
    parser.set_defaults(raw=None, fixed=False, test_mode=False, by_history=False)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_ARGUMENT_SPECS[option])
        subparser.set_defaults(
            run=handler, as_of=date.today(), check_time=scheduled.utc_now()
        )

    add_command(
        "daily",
        _daily,
        *_EXPORT_FLAGS,
        *_WAREHOUSE_FLAGS,
        "--run-id",
        *_MODEL_FLAGS,
        "--by-history",
    )
    add_command("build", _build, *_WAREHOUSE_FLAGS, "--raw", *_MODEL_FLAGS)
    add_command(
        "deliver",
        _deliver,
        "--source",
        *_WAREHOUSE_FLAGS,
        "--raw",
        "--run-id",
        "--as-of",
        "--fixed",
    )
    add_command(
        "refresh",
        _refresh,
        "--source",
        *_WAREHOUSE_FLAGS,
        "--raw",
        "--check-time",
        "--fixed",
    )
    add_command("drops", _drops, "--source", *_WAREHOUSE_FLAGS, "--as-of", "--fixed")
    add_command(
        "record-history", _record_history, *_WAREHOUSE_FLAGS, "--raw", "--as-of"
    )
    add_command(
        "weekly",
        _weekly,
        *_WAREHOUSE_FLAGS,
        "--raw",
        "--run-id",
        "--fixed",
        "--by-history",
    )
    add_command("segment", _segment, *_WAREHOUSE_FLAGS, "--raw", "--fixed")
    add_command(
        "recommend", _recommend, *_WAREHOUSE_FLAGS, "--raw", "--tune", "--by-history"
    )
    add_command("start-totals", _start_totals, *_WAREHOUSE_FLAGS, "--raw")
    add_command("dashboard", _dashboard, *_WAREHOUSE_FLAGS, "--raw")
    add_command(
        "report",
        _report,
        "report",
        *_WAREHOUSE_FLAGS,
        "--raw",
        *_REPORT_FLAGS,
        *_OUTPUT_FLAGS,
    )
    add_command("audit", _audit, *_WAREHOUSE_FLAGS, "--raw", "--check-time")
    add_command("seed", _seed, *_EXPORT_FLAGS, *_WAREHOUSE_FLAGS)
    add_command("check-drops", _check_drops, "--source")
    add_command("load-drops", _load_drops, "--source", *_WAREHOUSE_FLAGS)
    add_command("quarantine", _quarantine, "--source", *_WAREHOUSE_FLAGS)
    add_command("load-receipts", _load_receipts, "--source", *_WAREHOUSE_FLAGS)
    add_command(
        "stream",
        _stream,
        "stream",
        "--source",
        *_WAREHOUSE_FLAGS,
        "--raw",
        *_TRIGGER_FLAGS,
    )
    add_command(
        "query",
        _query,
        "query",
        "--source",
        "--as-of",
        "--check-time",
        *_REPORT_FLAGS,
        *_OUTPUT_FLAGS,
    )
    return parser


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(args.spark, args.warehouse, name=args.name, raw_location=args.raw)


def _get_build_options(args: Namespace) -> models.BuildOptions:
    return models.BuildOptions(args.as_of, args.fixed, args.test_mode, args.by_history)


def _open_warehouse_with_dimensions(args: Namespace) -> Warehouse:
    """Open the warehouse and publish any missing dimension views.

    An in-memory catalog does not persist views between commands.
    """
    warehouse = _warehouse(args)
    if missing_views := [
        view for view in models.DIMENSIONS if not warehouse.is_listed(view)
    ]:
        models.publish_dimensions(warehouse, _get_build_options(args), *missing_views)
    return warehouse


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.format, header=True, escape='"')
    else:
        df.show(truncate=False)


def _daily(args: Namespace) -> None:
    """Load a full CSV export, build the models and refit the recommendations."""
    warehouse = _warehouse(args)
    options = _get_build_options(args)
    daily.daily_refresh(
        warehouse, args.source, options, args.run_id, multiline=args.multiline
    )
    daily.table_totals(warehouse).show(truncate=False)


def _build(args: Namespace) -> None:
    """Build the staged sales, dimensions and marts from the current raw layer."""
    models.build_models(_warehouse(args), _get_build_options(args))


def _deliver(args: Namespace) -> None:
    """Upsert a Parquet delivery of changed sales and rebuild the marts."""
    deliveries = args.spark.read.schema(STANDARD_SCHEMAS["sales_deliveries"]).parquet(
        args.source
    )
    daily.delivery_refresh(
        _warehouse(args), deliveries, _get_build_options(args), args.run_id
    )


def _refresh(args: Namespace) -> None:
    """Apply the pending Parquet deliveries and rebuild the marts, unless the source is stale."""
    deliveries = args.spark.read.schema(STANDARD_SCHEMAS["sales_deliveries"]).parquet(
        args.source
    )
    status = scheduled.refresh_if_source_fresh(
        _warehouse(args), args.check_time, deliveries=deliveries, fixed=args.fixed
    )
    if status != scheduled.RunStatus.PUBLISHED:
        raise SystemExit(f"the marts were not refreshed: {status}")


def _drops(args: Namespace) -> None:
    """Ingest new drops from a landing folder and rebuild the marts."""
    warehouse = _warehouse(args)
    drops.refresh_from_drops(warehouse, args.source, _get_build_options(args))
    warehouse.read(tables.DROP_PROBLEMS).orderBy(F.desc("drop_id"), "file_name").show()


def _record_history(args: Namespace) -> None:
    """Snapshot the raw customers and products into the history tables as of the run date."""
    warehouse = _warehouse(args)
    snapshots = (
        warehouse.read(tables.raw(name)) for name in ("raw_customers", "raw_products")
    )
    history.apply_export_to_history(warehouse, *snapshots, args.as_of)


def _weekly(args: Namespace) -> None:
    """Refit and store customer segments and product recommendations."""
    weekly.weekly_refresh(_warehouse(args), _get_build_options(args), args.run_id)


def _segment(args: Namespace) -> None:
    """Refit and store only the customer segments, from the raw layer."""
    weekly.store_segments(_warehouse(args), fixed=args.fixed)


def _recommend(args: Namespace) -> None:
    """Refit and store only the recommended product ids, from the raw layer."""
    warehouse = _warehouse(args)
    store_fn = (
        weekly.store_tuned_recommendations
        if args.tune
        else weekly.store_recommendations
    )
    staged_sales = stage_sales(
        warehouse.read(tables.raw("raw_sales")), by_customer=True
    )
    store_fn(warehouse, staged_sales, by_history=args.by_history)


def _start_totals(args: Namespace) -> None:
    """Initialize the daily revenue and customer totals, which later upserts keep up to date."""
    warehouse = _open_warehouse_with_dimensions(args)
    sales.start_daily_revenue(warehouse)
    sales.start_customer_totals(warehouse)


def _dashboard(args: Namespace) -> None:
    """Precompute the dashboard's monthly rankings and customer sketches."""
    dashboard.refresh_dashboard(_open_warehouse_with_dimensions(args))


def _report(args: Namespace) -> None:
    """Run a dashboard report on the stored sales, optionally filtered to a date range."""
    period = dashboard.ReportPeriod(
        _open_warehouse_with_dimensions(args), args.first_day, args.last_day, args.edges
    )
    _write_or_show(dashboard.REPORTS[args.report](period), args)


def _audit(args: Namespace) -> None:
    """Store the data quality results and show source freshness and excluded sales counts."""
    warehouse = _open_warehouse_with_dimensions(args)
    audit.write_audit_tables(warehouse, args.check_time)
    warehouse.read(tables.SOURCE_FRESHNESS).show(truncate=False)
    audit.count_exclusions_by_reason(warehouse).show(truncate=False)


def _seed(args: Namespace) -> None:
    """Replace the category, city and country lookups from CSV files."""
    loads.replace_tables(
        _warehouse(args), args.source, LOOKUP_TABLES, multiline=args.multiline
    )


def _check_drops(args: Namespace) -> None:
    """Fail if any drop in a landing folder is missing an expected file."""
    missing_files = find_missing_files(args.spark, args.source)
    if missing_count := missing_files.count():
        missing_files.orderBy("drop_id", "file_name").show(truncate=False)
        raise SystemExit(f"{missing_count} expected files have not landed")


def _load_drops(args: Namespace) -> None:
    """Append the files of all new drops to the landed tables, atomically per file."""
    load_report = loads.append_drops(_warehouse(args), args.source)
    load_report.groupBy("file_name", "status").count().orderBy(
        "file_name", "status"
    ).show()


def _quarantine(args: Namespace) -> None:
    """Quarantine the invalid records in a landing folder, with their rejection reasons."""
    loads.quarantine_drops(_warehouse(args), args.source)


def _load_receipts(args: Namespace) -> None:
    """Flatten nested point-of-sale receipts from Parquet and store them as sale lines."""
    receipts = args.spark.read.schema(STANDARD_SCHEMAS["receipt_records"]).parquet(
        args.source
    )
    loads.load_receipts(_warehouse(args), receipts)


def _stream(args: Namespace) -> None:
    """Stream incoming files into a table, resuming from the last checkpoint."""
    if args.stream == "landing":
        warehouse = _warehouse(args)
        query = start_landing_load(
            warehouse, args.source, args.files_per_batch, args.interval
        )
    else:
        table_name, start_query = _STREAMS[args.stream]
        stream_df = read_parquet_stream(
            args.spark, args.source, table_name, args.files_per_batch
        )
        query = start_query(
            _open_warehouse_with_dimensions(args), stream_df, args.interval
        )
    query.awaitTermination()


def _query(args: Namespace) -> None:
    """Run a predefined query on a folder of raw Parquet tables."""
    query = QUERIES[args.query]
    _, _, *param_names = inspect.signature(query).parameters
    query_kwargs = {name: getattr(args, name) for name in param_names if name in args}
    _write_or_show(query(args.spark, args.source, **query_kwargs), args)
