"""Live tables fed by a stream of raw sales.

They use the same operators as their batch counterparts. No watermark is set, because each sale must
be counted exactly once even if it is late or duplicated; the state therefore holds one key per
sale. Dimensions must be published first, and streams must be restarted when dimension files are
replaced.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import week_start
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.jobs.models import read_dimensions
from tillhouse.operators import lines, rfm
from tillhouse.operators.customers import compute_weekly_activity
from tillhouse.operators.marts import sales_summary
from tillhouse.operators.ranking import get_top_n_per_group
from tillhouse.operators.staging import stage_sales
from tillhouse.storage import deltas, tables
from tillhouse.storage.upsert import upsert
from tillhouse.storage.warehouse import GOLD, Table, Warehouse
from tillhouse.streaming import runner

LIVE_SALES_SUMMARY = Table(
    GOLD,
    "live_sales_summary",
    f"{tables.SALES_SUMMARY.columns}, batch_id bigint",
    partition="batch_id",
)
LIVE_WEEKLY_ACTIVITY = Table(
    GOLD,
    "live_weekly_activity",
    f"customer_id bigint, purchase_week date, weekly_orders bigint, weekly_spend {AMOUNT_TYPE}",
    key=("purchase_week", "customer_id"),
    partition="purchase_week",
)
LIVE_RFM_TOTALS = deltas.define_delta_table(
    GOLD,
    "live_rfm_totals",
    """customer_id bigint, last_sale date, last_purchase date, frequency bigint,
       monetary decimal(38,18)""",
    key="customer_id",
)
LIVE_DAILY_UNITS = Table(
    GOLD,
    "live_daily_units",
    "sales_day date, product_id bigint, units bigint, sales_week date",
    key=("sales_week", "sales_day", "product_id"),
    partition="sales_week",
)


def start_sales_summary(
    warehouse: Warehouse, raw_sales: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Enrich each new sale with dimension names and prices, and append it to the live summary."""
    dimensions = read_dimensions(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary_df = sales_summary(lines.summary_lines(batch_df, *dimensions))
        runner.append_batch(warehouse, LIVE_SALES_SUMMARY, summary_df, batch_id)

    staged_df = stage_sales(raw_sales)
    return runner.start_stateful(
        warehouse, LIVE_SALES_SUMMARY, staged_df, write_batch, interval
    )


def start_weekly_activity(
    warehouse: Warehouse, raw_sales: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain orders and spend per customer and sales week, including the current partial week."""
    priced_df = lines.priced_lines(
        stage_sales(raw_sales), warehouse.read(tables.DIM_PRODUCTS)
    )
    return _start_upsert_stream(
        warehouse, LIVE_WEEKLY_ACTIVITY, compute_weekly_activity(priced_df), interval
    )


def start_rfm_totals(
    warehouse: Warehouse,
    raw_sales: DataFrame,
    interval: str | None = None,
    *,
    fixed: bool = False,
) -> StreamingQuery:
    """Maintain the running totals read by :func:`get_live_rfm_features`."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        deltas.apply_changes(warehouse, LIVE_RFM_TOTALS, batch_df)

    raw_products = warehouse.read(tables.raw("raw_products"))
    totals_df = rfm.compute_rfm_totals(
        rfm.build_rfm_lines(raw_sales, raw_products, fixed=fixed)
    )
    return runner.start_stateful(
        warehouse, LIVE_RFM_TOTALS, totals_df, write_batch, interval
    )


def get_live_rfm_features(warehouse: Warehouse) -> DataFrame:
    """Return each customer's RFM features as of the latest sale.

    Recency is computed on read rather than stored, because it changes every day.
    """
    return rfm.derive_features_from_totals(deltas.read(warehouse, LIVE_RFM_TOTALS))


def start_daily_units(
    warehouse: Warehouse, raw_sales: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the units per day and product read by :func:`get_live_top_products`."""
    units_df = (
        stage_sales(raw_sales.filter("product_id IS NOT NULL"))
        .groupBy("sales_day", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .withColumn("sales_week", week_start("sales_day"))
    )
    return _start_upsert_stream(warehouse, LIVE_DAILY_UNITS, units_df, interval)


def get_live_top_products(
    warehouse: Warehouse, window_days: int = 7, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products by units in each ``window_days``-day window, sliding daily."""
    window_starts = F.sequence(F.date_sub("sales_day", window_days - 1), "sales_day")
    totals_df = (
        warehouse.read(LIVE_DAILY_UNITS)
        .withColumn("window_start", F.explode(window_starts))
        .groupBy("window_start", "product_id")
        .agg(F.sum("units").alias("units"))
    )
    top_products_df = get_top_n_per_group(
        totals_df, ["window_start"], [F.desc("units"), "product_id"], n
    )
    return top_products_df.select("window_start", "position", "product_id", "units")


def _start_upsert_stream(
    warehouse: Warehouse, table: Table, totals_df: DataFrame, interval: str | None
) -> StreamingQuery:
    """Start a query that upserts each batch's updated group totals into ``table``."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        upsert(warehouse, table, batch_df)

    return runner.start_stateful(warehouse, table, totals_df, write_batch, interval)
