"""Live tables fed by a stream of deliveries, whose rows may arrive out of order.

The state holds the latest version of each delivered sale, so a late-arriving older row never
overwrites a correction. Stored sale IDs are indexed, so a batch reads only the affected partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import AMOUNT_TYPE, DISCOUNT_TYPE
from tillhouse.jobs.sales import index_sales, upsert_sales
from tillhouse.operators.deliveries import LOADED_AT_COLUMN
from tillhouse.operators.lines import priced_lines
from tillhouse.operators.staging import clean_sales
from tillhouse.storage import tables
from tillhouse.storage.key_ranges import KeyRangeIndex
from tillhouse.storage.upsert import (
    ChangeSet,
    complete_pending,
    rewrite_partitions,
    upsert,
)
from tillhouse.storage.warehouse import GOLD, SILVER, Table, Warehouse
from tillhouse.streaming import runner

DELIVERED_SALES = Table(
    SILVER,
    "delivered_sales",
    f"""sales_id bigint, product_id bigint, quantity bigint, discount {DISCOUNT_TYPE},
        sales_day date""",
    key=("sales_id",),
    partition="sales_day",
)
LIVE_DAILY_REVENUE = Table(
    GOLD,
    "live_daily_revenue",
    f"sales_day date, line_count bigint, net_revenue {AMOUNT_TYPE}",
    key=("sales_day",),
    partition="sales_day",
)

# Tie-break columns for rows from the same load, for staged sales and revenue respectively.
_SALE_TIE_BREAK = ("quantity", "discount", "sales_date", "customer_id", "product_id")
_REVENUE_TIE_BREAK = ("quantity", "discount", "sales_date", "product_id", "customer_id")


def get_latest_sale_versions(
    deliveries: DataFrame, tie_break_columns: Sequence[str]
) -> DataFrame:
    """Return the latest delivered row for each sale, in the staging schema.

    Rows without an ID or date are dropped. Ties within a load go to the highest raw values (nulls
    sort lowest) of ``tie_break_columns``, then the salesperson and the transaction number.
    """
    precedence = F.struct(
        LOADED_AT_COLUMN, *tie_break_columns, "sales_person_id", "transaction_number"
    )
    return clean_sales(
        deliveries.dropna(subset=["sales_id", "sales_date"])
        .groupBy("sales_id")
        .agg(F.max(precedence).alias("version"))
        .select("sales_id", "version.*")
    )


def start_sales_upsert(
    warehouse: Warehouse, deliveries: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch into the staged sales. Delivered rows always override staged ones."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        upsert_sales(warehouse, batch_df)

    index_sales(warehouse)
    latest_df = get_latest_sale_versions(deliveries, _SALE_TIE_BREAK)
    return runner.start_stateful(
        warehouse, tables.STG_SALES, latest_df, write_batch, interval
    )


def start_corrected_revenue(
    warehouse: Warehouse, deliveries: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily revenue from delivered sales, retracting amounts replaced by corrections.

    Each day that a sale enters or leaves is recomputed from its current sales. Unlike applying
    incremental deltas, this stays correct when a batch is replayed.
    """

    def recompute_daily_revenue(changes: ChangeSet) -> None:
        totals_df = (
            priced_lines(changes.rows, warehouse.read(tables.DIM_PRODUCTS))
            .groupBy("sales_day")
            .agg(
                F.count("*").alias("line_count"),
                F.zeroifnull(F.sum("net")).alias("net_revenue"),
            )
        )
        rewrite_partitions(warehouse, LIVE_DAILY_REVENUE, changes.partitions, totals_df)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        upsert(warehouse, DELIVERED_SALES, batch_df, follower=recompute_daily_revenue)

    warehouse.create(DELIVERED_SALES)
    complete_pending(warehouse, DELIVERED_SALES, recompute_daily_revenue)
    KeyRangeIndex(warehouse, DELIVERED_SALES).build()
    latest_df = get_latest_sale_versions(deliveries, _REVENUE_TIE_BREAK).select(
        "sales_id", "product_id", "quantity", "discount", "sales_day"
    )
    return runner.start_stateful(
        warehouse, LIVE_DAILY_REVENUE, latest_df, write_batch, interval
    )
