"""Definitions of the warehouse tables and views."""

from tillhouse.functions.money import (
    AMOUNT_TYPE,
    DISCOUNT_TYPE,
    PRICE_TYPE,
    WHOLE_AMOUNT_TYPE,
)
from tillhouse.sources.schemas import STANDARD_SCHEMAS
from tillhouse.storage.deltas import define_delta_table
from tillhouse.storage.warehouse import GOLD, RAW, SILVER, Table


def raw(name: str) -> Table:
    """Define a raw or lookup table with its declared schema."""
    return Table(RAW, name, STANDARD_SCHEMAS[name])


def define_landed_table(name: str) -> Table:
    """Define the append-only table that holds a raw table's rows from every drop."""
    columns = f"drop_id bigint, {STANDARD_SCHEMAS[name]}"
    return Table(RAW, name.replace("raw_", "landed_"), columns, partition="drop_id")


# Silver: cleaned facts, dimensions, and rejected or quarantined rows.

STG_SALES = Table(
    SILVER,
    "stg_sales",
    f"""sales_id bigint, sales_person_id bigint, customer_id bigint, product_id bigint,
        quantity bigint, discount {DISCOUNT_TYPE}, sales_date timestamp_ntz, sales_day date,
        transaction_number string""",
    key=("sales_id",),
    partition="sales_day",
    cluster=("customer_id", "product_id"),
)
REJECTED_SALES = Table(
    SILVER,
    "rejected_sales",
    f"{STANDARD_SCHEMAS['sales_deliveries']}, reason string",
    partition="record_loaded_at",
)
QUARANTINED_LINES = Table(SILVER, "quarantined_lines")
DROP_PROBLEMS = Table(SILVER, "drop_problems")
RECEIPT_LINES = Table(SILVER, "receipt_lines")
RECOMMENDATIONS = Table(SILVER, "recommendations")
DIM_CUSTOMERS = Table(SILVER, "dim_customers")
DIM_EMPLOYEES = Table(SILVER, "dim_employees")
DIM_PRODUCTS = Table(SILVER, "dim_products")

_VALIDITY_COLUMNS = "valid_from date, valid_to date"
CUSTOMER_HISTORY = Table(
    SILVER,
    "customer_history",
    f"{STANDARD_SCHEMAS['raw_customers']}, {_VALIDITY_COLUMNS}",
)
PRODUCT_HISTORY = Table(
    SILVER,
    "product_history",
    f"{STANDARD_SCHEMAS['raw_products']}, {_VALIDITY_COLUMNS}",
)

# Gold: data marts rebuilt by full refresh.

SALES_SUMMARY = Table(
    GOLD,
    "sales_summary",
    f"""sales_id bigint, sales_date timestamp_ntz, sales_year int, sales_month int, sales_day date,
        sales_time int, employee string, customer string, product_name string, category_name string,
        city_name string, country_name string, quantity bigint, price {PRICE_TYPE},
        discount {DISCOUNT_TYPE}, gross_revenue {WHOLE_AMOUNT_TYPE},
        net_revenue {WHOLE_AMOUNT_TYPE}""",
    partition="sales_day",
    gathered=True,
)
EMPLOYEE_PERFORMANCE = Table(GOLD, "employee_performance")
CUSTOMER_BEHAVIOR = Table(GOLD, "customer_behavior")
CUSTOMER_SEGMENTS = Table(GOLD, "customer_segments")
RECOMMENDATION_MART = Table(GOLD, "recommendation_mart")
RECOMMENDER_TRIALS = Table(GOLD, "recommender_trials")
DASHBOARD_RANKINGS = Table(GOLD, "dashboard_rankings")
CUSTOMER_SKETCHES = Table(GOLD, "customer_sketches")

# Gold: results of the latest data quality audit.

COLUMN_PROFILE = Table(GOLD, "column_profile")
ORPHAN_KEYS = Table(GOLD, "orphan_keys")
EXCLUDED_SALES = Table(GOLD, "excluded_sales")
SOURCE_FRESHNESS = Table(GOLD, "source_freshness")
MART_RECONCILIATION = Table(GOLD, "mart_reconciliation")

# Gold: aggregates updated incrementally on every change to the staged sales.

DAILY_CATEGORY_REVENUE = Table(
    GOLD,
    "daily_category_revenue",
    f"sales_day date, category_name string, line_count bigint, net_revenue {AMOUNT_TYPE}",
    key=("sales_day", "category_name"),
    partition="sales_day",
)
DAILY_ORDERS = Table(
    GOLD,
    "daily_orders",
    "customer_id bigint, transaction_number string, quantity bigint, sales_day date",
    key=("sales_day", "customer_id", "transaction_number"),
    partition="sales_day",
)
CUSTOMER_TOTALS = define_delta_table(
    GOLD,
    "customer_totals",
    """customer_id bigint, total_orders bigint, units bigint, first_purchase_date date,
       last_purchase_date date, is_repeat_customer boolean""",
    key="customer_id",
)
