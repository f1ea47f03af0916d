"""Customer purchase metrics. Sales with a null customer id are grouped as one customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import week_start
from tillhouse.functions.money import rounded_ratio
from tillhouse.operators.ranking import get_top_n_per_group, add_global_position
from tillhouse.storage.scratch import checkpoint_eagerly


def compute_category_preference(priced_lines: DataFrame) -> DataFrame:
    """Return each customer's top category by line count, breaking ties by name with nulls last."""
    counts = priced_lines.groupBy("customer_id", "category_name").agg(
        F.count("*").alias("purchase_count")
    )
    order_by = [F.desc("purchase_count"), F.asc_nulls_last("category_name")]
    return get_top_n_per_group(counts, ["customer_id"], order_by, 1).drop("position")


def compute_weekly_activity(priced_lines: DataFrame) -> DataFrame:
    """Count lines with a transaction number and sum all spend, per customer and active week."""
    return priced_lines.groupBy(
        "customer_id", week_start("sales_day").alias("purchase_week")
    ).agg(
        F.count("transaction_number").alias("weekly_orders"),
        F.sum("net").alias("weekly_spend"),
    )


def add_previous_purchase(sales_with_duplicates: DataFrame) -> DataFrame:
    """Add the date of the customer's previous sale to each sale, ordering by day and then id.

    Only the first sale of a day has its predecessor on an earlier day. The window therefore runs
    over a customer's days rather than their sales, so its size is bounded by the date range.
    Duplicates cannot change which sale is first, so deduplication is deferred to the shuffle that
    the join needs anyway.
    """
    sales = sales_with_duplicates.select("sales_id", "customer_id", "sales_day")
    customer_window = Window.partitionBy("customer_id").orderBy("sales_day")
    first_daily_sales = (
        sales.groupBy("customer_id", "sales_day")
        .agg(F.min("sales_id").alias("sales_id"))
        .select(
            "sales_id",
            F.lit(True).alias("opens_day"),
            F.lag("sales_day").over(customer_window).alias("earlier_day"),
        )
    )
    return (
        sales.dropDuplicates(["sales_id"])
        .join(first_daily_sales, "sales_id", "left")
        .selectExpr(
            "sales_id",
            "customer_id",
            "sales_day",
            "if(opens_day, earlier_day, sales_day) AS previous_purchase_date",
        )
        .withColumn("gap_days", F.datediff("sales_day", "previous_purchase_date"))
    )


def compute_purchase_interval(sales: DataFrame) -> DataFrame:
    """Compute the mean days between each customer's consecutive sales; null for a single sale.

    The gaps sum to the span between the first and last day, so no sort is needed.
    """
    span_days = F.datediff(F.max("sales_day"), F.min("sales_day"))
    return sales.groupBy("customer_id").agg(
        F.try_divide(span_days, F.count("*") - 1).alias("average_purchase_interval")
    )


def find_lapsed_customers(
    priced_lines: DataFrame, min_visits: int = 3, gap_multiplier: int = 3
) -> DataFrame:
    """Find regular customers inactive for more than ``gap_multiplier`` times their mean visit gap.

    A visit is a day with a sale, and inactivity is measured up to the latest sale in the dataset.
    Sales with a null customer id are excluded from the result.
    """
    totals = checkpoint_eagerly(
        priced_lines.groupBy("customer_id").agg(
            F.count_distinct("sales_day").alias("visits"),
            F.max("sales_day").alias("last_visit"),
            F.sum("net").alias("total_spent"),
            F.datediff(F.max("sales_day"), F.min("sales_day")).alias("span"),
        )
    )
    latest_sales_day = totals.select(F.max("last_visit")).scalar()
    return (
        totals.filter(F.isnotnull("customer_id") & (F.col("visits") >= min_visits))
        .withColumn("usual_gap_days", F.try_divide("span", F.col("visits") - 1))
        .withColumn("days_away", F.datediff(latest_sales_day, "last_visit"))
        .filter(
            F.col("days_away") * (F.col("visits") - 1) > gap_multiplier * F.col("span")
        )
        .drop("span")
    )


def compute_purchase_frequency(sales: DataFrame) -> DataFrame:
    """Count sales lines, not units, per customer and product."""
    return sales.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("frequency")
    )


def compute_customer_spend(priced_lines: DataFrame) -> DataFrame:
    """Compute the fixed customer mart's order and spend columns at a fraction of its cost."""
    return (
        priced_lines.groupBy("customer_id")
        .agg(
            F.count_distinct("transaction_number").alias("total_orders"),
            F.sum("net").alias("total_spent"),
            rounded_ratio(F.sum("net"), F.count("net")).alias("average_order_value"),
        )
        .withColumn("is_repeat_customer", F.col("total_orders") > 1)
    )


def compute_customer_totals(sales: DataFrame) -> DataFrame:
    """Compute the customer metrics that need no prices: orders, units and purchase date range."""
    return (
        sales.groupBy("customer_id")
        .agg(
            F.count_distinct("transaction_number").alias("total_orders"),
            F.sum("quantity").alias("units"),
            F.min("sales_day").alias("first_purchase_date"),
            F.max("sales_day").alias("last_purchase_date"),
        )
        .withColumn("is_repeat_customer", F.col("total_orders") > 1)
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first purchase week.

    Duplicate sales do not affect the result. Sales with a null customer id are excluded.
    """
    first_week = F.min("week").over(Window.partitionBy("customer_id"))
    # Every customer is active in their first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        sales.filter("customer_id IS NOT NULL")
        .select("customer_id", week_start("sales_day").alias("week"))
        .distinct()
        .withColumn("cohort_week", first_week)
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def compute_revenue_concentration(summary_lines: DataFrame) -> DataFrame:
    """Rank all customers by revenue, with cumulative revenue and its share of the total."""
    revenue = summary_lines.groupBy("customer_id").agg(
        F.sum("net_revenue").alias("revenue")
    )
    ranked = add_global_position(
        revenue, [F.desc("revenue"), "customer_id"], {"cumulative_revenue": "revenue"}
    )
    total_revenue = ranked.select(F.sum("revenue").cast("double")).scalar()
    return ranked.withColumn(
        "cumulative_share", F.try_divide("cumulative_revenue", total_revenue)
    )
