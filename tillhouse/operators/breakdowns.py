"""Revenue breakdowns by order, city, hour, discount, returns, salesperson and category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import discount_amount, gross_amount
from tillhouse.operators.ranking import get_top_n_per_group
from tillhouse.operators.reports import sum_revenue, sum_units
from tillhouse.storage.scratch import checkpoint_eagerly


def compute_order_totals(priced_lines: DataFrame) -> DataFrame:
    """Aggregate the size and value of each order, keyed by transaction number and customer."""
    return (
        priced_lines.filter("transaction_number IS NOT NULL")
        .groupBy("transaction_number", "customer_id")
        .agg(
            F.min("sales_date").alias("ordered_at"),
            F.count("*").alias("line_count"),
            F.count_distinct("product_id").alias("products"),
            sum_units(),
            F.sum("net").alias("order_value"),
        )
    )


def top_products_per_city(summary_lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by units per customer city, with ties to the lower id."""
    totals = summary_lines.groupBy(
        "city_id", "city_name", "product_id", "product_name"
    ).agg(sum_units(), sum_revenue())
    return get_top_n_per_group(
        totals, ["city_id"], [F.desc("units"), "product_id"], n
    ).select(
        "city_id",
        "city_name",
        "position",
        "product_id",
        "product_name",
        "units",
        "revenue",
    )


def compute_hourly_profile(summary_lines: DataFrame) -> DataFrame:
    """Aggregate orders, active employees and revenue by weekday (1 is Sunday) and hour."""
    return summary_lines.groupBy(
        F.dayofweek("sales_day").alias("sales_weekday"),
        F.hour("sales_date").alias("sales_hour"),
    ).agg(
        F.count_distinct("transaction_number").alias("order_count"),
        F.count_distinct("sales_person_id").alias("employees"),
        sum_revenue(),
    )


def aggregate_by_discount_level(priced_lines: DataFrame) -> DataFrame:
    """Aggregate sales and discount amounts by category, product class and discount level."""
    return (
        priced_lines.filter("category_name IS NOT NULL")
        .groupBy("category_name", "product_class", "discount")
        .agg(
            F.count("*").alias("line_count"),
            sum_units(),
            F.sum(gross_amount()).alias("gross_revenue"),
            F.sum(discount_amount()).alias("discount_amount"),
        )
        .withColumn("net_revenue", F.col("gross_revenue") - F.col("discount_amount"))
    )


def compute_product_returns(priced_lines: DataFrame) -> DataFrame:
    """Compute units sold, units returned, refunds and return rate for each known product."""
    return (
        priced_lines.filter("category_name IS NOT NULL")
        .groupBy("product_id", "category_name")
        .agg(
            F.expr("sum(if(quantity > 0, quantity, 0))").alias("units_sold"),
            F.expr("sum(if(quantity < 0, -quantity, 0))").alias("units_returned"),
            F.expr("sum(if(quantity < 0, -net, 0))").alias("refunded"),
        )
        .withColumn("return_rate", F.try_divide("units_returned", "units_sold"))
    )


def employee_monthly_rank(summary_lines: DataFrame) -> DataFrame:
    """Rank salespeople by monthly revenue and add their rank in the previous calendar month."""
    month_window = Window.partitionBy("month_start").orderBy(F.desc("revenue"))
    employee_window = Window.partitionBy("employee_id").orderBy("month_start")
    sold_last_month = F.lag("month_start").over(employee_window) == F.add_months(
        "month_start", -1
    )
    return (
        summary_lines.groupBy(
            month_start("sales_day").alias("month_start"),
            F.col("sales_person_id").alias("employee_id"),
        )
        .agg(sum_revenue())
        .withColumn("revenue_rank", F.rank().over(month_window))
        .withColumn(
            "previous_rank",
            F.when(sold_last_month, F.lag("revenue_rank").over(employee_window)),
        )
    )


def category_moving_revenue(summary: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per category, with rolling seven-day and running totals."""
    daily = checkpoint_eagerly(
        summary.groupBy("category_name", "sales_day").agg(sum_revenue())
    )
    calendar = daily.select(F.sequence(F.min("sales_day"), F.max("sales_day"))).scalar()
    date_spine = (
        daily.select("category_name")
        .distinct()
        .withColumn("calendar", calendar)
        .select("category_name", F.explode("calendar").alias("sales_day"))
    )
    category_window = Window.partitionBy("category_name").orderBy("sales_day")
    return (
        date_spine.join(daily, ["category_name", "sales_day"], "left")
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)))
        .withColumn(
            "revenue_7d", F.sum("revenue").over(category_window.rowsBetween(-6, 0))
        )
        .withColumn("running_revenue", F.sum("revenue").over(category_window))
    )
