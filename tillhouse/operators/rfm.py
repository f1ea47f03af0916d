"""Recency, frequency and monetary value (RFM) per customer.

Features are computed from the raw tables rather than the staged ones: sales with any null are
dropped, every listed product is included, and prices and discounts keep nine decimal places. A
price of a billion or a discount of a hundred overflows these types and fails the job rather than
being truncated.

The legacy definition of "monetary" is the amount a customer saved through discounts. It remains
the default so that existing segments keep their meaning; with ``fixed`` it is the amount spent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import compute_quantile_rank, collect_rows_at_ranks
from tillhouse.operators.staging import deduplicate_sales
from tillhouse.storage.scratch import checkpoint_eagerly

FEATURES = ("recency", "frequency", "monetary")

# Scale 9, with precision low enough that multiplying and then summing loses no digits.
_PRICE_TYPE = "decimal(18,9)"
_GROSS_TYPE = "decimal(25,9)"
_SHARE_TYPE = "decimal(11,9)"


def build_rfm_lines(
    raw_sales: DataFrame, raw_products: DataFrame, *, fixed: bool
) -> DataFrame:
    """Return null-free sales of listed products, with ``sales_day`` and monetary ``amount``."""
    prices_df = raw_products.selectExpr(
        "product_id", f"CAST(price AS {_PRICE_TYPE}) AS price"
    )
    not_null_checks = [f"{col_name} IS NOT NULL" for col_name in raw_sales.columns]
    is_complete = " AND ".join(
        [*not_null_checks, "NOT isnan(discount)", "NOT isnan(total_price)"]
    )
    sales_df = deduplicate_sales(raw_sales, is_complete, by_customer=True)
    discount = F.col("discount").cast(_SHARE_TYPE)
    gross_amount = (F.col("price") * F.col("quantity").cast("decimal(19,0)")).cast(
        _GROSS_TYPE
    )
    return lookup(sales_df, prices_df.distinct(), "product_id").select(
        "customer_id",
        F.col("sales_date").cast("date").alias("sales_day"),
        "quantity",
        (gross_amount * (1 - discount if fixed else discount)).alias("amount"),
    )


def compute_rfm_totals(lines_df: DataFrame, *period_cols: Column) -> DataFrame:
    """Aggregate RFM lines into the feature inputs for each customer, optionally per period."""
    return lines_df.groupBy("customer_id", *period_cols).agg(
        F.max("sales_day").alias("last_sale"),
        F.expr("max(if(quantity > 0, sales_day, NULL))").alias("last_purchase"),
        F.count_if(F.col("quantity") > 0).alias("frequency"),
        F.sum("amount").alias("monetary"),
    )


def derive_features_from_totals(totals_df: DataFrame) -> DataFrame:
    """Derive features for customers with a purchase. Recency is relative to the latest sale overall."""
    latest_sale_day = totals_df.select(F.max("last_sale")).scalar()
    return totals_df.filter("frequency > 0").select(
        "customer_id",
        F.datediff(latest_sale_day, "last_purchase").alias("recency"),
        "frequency",
        "monetary",
    )


def compute_rfm_features(
    raw_sales: DataFrame, raw_products: DataFrame, *, fixed: bool = False
) -> DataFrame:
    """Compute RFM features for each customer with at least one positive-quantity sale.

    Recency is in days and frequency is a count of sales. Returns count only towards ``monetary``,
    which is null if none of the customer's products has a price.
    """
    lines_df = build_rfm_lines(raw_sales, raw_products, fixed=fixed)
    return derive_features_from_totals(checkpoint_eagerly(compute_rfm_totals(lines_df)))


def compute_quantile_scores(
    features_df: DataFrame, num_quantiles: int = 5
) -> DataFrame:
    """Score each feature from 1 to ``num_quantiles`` by the share of strictly worse customers.

    Ties get the same score. At least ``r`` customers are worse if and only if a value exceeds the
    one at rank ``r``, so comparing against a few exact cut points avoids a global ranking.
    """
    higher_is_better_df = checkpoint_eagerly(
        features_df.dropna().withColumn("recency", -F.col("recency"))
    )
    row_count = higher_is_better_df.count()
    ranks = [
        compute_quantile_rank(row_count, i, num_quantiles)
        for i in range(1, num_quantiles)
        if row_count
    ]
    cut_points = collect_rows_at_ranks(
        higher_is_better_df, FEATURES, ranks, "customer_id", row_count
    )

    def score_feature(feature: str) -> Column:
        above_cut_flags = [
            (F.col(feature) > cut_points[feature, rank][feature]).cast("int")
            for rank in ranks
        ]
        return sum(above_cut_flags, F.lit(1)).alias(f"{feature}_score")

    return higher_is_better_df.select("customer_id", *map(score_feature, FEATURES))
