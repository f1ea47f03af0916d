"""Deduplicate and clean raw sales into the staged fact table."""

from pyspark.sql import DataFrame

from tillhouse.functions.money import DISCOUNT_TYPE
from tillhouse.operators import skew
from tillhouse.storage.sizing import task_count

_HAS_SALES_DATE = "sales_date IS NOT NULL"


def deduplicate_sales(
    raw_sales_df: DataFrame, condition: str = "true", *, by_customer: bool = False
) -> DataFrame:
    """Filter raw sales by ``condition`` and deduplicate them on ``sales_id``.

    For streaming input, previously seen ids are kept in the state store.

    Args:
        by_customer: For batch input, partition by customer, salting only the hot customers.
            Per-customer or per-order totals are then fully aggregated before they are shuffled.
    """
    if by_customer and not raw_sales_df.isStreaming:
        return skew.gathered(
            raw_sales_df, "customer_id", "sales_id", condition
        ).rows.drop(skew.SALT_COLUMN)
    if not raw_sales_df.isStreaming and (num_tasks := task_count(raw_sales_df)):
        raw_sales_df = skew.drop_hot_duplicates(raw_sales_df, "sales_id").repartition(
            num_tasks, "sales_id"
        )
    return raw_sales_df.filter(condition).dropDuplicates(["sales_id"])


def stage_sales(raw_sales_df: DataFrame, *, by_customer: bool = False) -> DataFrame:
    """Return one cleaned row per sale with a non-null date.

    A null quantity or discount defaults to 0, and the discount is rounded to two decimal places.
    The point-of-sale ``total_price`` is unreliable and is dropped.
    """
    return _select_staged_columns(
        deduplicate_sales(raw_sales_df, _HAS_SALES_DATE, by_customer=by_customer)
    )


def clean_sales(sales_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Clean sales like :func:`stage_sales`, but keep duplicates and pass through ``extra_cols``.

    Use this to save a shuffle for measures unaffected by duplicates, such as distinct counts.
    """
    return _select_staged_columns(sales_df.filter(_HAS_SALES_DATE), *extra_cols)


def _select_staged_columns(sales_df: DataFrame, *extra_cols: str) -> DataFrame:
    return sales_df.selectExpr(
        "sales_id",
        "sales_person_id",
        "customer_id",
        "product_id",
        "coalesce(quantity, 0) AS quantity",
        # Most lines have no discount, so skip the slow double-to-decimal cast for them.
        f"if(discount != 0, CAST(discount AS {DISCOUNT_TYPE}), 0.00) AS discount",
        "sales_date",
        "CAST(sales_date AS date) AS sales_day",
        "transaction_number",
        *extra_cols,
    )
