"""Queries for customer behaviour over time and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.operators import baskets, customers
from tillhouse.plans.dataset import Dataset


def category_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequently purchased category."""
    return customers.compute_category_preference(
        _create_dataset_by_customer(spark, data_dir).priced_lines
    )


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and spend per customer for each week with a purchase."""
    return cast_decimals_to_double(
        customers.compute_weekly_activity(
            _create_dataset_by_customer(spark, data_dir).priced_lines
        )
    )


def previous_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the date of the customer's previous sale and the gap between them."""
    return customers.add_previous_purchase(Dataset(spark, data_dir).sales_with_repeats)


def purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's mean interval between sales, in days."""
    return customers.compute_purchase_interval(
        _create_dataset_by_customer(spark, data_dir).sales
    )


def lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a win-back list of regular customers well past their usual purchase interval, with spend."""
    return cast_decimals_to_double(
        customers.find_lapsed_customers(
            _create_dataset_by_customer(spark, data_dir).priced_lines
        )
    )


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase counts per customer and product, used as the recommender's ratings."""
    return customers.compute_purchase_frequency(
        _create_dataset_by_customer(spark, data_dir).sales
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of each weekly cohort of new customers in subsequent weeks."""
    return customers.compute_cohort_retention(
        Dataset(spark, data_dir).sales_with_repeats
    )


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's revenue rank and the cumulative revenue share at that rank."""
    ranked_df = customers.compute_revenue_concentration(
        _create_dataset_by_customer(spark, data_dir).summary_lines
    )
    return cast_decimals_to_double(ranked_df)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with confidence and lift."""
    return baskets.compute_basket_pairs(Dataset(spark, data_dir).sales_with_repeats)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's three nearest neighbours by shared buyers."""
    return baskets.find_similar_products(Dataset(spark, data_dir).sales_with_repeats)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets that appear in at least five baskets and have at least 0.1% support."""
    return baskets.find_frequent_itemsets(Dataset(spark, data_dir).sales_with_repeats)


def _create_dataset_by_customer(spark: SparkSession, data_dir: str) -> Dataset:
    return Dataset(spark, data_dir, by_customer=True)
