"""Queries for RFM features and customer segmentation."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.jobs.weekly import store_segments
from tillhouse.learning import migration, scaling, segments
from tillhouse.operators import rfm
from tillhouse.plans.dataset import Dataset
from tillhouse.sources.tables import read_tables
from tillhouse.storage import tables
from tillhouse.storage.warehouse import Warehouse

_INPUTS = ("raw_sales", "raw_products")


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and amount saved through discounts."""
    return cast_decimals_to_double(_features(spark, data_dir))


def rfm_features_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and amount spent."""
    return cast_decimals_to_double(_features(spark, data_dir, fixed=True))


def rfm_robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM features alongside their values scaled by the interquartile range."""
    return cast_decimals_to_double(scaling.robust_scale(_features(spark, data_dir)))


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recency, frequency and amount spent from 1 to 5, without fitting a model."""
    return rfm.compute_quantile_scores(_features(spark, data_dir, fixed=True))


def rfm_segments(spark: SparkSession, data_dir: str, fixed: bool = False) -> DataFrame:
    """Write and return the segments: four k-means clusters, labelled by cluster index."""
    warehouse = Warehouse.scratch(spark, raw_location=data_dir)
    store_segments(warehouse, fixed=fixed)
    return cast_decimals_to_double(warehouse.read(tables.CUSTOMER_SEGMENTS))


def rfm_segments_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the segments, fitted on amount spent and labelled by customer value."""
    return rfm_segments(spark, data_dir, fixed=True)


def rfm_kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes and centroids of four k-means clusters, reproducible on any Spark cluster."""
    return segments.fit_deterministic_centres(_features(spark, data_dir))


def segment_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters for k = 2 to 8, with their sizes and costs, to help choose k."""
    return segments.compare_segment_counts(_features(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly customer transitions between segments, which are refitted every week."""
    lines_df = rfm.build_rfm_lines(**read_tables(spark, data_dir, _INPUTS), fixed=True)
    return migration.segment_migration(lines_df)


def segment_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's spend per category, with its top categories ranked first."""
    segments_df = segments.segment_customers(
        _features(spark, data_dir, fixed=True), by_worth=True
    )
    lines_df = Dataset(spark, data_dir, by_customer=True).summary_lines
    return cast_decimals_to_double(
        segments.segment_category_revenue(lines_df, segments_df)
    )


def _features(spark: SparkSession, data_dir: str, fixed: bool = False) -> DataFrame:
    return rfm.compute_rfm_features(
        **read_tables(spark, data_dir, _INPUTS), fixed=fixed
    )
