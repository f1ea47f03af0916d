"""Predefined queries.

Each query takes a SparkSession and a directory of raw Parquet tables, composes operators and jobs
with default parameters, and returns a DataFrame with amounts cast to double. Queries that persist
a table write it to a scratch warehouse, never to the input directory.
"""
