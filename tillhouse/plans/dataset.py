"""Staged models over a directory of raw tables, exposed as lazy DataFrames."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.jobs.models import BuildOptions, build_staged_sales
from tillhouse.operators import dimensions, lines, staging
from tillhouse.operators.joins import fits_broadcast
from tillhouse.sources.tables import read_table
from tillhouse.storage.warehouse import Table, Warehouse

# The default run date and date range are hard-coded so that results are reproducible.
RUN_DATE = date(2024, 4, 5)
FIRST_DAY = date(2024, 2, 1)
LAST_DAY = date(2024, 2, 29)
OPTIONS = BuildOptions(as_of=RUN_DATE)


class Dataset:
    """Builds each model on first access, without persisting it.

    Deduplicating sales requires a shuffle, whose partitioning the next step reuses where possible.

    Args:
        by_customer: Partition by customer, for queries that go on to group by customer or order.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: date = RUN_DATE,
        *,
        by_customer: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.by_customer = by_customer

    def raw(self, table_name: str) -> DataFrame:
        """Read a raw or lookup table."""
        return read_table(self.spark, self.data_dir, table_name)

    @cached_property
    def sales(self) -> DataFrame:
        """The staged sales."""
        return staging.stage_sales(self.raw("raw_sales"), by_customer=self.by_customer)

    @cached_property
    def sales_with_repeats(self) -> DataFrame:
        """The cleaned sales without deduplication, for measures unaffected by duplicates."""
        return staging.clean_sales(self.raw("raw_sales"))

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return dimensions.build_dim_customers(self.raw("raw_customers"), *self._places)

    @cached_property
    def employees(self) -> DataFrame:
        """The employee dimension."""
        return dimensions.dim_employees(
            self.raw("raw_employees"), *self._places, self.as_of
        )

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension."""
        return dimensions.build_dim_products(
            self.raw("raw_products"), self.raw("categories")
        )

    @cached_property
    def priced_lines(self) -> DataFrame:
        """The staged sales with their unrounded amounts."""
        return lines.priced_lines(self.sales, self.products)

    @cached_property
    def summary_lines(self) -> DataFrame:
        """The staged sales that match all three dimensions."""
        dim_dfs = (self.customers, self.employees, self.products)
        if self.by_customer or not fits_broadcast(self.customers):
            return lines.summary_lines(
                self.sales_with_repeats, *dim_dfs, drop_repeats=True
            )
        return lines.summary_lines(self.sales, *dim_dfs)

    @cached_property
    def _places(self) -> tuple[DataFrame, DataFrame]:
        return self.raw("cities"), self.raw("countries")


def create_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with ``data_dir`` as its raw layer and build the staged sales."""
    warehouse = Warehouse.scratch(spark, raw_location=data_dir)
    build_staged_sales(warehouse, OPTIONS)
    return warehouse


def write_and_read_back(table: Table, df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch warehouse table and read it back with decimals cast to double."""
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.overwrite(table, df)
    return cast_decimals_to_double(warehouse.read(table))
