"""Build the seven models from the raw layer: staged sales, three dimensions and three marts."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.jobs.sales import sync_sales
from tillhouse.operators import dimensions, lines, marts
from tillhouse.operators.skew import aggregate_by_key, drop_hot_duplicates
from tillhouse.operators.staging import clean_sales, stage_sales
from tillhouse.session import map_concurrently
from tillhouse.storage import tables
from tillhouse.storage.progress import Run
from tillhouse.storage.warehouse import Table, Warehouse

DIMENSIONS = (tables.DIM_CUSTOMERS, tables.DIM_EMPLOYEES, tables.DIM_PRODUCTS)
TEST_MODE_ROWS = 100

_LOCATION_TABLES = ("cities", "countries")
# Dimension -> (primary key, foreign key in the sales table).
_DIMENSION_JOIN_KEYS = {
    tables.DIM_CUSTOMERS: ("customer_id", "customer_id"),
    tables.DIM_EMPLOYEES: ("employee_id", "sales_person_id"),
    tables.DIM_PRODUCTS: ("product_id", "product_id"),
}


@dataclass(frozen=True)
class BuildOptions:
    """Options for building the models.

    Attributes:
        as_of: The run date, used to compute employee ages.
        fixed: Build the corrected versions of the employee and customer marts.
        test_mode: Limit every model to a deterministic set of 100 rows. Dimensions prioritize
            rows referenced by the staged sales, so that the marts are not empty.
        by_history: Fit the recommender on blocks of customer histories instead of with MLlib.
    """

    as_of: date = field(default_factory=date.today)
    fixed: bool = False
    test_mode: bool = False
    by_history: bool = False

    def cut(self, df: DataFrame) -> DataFrame:
        """Apply the deterministic row limit in test mode; otherwise return ``df`` unchanged."""
        return df.orderBy(df.columns).limit(TEST_MODE_ROWS) if self.test_mode else df


def build_models(warehouse: Warehouse, options: BuildOptions) -> None:
    """Build all seven models from a raw layer that is already loaded."""
    run = Run(warehouse, "models")
    publish_dimensions(warehouse, options)
    run.stage("staged_sales", lambda: build_staged_sales(warehouse, options))
    build_marts(warehouse, options, run)


def build_staged_sales(warehouse: Warehouse, options: BuildOptions) -> None:
    """Upsert the raw sales into the staging table, deduplicating on write."""
    raw_sales = warehouse.read(tables.raw("raw_sales"))
    if options.test_mode:
        sync_sales(warehouse, options.cut(stage_sales(raw_sales)))
    else:
        sync_sales(warehouse, clean_sales(drop_hot_duplicates(raw_sales, "sales_id")))


def publish_dimensions(
    warehouse: Warehouse, options: BuildOptions, *views: Table
) -> None:
    """Publish the given dimensions (all three by default) as views over the raw layer."""
    employees_query = dimensions.build_employees_query(options.as_of)
    definitions = {
        tables.DIM_CUSTOMERS: (
            dimensions.CUSTOMERS_QUERY,
            "raw_customers",
            *_LOCATION_TABLES,
        ),
        tables.DIM_EMPLOYEES: (employees_query, "raw_employees", *_LOCATION_TABLES),
        tables.DIM_PRODUCTS: (dimensions.PRODUCTS_QUERY, "raw_products", "categories"),
    }
    for view in views or definitions:
        query, *source_names = definitions[view]
        sources = {name: tables.raw(name) for name in source_names}
        if options.test_mode:
            warehouse.create(tables.STG_SALES)
            query, sources["sales"] = (
                _build_limited_dimension_sql(query, *_DIMENSION_JOIN_KEYS[view]),
                tables.STG_SALES,
            )
        warehouse.publish_view(view, query, **sources)


def _build_limited_dimension_sql(query: str, dimension_key: str, sales_key: str) -> str:
    return f"""
        SELECT dimension.* FROM ({query}) AS dimension
        LEFT JOIN (SELECT DISTINCT {sales_key} AS named FROM {{sales}}) ON {dimension_key} = named
        ORDER BY named IS NULL, {dimension_key} LIMIT {TEST_MODE_ROWS}"""


def read_dimensions(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the published customer, employee and product dimensions."""
    return tuple(map(warehouse.read, DIMENSIONS))


def build_marts(warehouse: Warehouse, options: BuildOptions, run: Run) -> None:
    """Overwrite the three marts concurrently, each as a separate stage of the run."""
    sales = warehouse.read(tables.STG_SALES)
    customers, employees, products = read_dimensions(warehouse)
    priced_df = lines.priced_lines(sales, products)
    fixed = options.fixed

    def compute_customer_behavior(sales_subset: DataFrame) -> DataFrame:
        priced_subset = lines.priced_lines(sales_subset, products)
        return marts.customer_behavior(priced_subset, customers, fixed=fixed)

    num_days = len(warehouse.partitions(tables.STG_SALES))
    summary_table = tables.SALES_SUMMARY.written_in_place()
    summary_df = lines.build_summary_lines_by_day(
        sales, customers, employees, products, num_days
    )
    if summary_df is None:
        summary_table = tables.SALES_SUMMARY
        summary_df = lines.summary_lines(sales, customers, employees, products)
    mart_dfs = {
        summary_table: marts.sales_summary(summary_df),
        tables.EMPLOYEE_PERFORMANCE: marts.employee_performance(
            priced_df, employees, fixed=fixed
        ),
        tables.CUSTOMER_BEHAVIOR: aggregate_by_key(
            sales, "customer_id", compute_customer_behavior
        ),
    }

    def write_mart(mart: Table) -> None:
        run.stage(
            mart.name, lambda: warehouse.overwrite(mart, options.cut(mart_dfs[mart]))
        )

    map_concurrently(warehouse.spark, write_mart, mart_dfs)
