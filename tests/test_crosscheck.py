"""Cross-check every query that has a SQL equivalent against DuckDB."""

import pytest

from tests.support import assert_matches_sql, settings
from tillhouse.plans.catalog import QUERIES
from tillhouse.plans.crosscheck import load_statements
from tillhouse.sources.schemas import STANDARD_SCHEMAS

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in STANDARD_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_generated_tables(spark, small_dir, name):
    assert_matches_sql(QUERIES[name](spark, small_dir), small_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_edge_cases(spark, edge_dir, name):
    assert_matches_sql(QUERIES[name](spark, edge_dir), edge_dir, STATEMENTS[name])
