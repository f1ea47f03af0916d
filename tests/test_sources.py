"""Test landing file ingestion and nested schema inference. Malformed inputs are synthetic."""

import json

import pytest

from tests import edge_cases
from tests.support import rows_of, settings, write_file
from tillhouse.plans import receipts
from tillhouse.sources import landing
from tillhouse.sources.inference import infer_schema


@pytest.fixture
def drops(tmp_path) -> str:
    return edge_cases.write_drops(tmp_path / "land ing" / "raw")


def test_bad_lines_report_line_number_and_reason(spark, drops):
    bad_df = landing.replace_path_with_drop_id(
        landing.read_drops(spark, drops, "raw_sales").bad_lines
    )
    assert rows_of(bad_df, "drop_id", "line_no", "reason", "bad_column") == [
        (2, 4, "field_count", None),
        (2, 5, "field_count", None),
        (2, 6, "field_count", None),
        (2, 7, "bad_value", "quantity"),
        (2, 8, "bad_value", "discount"),
        (2, 9, "bad_value", "sales_id"),
        (2, 10, "bad_value", "sales_date"),
        (2, 11, "bad_value", "sales_date"),
        (2, 12, "bad_value", "sales_person_id"),
        (2, 13, "bad_value", "sales_date"),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10mb", "-1"])
def test_line_numbers_are_correct_across_input_splits(spark, tmp_path, broadcast_limit):
    def make_line(line_no: int) -> str:
        if line_no % 50 == 0:
            return ""
        return "oops" if line_no % 97 == 0 else f"{line_no},A,,B,1,X"

    write_file(tmp_path / "7" / "customers.csv", *map(make_line, range(1, 500)))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with settings(spark, small_split_conf):
        result = landing.read_drops(spark, str(tmp_path), "raw_customers")
    valid_ids = [(n,) for n in range(2, 500) if n % 50 and n % 97]
    assert rows_of(result.bad_lines, "line_no") == [(n,) for n in range(97, 500, 97)]
    assert rows_of(result.rows, "customer_id") == valid_ids
    assert rows_of(result.files, "good_lines", "bad_lines") == [(len(valid_ids), 5)]
    assert result.rows_of_good_files.isEmpty()


def test_files_outside_drop_folders_are_ignored(spark, tmp_path):
    for folder in ("", "old", "1/2", "3"):
        write_file(tmp_path / "4" / folder / "customers.csv", "header", "1,A,,B,1,X")
    result = landing.read_drops(spark, str(tmp_path / "4"), "raw_customers")
    assert rows_of(landing.replace_path_with_drop_id(result.rows), "drop_id") == [(3,)]


def test_manifest_filters_by_prefix_and_literal_substring(spark, drops):
    root = drops.removesuffix("/raw")
    assert rows_of(landing.build_manifest(spark, root, "raw/1/", "EAD")) == [
        ("raw/1/README", 9)
    ]
    assert rows_of(
        landing.build_manifest(spark, root, "raw/1", "sales."), "file_path"
    ) == [
        ("raw/1/sales.csv",),
        ("raw/10/sales.csv",),
    ]
    assert landing.build_manifest(spark, root, "raw/", "raw").isEmpty()
    assert landing.build_manifest(spark, root, "elsewhere/").isEmpty()


def test_misnamed_files_count_as_missing(spark, drops):
    assert rows_of(
        landing.find_missing_files(spark, drops, ["sales.csv", "products.csv"])
    ) == [
        (1, "products.csv"),
        (2, "products.csv"),
        (11, "products.csv"),
        (11, "sales.csv"),
    ]


def test_drop_with_only_an_empty_file_reports_all_files_missing(spark, tmp_path):
    write_file(tmp_path / "7" / "sales.csv")
    missing_df = landing.find_missing_files(
        spark, str(tmp_path), ["sales.csv", "products.csv"]
    )
    assert rows_of(missing_df) == [(7, "products.csv"), (7, "sales.csv")]


def test_schema_inference_merges_types_across_records(spark):
    first = {
        "n": 1,
        "big": 1,
        "mix": {"a": {"b": 1}},
        "at": "2024-01-01 00:00:00.5",
        "many": 1,
    }
    second = {
        "n": 1.0,
        "big": 2**63,
        "mix": 1,
        "at": None,
        "many": [[2], None],
        "N": "12",
    }
    third = {
        "deep": [{"on": True}, {"Day": "2024-01-01"}],
        "void": [],
        "empty": {},
        "null": None,
    }
    valid_json = [*map(json.dumps, (first, second, third)), '{"e": 1e2}']
    invalid_json = [
        '{"cut": 1',
        '{"nan": NaN}',
        '{"more": 1} x',
        '[{"listed": 1}]',
        "",
        None,
    ]
    df = spark.createDataFrame(
        [(text,) for text in valid_json + invalid_json], "json string"
    )
    assert rows_of(infer_schema(df, "json")) == [
        ("N", "STRING", "NULLABLE"),
        ("at", "TIMESTAMP", "NULLABLE"),
        ("big", "NUMERIC", "NULLABLE"),
        ("deep", "RECORD", "REPEATED"),
        ("deep.Day", "STRING", "NULLABLE"),
        ("deep.on", "BOOLEAN", "NULLABLE"),
        ("e", "FLOAT", "NULLABLE"),
        ("empty", "RECORD", "NULLABLE"),
        ("many", "INTEGER", "REPEATED"),
        ("mix", "STRING", "NULLABLE"),
        ("n", "FLOAT", "NULLABLE"),
        ("null", "STRING", "NULLABLE"),
        ("void", "STRING", "REPEATED"),
    ]


def test_schema_inference_on_generated_receipts(spark, medium_dir):
    assert set(rows_of(receipts.infer_nested_schema(spark, medium_dir))) >= {
        ("customer.customer_id", "INTEGER", "NULLABLE"),
        ("lines", "RECORD", "REPEATED"),
        ("lines.discount", "FLOAT", "NULLABLE"),
        ("sales_date", "TIMESTAMP", "NULLABLE"),
    }
