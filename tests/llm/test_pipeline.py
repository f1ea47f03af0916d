"""Test the corpus pipeline with injected bad records, and all queries with empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of
from tillhouse.llm import bpe, queries
from tillhouse.storage.scratch import materialize

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        queries.read(spark, small_dir, name).limit(0).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_drops_exactly_its_injected_rows(spark, tmp_path):
    # All data is synthetic, including the toxic word.
    benchmark_text = generate_text(30, 500)
    clean_rows = [(i, generate_text(100, i)) for i in range(60)] + [
        (60, generate_text(30_000, 60))
    ]
    bad_rows_by_stage = {
        "language": [(100, None), (101, ""), (102, "12345 ###")],
        "toxicity": [
            (i, generate_text(100, i) + " splurfy" * 3) for i in range(200, 230)
        ],
        "near_duplicates": [
            clean_rows[0],
            (300, clean_rows[1][1]),
            (301, clean_rows[2][1] + " more"),
        ],
        "decontamination": [
            (400, f"{generate_text(100, 400)} {benchmark_text.upper()}")
        ],
    }
    remaining_rows = clean_rows + [
        row for rows in bad_rows_by_stage.values() for row in rows
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, remaining_rows)
    ).withColumn("lang", F.lit("aa"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id div 100 = 2) AS toxic").filter(
        "doc_id % 4 > 0"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = create_documents_df(spark, [(1, benchmark_text)]).toDF(
        "item_id", "text"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    filtered_df = docs_df
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, filtered_df, str(tmp_path)))
        for row in bad_rows_by_stage[name]:
            remaining_rows.remove(row)
        assert filtered_df.columns == docs_df.columns
        assert rows_of(filtered_df, "doc_id") == sorted(
            row[:1] for row in remaining_rows
        ), name
    encoded_df = tokenize(spark, filtered_df, str(tmp_path))
    assert (
        rows_of(bpe.decode(encoded_df, queries.load_standard_vocabulary()))
        == clean_rows
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.warc_round_trip,
        queries.nearest_embeddings,
        queries.katz_scores,
        queries.near_duplicate_classes,
        queries.benchmark_overlap,
        queries.language_predictions,
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.token_digests,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
