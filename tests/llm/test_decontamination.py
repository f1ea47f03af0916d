"""Test benchmark overlap detection against a brute-force n-gram search."""

import hashlib
import re

import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import sorted_rows, rows_of
from tillhouse.llm import queries
from tillhouse.llm.decontamination import Benchmark

# Synthetic test data.
BENCHMARK_ITEMS = [
    (2, "One two three four five"),
    (10, "three FOUR five six"),
    (10, "three FOUR five six"),
    (3, "Étoile"),
    (4, None),
    (5, "?!"),
    (None, "nameless item"),
]
DOCS = [
    (1, "(Keep) one,two;THREE four five six! and keep"),
    (2, "étoile one two Étoile"),
    (2, "étoile one two Étoile"),
    (2, "same id, other text"),
    (3, None),
    (4, ""),
    (None, "a nameless item"),
    (6, " ".join(generate_words(50_000, 1) + ["one two three x"] * 500)),
]


def brute_force_decontaminate(docs, items, ngram_size):
    def split_words(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    item_ids_by_ngram = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs):
        matched_positions, matched_item_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions |= set(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def build_benchmark(spark, items=BENCHMARK_ITEMS, **kwargs):
    return Benchmark.index(
        spark.createDataFrame(items, "item_id long, text string"), 3, **kwargs
    )


@pytest.mark.parametrize("limit, parts", [(1 << 20, 1), (400, 3)])
def test_overlap_with_single_or_multiple_broadcasts(spark, limit, parts):
    benchmark = build_benchmark(spark, max_broadcast_bytes=limit)
    overlap_df = benchmark.overlap(
        with_conflicting_columns(create_documents_df(spark, DOCS))
    )
    assert benchmark.parts == parts
    assert rows_of(overlap_df.drop("spans")) == sorted_rows(
        brute_force_decontaminate(DOCS, BENCHMARK_ITEMS, 3)
    )


def test_removes_contaminated_documents_and_spans(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, DOCS[:-1]))
    benchmark = build_benchmark(spark)
    clean_df = benchmark.remove_documents(docs_df)
    redacted_df = benchmark.remove_spans(docs_df)
    assert clean_df.columns == redacted_df.columns == docs_df.columns
    assert rows_of(clean_df, "doc_id", "text") == DOCS[3:6]
    redacted_rows = [
        (1, "(Keep) and keep"),
        *[(2, "étoile one two ")] * 2,
        (None, "a "),
    ]
    assert rows_of(redacted_df, "doc_id", "text") == sorted_rows(
        redacted_rows + DOCS[3:6]
    )


def test_empty_benchmark_removes_nothing(spark):
    assert (
        build_benchmark(spark, [])
        .remove_documents(create_documents_df(spark, DOCS[:3]))
        .count()
        == 3
    )


def test_query_matches_brute_force(spark, small_dir):
    docs = rows_of(queries.read(spark, small_dir, "documents"), "doc_id", "text")
    items = rows_of(queries.read(spark, small_dir, "benchmark"))
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, item_ids in brute_force_decontaminate(
            docs, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert rows_of(queries.benchmark_overlap(spark, small_dir)) == expected
