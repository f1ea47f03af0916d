"""Tests for the subsequence string kernel and the toxicity model built on it."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of
from tillhouse.llm import queries, toxicity
from tillhouse.llm.string_kernel import SubsequenceKernel

# Synthetic words that stand in for real insults.
INSULTS = ("gronkhead", "splurfy", "dwibbler")
SMALL_TRAINING_CONFIG = toxicity.TrainingConfig(landmarks=64)


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    clean_rows = [(i, generate_text(8, i)) for i in range(60, 200)]
    toxic_rows = [(i, f"{generate_text(6, i)} {INSULTS[i % 3]}") for i in range(60)]
    labels = [
        *((i, int(i < 60)) for i in range(200)),
        (200, 1),
        (201, None),
        (None, 1),
        (0, 0),
    ]
    docs_df = create_documents_df(
        spark,
        [*clean_rows, *toxic_rows, (200, None), (201, "gronkhead"), toxic_rows[0]],
    )
    return toxicity.fit(
        with_conflicting_columns(docs_df),
        create_labels_df(spark, labels),
        SMALL_TRAINING_CONFIG,
    )


def test_kernel_equals_sum_over_common_subsequences():
    kernel = SubsequenceKernel()

    def extract_features(word):
        padded = f"^{word}$"
        index_tuples = [
            indices
            for indices in combinations(range(len(padded)), 4)
            if indices[-1] - indices[0] <= 6
        ]
        weights = np.array(
            [kernel.decay ** (indices[-1] - indices[0] - 3) for indices in index_tuples]
        )
        subsequences = [[padded[i] for i in indices] for indices in index_tuples]
        return list(zip(subsequences, weights / np.linalg.norm(weights)))

    words = ["splurfy", "splxurfy", "fyfyfy", "bake"]
    direction = np.zeros(1 << kernel.slot_bits)
    np.add.at(direction, *kernel.sparse_features(words)[0])
    expected = [
        sum(
            x * y
            for a, x in extract_features(words[0])
            for b, y in extract_features(word)
            if a == b
        )
        for word in words
    ]
    assert kernel.project(words, direction) == pytest.approx(expected, abs=1e-5)


def test_rejects_obfuscated_insults(spark, model):
    obfuscated = [
        "GRONKHEAD!",
        "g.r.o.n.k.h.e.a.d",
        "s p l u r f y",
        "dwiqbbler",
        "gronkhed",
    ]
    rows = [(i, f"{generate_text(5, 999)} {word}") for i, word in enumerate(obfuscated)]
    assert rows_of(model.accepted(create_documents_df(spark, rows))) == []


def test_handles_edge_case_documents(spark, model):
    long_text = generate_text(100_000, 7)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?! 42"),
        (4, long_text),
        (4, long_text),
        (None, "x" * 50_000),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*clean_rows, (5, long_text + " splurfy" * 300)])
    )
    assert rows_of(model.accepted(docs_df)) == rows_of(
        docs_df.filter("NOT doc_id <=> 5")
    )
    assert [0 <= score <= 1 for _, score in rows_of(model.score(docs_df))] == [True] * 7


@pytest.mark.parametrize("marked", [[], [(1, 0)], [(1, 1), (2, 1)]])
def test_scores_are_zero_without_both_label_classes(spark, marked):
    docs_df = create_documents_df(spark, [(1, "splurfy"), (2, "bake")])
    model = toxicity.fit(
        docs_df, create_labels_df(spark, marked), SMALL_TRAINING_CONFIG
    )
    assert rows_of(model.score(docs_df)) == [(1, 0.0), (2, 0.0)]


def test_training_sample_respects_count_and_byte_limits(spark):
    docs_df = create_documents_df(
        spark, [(i, generate_text(20, i)[:100]) for i in range(100)]
    )
    labels_df = create_labels_df(spark, [(i, i % 2) for i in range(100)])
    assert (
        len(
            toxicity._sample_per_label(
                docs_df, labels_df, toxicity.TrainingConfig(max_texts=7)
            )
        )
        == 14
    )
    assert (
        len(
            toxicity._sample_per_label(
                docs_df, labels_df, toxicity.TrainingConfig(max_bytes=350)
            )
        )
        == 6
    )


def test_held_out_accuracy(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir).filter("held_out")
    labels_df = queries.read(spark, medium_dir, "labels")
    y_true, y_pred = np.array(
        rows_of(scores_df.join(labels_df, "doc_id"), "toxic", "predicted")
    ).T
    assert y_pred[y_true == 1].mean() > 0.8
    assert y_pred[y_true == 0].mean() < 0.03
