"""Test hyperdimensional language identification."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of
from tillhouse.llm import language, queries

# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ba ke li mo nu", "zz": "zör wyx päf qit hüd"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(300, 1, syllables=syllables))
        for lang, syllables in SYLLABLES.items()
    ]
    invalid_rows = [(None, "unlabelled"), ("xx", None), ("yy", "123")]
    return language.fit(
        spark.createDataFrame(rows + invalid_rows, "lang string, text string")
    )


def test_profile_is_weighted_sum_of_trigram_vectors():
    vectorizer = language.NgramVectorizer(dimensions=128)
    normalized_text = " abab ab ab "
    unrotated = vectorizer._rotated_vectors(list(map(ord, " ab")))[-1]
    char_vectors = dict(
        zip(" ab", 1 - 2 * np.unpackbits(unrotated.view(np.uint8), axis=1).astype(int))
    )
    expected = sum(
        count.bit_length()
        * np.roll(char_vectors[a], 2)
        * np.roll(char_vectors[b], 1)
        * char_vectors[c]
        for (a, b, c), count in Counter(
            zip(normalized_text, normalized_text[1:], normalized_text[2:])
        ).items()
    )
    _, profile = vectorizer.profiles(pa.array(["other letters", "Abab, 42 AB...ab"]))
    assert profile.tolist() == expected.tolist()


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(200_000, 2, syllables=SYLLABLES["zz"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, "Bake"),
        (4, "Bake"),
        (None, long_text),
    ]
    predictions = rows_of(
        model.identify(with_conflicting_columns(create_documents_df(spark, rows)))
    )
    assert model.languages == ["aa", "zz"]
    assert predictions[:3] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    assert [row[:2] for row in predictions[3:]] == [(4, "aa"), (4, "aa"), (None, "zz")]
    assert all(0 < score <= 1 for _, _, score in predictions[3:])


def test_filter_keeps_requested_languages_and_all_columns(spark, model):
    rows = [
        (1, "limo bake nuli"),
        (2, "zörwyx qitpäf"),
        (3, "совсем другие буквы"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    assert rows_of(model.accepted(docs_df, min_score=0.1)) == rows_of(
        docs_df.filter("doc_id <= 2")
    )
    assert rows_of(model.accepted(docs_df, ["zz"], min_score=0.1), "doc_id") == [(2,)]


def test_empty_training_set_predicts_undetermined(spark):
    model = language.fit(spark.createDataFrame([], "lang string, text string"))
    assert rows_of(model.identify(create_documents_df(spark, [(1, "bake")]))) == [
        (1, "und", 0.0)
    ]


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError):
        language.fit(
            spark.range(3).selectExpr("id AS lang", "'bake' AS text"), max_languages=2
        )


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = queries.language_predictions(spark, medium_dir).filter("held_out")
    joined_df = predictions_df.join(
        queries.read(spark, medium_dir, "documents"), "doc_id"
    )
    assert joined_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.98
