"""Test the Bloom filter used to pre-filter documents before joins that carry their full text."""

import pytest

from tillhouse.llm import sieve


@pytest.mark.parametrize("max_words, most_passed", [(1 << 20, 300), (1, 5000)])
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, max_words, most_passed
):
    docs_df = spark.range(5000).selectExpr(
        "int(nullif(id, 0)) AS doc_id", "id % 25 = 0 AS word"
    )
    ids_df = spark.range(0, 5000, 25).selectExpr("nullif(id, 0) AS wanted")
    candidates, non_matches = (
        df.collect() for df in sieve.split(docs_df, ids_df, max_words)
    )
    assert (
        len(candidates) + len(non_matches) == len({*candidates, *non_matches}) == 5000
    )
    assert not any(row.word for row in non_matches)
    assert len(candidates) <= most_passed
