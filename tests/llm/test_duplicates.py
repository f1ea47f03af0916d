"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, sorted_rows, rows_of, settings
from tillhouse.llm import components, queries
from tillhouse.llm.duplicates import JaccardJoin
from tillhouse.llm.forest import LSHForest


def find_similar_pairs(docs):
    word_lists = [(text or "").lower().split() for _, text in docs]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in word_lists
    ]
    for a, b in combinations(
        [i for i, shingles in enumerate(shingle_sets) if shingles], 2
    ):
        if (
            similarity := len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
        ) >= 0.8:
            yield a, b, similarity


def brute_force_duplicates(docs):
    clusters = [{i} for i in range(len(docs))]
    degrees = [0] * len(docs)
    for a, b, _ in find_similar_pairs(docs):
        degrees[a], degrees[b], merged = (
            degrees[a] + 1,
            degrees[b] + 1,
            clusters[a] | clusters[b],
        )
        for i in merged:
            clusters[i] = merged
    cluster_ids = [min(docs[i][0] for i in members) for members in clusters]
    return sorted_rows(zip([doc_id for doc_id, _ in docs], cluster_ids, degrees))


def generate_near_duplicates(count):
    """Yield synthetic variants of one text, many of them close to the similarity threshold."""
    rng = random.Random(0)
    original = generate_words(120, 0)
    for variant_id in range(count):
        changed_positions = rng.sample(range(len(original)), rng.randint(1, 3))
        yield " ".join(
            f"x{variant_id}" if i in changed_positions else word
            for i, word in enumerate(original)
        )


def test_large_group_is_tiled_without_losing_pairs(spark):
    words = generate_words(400, 1)
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 8)
    ]
    docs = list(
        enumerate(
            [
                *generate_near_duplicates(200),
                *sliding_windows,
                *[sliding_windows[3]] * 100,
            ]
        )
    )
    with settings(spark, LARGE_DATA_CONF):
        join = JaccardJoin.of(create_documents_df(spark, docs))
        assert join._tiles().filter("first_block != second_block").count() > 0
        assert rows_of(join.classes()) == brute_force_duplicates(docs)
        assert rows_of(join.pairs()) == list(find_similar_pairs(docs[:-100]))


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(60_000, 2)
    docs = [
        *[(1, None), (2, None), (3, ""), (4, " \n")],
        *[(5, "Two words"), (6, "two  WORDS"), (7, "two words more")],
        *[(8, "a b c d e f g h"), (9, "a b c d e f g h i")],
        *[(10, " ".join(long_doc_words)), (11, " ".join(long_doc_words[:-50]))],
        *[(12, "repeated row"), (12, "repeated row"), (12, "the same id")],
    ]
    join = JaccardJoin.of(
        with_conflicting_columns(create_documents_df(spark, [*docs, (None, "no id")]))
    )
    assert rows_of(join.classes()) == [*brute_force_duplicates(docs), (None, None, 0)]
    deduplicated_df = join.representatives()
    assert deduplicated_df.columns == join.docs.columns
    assert [row[0] for row in rows_of(deduplicated_df)] == [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        10,
        12,
        12,
        None,
    ]


def test_prefix_length_decreases_until_target_recall_is_met():
    assert LSHForest().prefixes == [6, 5, 4]
    assert LSHForest(threshold=0.95).prefixes == [6]
    assert LSHForest(threshold=0.5, target_recall=0.99).prefixes[-1] == 2
    with pytest.raises(ValueError):
        LSHForest(threshold=0.01)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    roots_df = components.find_component_roots(
        spark.createDataFrame(edges, "a long, b long")
    )
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 200), 500]
    ]
    assert rows_of(roots_df) == expected


def test_query_matches_brute_force(spark, small_dir):
    docs = rows_of(queries.read(spark, small_dir, "documents"), "doc_id", "text")
    assert rows_of(
        queries.near_duplicate_classes(spark, small_dir)
    ) == brute_force_duplicates(docs)
