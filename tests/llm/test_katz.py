"""Test the sharded Katz backoff model against an in-memory reference implementation."""

import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sorted_rows, physical_plan, rows_of
from tillhouse.llm import arrays, katz, packets, queries
from tillhouse.llm.lexicon import Lexicon

START = "<s> "
END = "</s> "
UNKNOWN = "<unknown> "


def tokens(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


class ReferenceKatzModel:
    def __init__(self, training_texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for ngram in (ngram for text in training_texts for ngram in self.ngrams(text)):
            for start in range(order):
                self.after[ngram[start:-1]][ngram[-1]] += 1
        self.n = Counter(
            (len(c), r)
            for c, word_counts in self.after.items()
            for r in word_counts.values()
        )
        self.context = cache(self.context)

    def ngrams(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def discount(self, context_length, r):
        n = [self.n[context_length, count] for count in range(7)]
        if r > 5 or not n[1] or n[1] == 6 * n[6]:
            return 1
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return factor if 0 < factor < 1 else 1

    def context(self, context):
        counts = self.after.get(context, {})
        discounted_counts = {
            word: r * self.discount(len(context), r) for word, r in counts.items()
        }
        total = sum(counts.values()) + (discounted_counts == counts)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        seen_probs = {word: value / total for word, value in discounted_counts.items()}
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        seen_probs, backoff = self.context(context)
        return seen_probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(g[:-1], g[-1])) for g in self.ngrams(text)
        )


def reference_additive_score(counts, text):
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    token_counts = [counts[token] for token in tokens(text)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((c + 0.5) / total) for c in token_counts),
    )


# Synthetic data with many duplicates, null and empty texts, and ASCII and non-ASCII uppercase.
TRAINING_TEXTS = [
    *(generate_text(80, seed) for seed in range(40)),
    *["ba ke ba"] * 600,
    None,
    "",
    "Ba\x0bÉé",
]
SCORING_TEXTS = [
    *TRAINING_TEXTS[::50],
    None,
    " ",
    "never seen ba ke",
    "ba éé Éé",
    generate_text(20_000, 99),
]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    training_df = create_documents_df(spark, enumerate(TRAINING_TEXTS))
    model_dir = str(tmp_path / "it's a model")
    katz.fit(with_conflicting_columns(training_df), model_dir, order, shard_tokens=1000)
    rows = [*enumerate(SCORING_TEXTS, -3), (2**62, "ba"), (2**62, "ba"), (None, "ke")]
    reference = ReferenceKatzModel(TRAINING_TEXTS, order)
    expected = Counter()
    for doc_id, text in rows:
        expected[doc_id] += reference.score(text)
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    scores_df = katz.KatzModel.load(spark, model_dir).score(docs_df, copies=order)
    assert dict(scores_df.collect()) == pytest.approx(expected, rel=1e-9)


def test_rows_with_duplicate_ids_are_evaluated_independently(spark, tmp_path):
    model = katz.fit(
        create_documents_df(spark, enumerate(TRAINING_TEXTS)),
        str(tmp_path / "model"),
        order=2,
    )
    rows = [
        (0, "ke"),
        (1, "ba ke"),
        (1, "ba ke"),
        (1, None),
        (None, "ba"),
        (None, "ke ba li"),
    ]
    reference = ReferenceKatzModel(TRAINING_TEXTS, 2)
    expected = [
        (
            doc_id,
            *reference_additive_score(reference.after[()], text),
            reference.score(text),
        )
        for doc_id, text in rows
    ]
    actual = rows_of(
        model.evaluate(with_conflicting_columns(create_documents_df(spark, rows)))
    )
    for row, expected_row in zip(actual, sorted_rows(expected), strict=True):
        assert row[:3] == expected_row[:3]
        assert row[3:] == pytest.approx(expected_row[3:], rel=1e-9)


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    words = [*reference.after[()], UNKNOWN]
    for context in [
        *list(reference.after)[::97],
        (START, START),
        ("ba", "ke"),
        (UNKNOWN, "ba"),
    ]:
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1, 1e-12)


def test_empty_corpus_scores_zero_and_lookup_uses_bucketed_scan(spark, tmp_path):
    model = katz.fit(create_documents_df(spark, []), str(tmp_path / "model"), order=1)
    docs_df = create_documents_df(spark, [(1, "ba ke")])
    assert rows_of(model.score(docs_df)) == [(1, 0.0)]
    assert rows_of(model.lexicon.additive_scores(docs_df)) == [
        pytest.approx((1, 3, 0, 0.0))
    ]
    requests_df = spark.createDataFrame([(0, b"")], packets.SCHEMA)
    plan = physical_plan(
        katz._resolve_lookups(requests_df, model.levels[0], None, copies=1)
    )
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_scores_are_independent_of_ranked_word_limit(spark, tmp_path, monkeypatch):
    original_factory = Lexicon.of
    monkeypatch.setattr(
        Lexicon, "of", lambda counts: original_factory(counts, ranked_words=20)
    )
    model = katz.fit(
        create_documents_df(spark, enumerate(TRAINING_TEXTS)), str(tmp_path / "model")
    )
    docs_df = create_documents_df(spark, enumerate(SCORING_TEXTS))
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    actual = rows_of(
        model.lexicon.additive_scores(docs_df).join(model.score(docs_df), "doc_id")
    )
    expected = [
        (*reference_additive_score(reference.after[()], text), reference.score(text))
        for text in SCORING_TEXTS
    ]
    assert np.array(actual)[:, 1:] == pytest.approx(np.array(expected), rel=1e-9)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.integers(-9, 2**63 - 1) | st.integers(2**24 - 2, 2**24) | st.integers(0, 3)
    )
)
def test_packets_round_trip(values):
    records = np.array(
        [values, sorted(values), sorted(values[3:]) + values[:3]], np.int64
    )
    assert (
        packets.unpack(pa.array([packets.pack(records)]), 3).tolist()
        == records.tolist()
    )


@settings(deadline=None, derandomize=True, database=None)
@given(*[st.lists(st.integers(-9, 9))] * 2)
def test_find_handles_hash_collisions(lookup_keys, keys):
    indices = arrays.find(
        np.array(lookup_keys, np.int64) << 40, np.array(keys, np.int64) << 40
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in lookup_keys
    ]


def test_packets_are_relayed_when_shards_exceed_fan_out(spark):
    exchange = packets.Exchange(shards=23, fan_out=3)
    values = np.arange(500)
    sent = exchange.send(values[None], values % 23)
    delivered = exchange.deliver(spark.createDataFrame(sent), fields=1).collect()
    received = [
        (v, shard)
        for shard, p in delivered
        for v in packets.unpack(pa.array([p]), 1)[0]
    ]
    assert len(sent) == 3 and sorted(received) == [(v, v % 23) for v in values]


def test_query_matches_reference_model(spark, small_dir):
    docs = rows_of(queries.read(spark, small_dir, "documents"), "doc_id", "text")
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in docs
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in docs if not is_held_out[doc_id]], 3
    )
    counts = reference.after[()]
    for row, (doc_id, text) in zip(
        rows_of(queries.katz_scores(spark, small_dir)), docs, strict=True
    ):
        num_tokens, num_known, additive_score = reference_additive_score(counts, text)
        assert row[:5] == (
            doc_id,
            is_held_out[doc_id],
            num_tokens,
            num_known,
            counts.total(),
        )
        assert row[5:] == pytest.approx(
            (additive_score, reference.score(text)), rel=1e-9
        )
