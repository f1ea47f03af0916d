"""Token counts for a training corpus, with compact ids for the most frequent words.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text.
Each word is keyed by a 62-bit hash of its bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, texts
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize

# Marks the start and end of a text. Used as both a token key and a token id.
BOUNDARY_ID = 0
BATCH_BYTES = 6 << 20

_MIN_WORD_KEY = 1 << 62
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WORDS_PER_CHUNK = 1 << 22


def text_bytes() -> Column:
    """Return ``text`` as non-null binary. Tokenization works on bytes, so UTF-8 is not checked."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each token ``key`` across all texts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = (
            _compute_word_keys(batch["text"])
            for batch in texts.limit_batch_bytes(batches, BATCH_BYTES)
        )
        tokens = (
            np.append(keys, np.full(len(lengths), BOUNDARY_ID))
            for keys, lengths in hashed
        )
        for chunk in arrays.coalesce_batches(
            (pa.record_batch({"key": t}) for t in tokens), _WORDS_PER_CHUNK
        ):
            yield pa.record_batch(
                list(np.unique_counts(chunk["key"])), names=["key", "count"]
            )

    text_df = docs.select(text_bytes())
    partial_df = text_df.mapInArrow(count_batches, "key long, count long")
    # Counts are already pre-aggregated, so repartition first to skip Spark's map-side aggregation.
    return (
        partial_df.repartition("key").groupBy("key").agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class WordEncoder:
    """Encodes words as ids on executors: the rank for frequent words, otherwise the hash key.

    Ranks only reduce record size. Results do not depend on which words are ranked.

    Attributes:
        frequent: Broadcast ``keys`` and ``counts`` of the frequent words, ordered by rank.
    """

    frequent: Broadcast

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Map word keys to word ids."""
        ranks = self._index.find(keys)
        return np.where(ranks >= 0, ranks, keys)

    def words(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened word ids of all texts and the word count of each text."""
        keys, lengths = _compute_word_keys(batch)
        return self.numbers(keys), lengths

    def ngrams(self, batch: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram matrix and the token count of each text.

        The matrix has one column per token, with the token in the last row and its context in
        the preceding rows.
        """
        word_ids, lengths = self.words(batch)
        ngrams = np.empty((order, len(word_ids) + len(lengths)), np.int64)
        ngrams[-1] = np.insert(word_ids, np.cumsum(lengths), BOUNDARY_ID)
        for position in reversed(range(order - 1)):
            ngrams[position, 1:] = ngrams[position + 1, :-1]
            ngrams[position, arrays.offsets(lengths + 1)[:-1]] = BOUNDARY_ID
        return ngrams, lengths + 1

    @property
    def _index(self) -> arrays.HashIndex:
        """Key-to-rank index, cached on the broadcast value so workers reuse it across tasks."""
        cache = self.frequent.value
        if "index" not in cache:
            cache["index"] = arrays.HashIndex(cache["keys"])
        return cache["index"]


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of token ``counts``, with totals of tokens, distinct keys and texts."""

    counts: DataFrame
    tokens: int
    distinct: int
    texts: int
    numbering: WordEncoder

    @classmethod
    def of(cls, counts: DataFrame, max_ranked: int = 1 << 20) -> "Lexicon":
        """Build a lexicon, broadcasting at most ``max_ranked`` of the most frequent words."""
        boundary_count = F.when(F.col("key") == BOUNDARY_ID, F.col("count"))
        totals = counts.agg(F.sum("count"), F.count("*"), F.sum(boundary_count)).first()
        n_tokens, n_distinct, n_texts = (value or 0 for value in totals)
        words_df = counts.filter(F.col("key") != BOUNDARY_ID)
        hist = words_df.groupBy("count").agg(F.count("*").alias("words"))
        hist = hist.orderBy(F.desc("count")).limit(max_ranked).toArrow()
        top_counts = hist["count"].to_numpy()[
            np.cumsum(hist["words"].to_numpy()) <= max_ranked
        ]
        min_count = int(top_counts.min(initial=n_tokens + 1))
        top = words_df.filter(F.col("count") >= min_count).toArrow()
        top = top.sort_by([("count", "descending"), ("key", "ascending")])
        by_rank = {
            "keys": np.append(BOUNDARY_ID, top["key"]),
            "counts": np.append(n_texts, top["count"]),
        }
        frequent = counts.sparkSession.sparkContext.broadcast(by_rank)
        return cls(counts, n_tokens, n_distinct, n_texts, WordEncoder(frequent))

    def additive_scores(self, docs: DataFrame, pseudo_count: float = 0.5) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (seen in training) and ``base_score`` per ``doc_id``.

        ``base_score`` is the log10 probability under a unigram model with additive smoothing, a
        baseline for higher-order models. Null texts are treated as empty, and rows with the same
        id are summed.
        """
        encoder = self.numbering

        def score_frequent_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            log_counts = np.log10(encoder.frequent.value["counts"] + pseudo_count)
            for batch in texts.limit_batch_bytes(batches, BATCH_BYTES):
                ids, lengths = encoder.words(batch["text"])
                doc_idx = np.repeat(np.arange(len(batch)), lengths)
                is_rare = ids >= _MIN_WORD_KEY
                offsets = arrays.offsets(
                    np.bincount(doc_idx[is_rare], minlength=len(batch))
                )
                sums = (
                    np.bincount(
                        doc_idx[~is_rare], log_counts[ids[~is_rare]], len(batch)
                    )
                    + log_counts[BOUNDARY_ID]
                )
                rare_keys = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids[is_rare]
                )
                columns = {"n_tokens": lengths + 1, "logs": sums, "rare": rare_keys}
                yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

        text_df = docs.select(F.col("doc_id").cast("long"), text_bytes())
        schema = "doc_id long, n_tokens long, logs double, rare array<long>"
        partial_df = materialize(text_df.mapInArrow(score_frequent_words, schema))
        n_known = F.col("n_tokens") - F.size("rare") if self.tokens else F.lit(0)
        rare_df = partial_df.select("doc_id", F.explode("rare").alias("key"))
        count = F.zeroifnull("count")
        rare_scores_df = lookup(
            rare_df, self.counts, "key", "left", spread_by="doc_id"
        ).select(
            "doc_id", F.lit(0), (count > 0).cast("long"), F.log10(count + pseudo_count)
        )
        log_total = np.log10(self.tokens + pseudo_count * (self.distinct + 1)).item()
        return (
            partial_df.select("doc_id", "n_tokens", n_known.alias("n_known"), "logs")
            .union(rare_scores_df)
            .groupBy("doc_id")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.sum("n_known").alias("n_known"),
                (F.sum("logs") - F.sum("n_tokens") * log_total).alias("base_score"),
            )
        )


def _compute_word_keys(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word keys of all texts and the word count of each text.

    Words of up to 16 bytes are read directly from the buffer as two 64-bit integers.
    """
    raw_texts = np.asarray(batch)
    joined = b" ".join([b"", *raw_texts, b" " * 16]).lower()
    content = np.frombuffer(joined, np.uint8)
    is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    edges = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = edges[::2] + 1
    sizes = edges[1::2] - edges[::2]

    windows = np.ndarray(len(content) - 7, "<u8", joined, strides=1)
    head = windows[starts] & _PREFIX_BYTE_MASKS.take(sizes, mode="clip")
    tail = np.zeros_like(sizes)
    long_idx = np.flatnonzero(sizes > 8)
    tail[long_idx] = windows[starts[long_idx] + np.minimum(sizes[long_idx], 16) - 8]
    overflow_idx = long_idx[sizes[long_idx] > 16]
    spans = zip(starts[overflow_idx].tolist(), sizes[overflow_idx].tolist())
    head[overflow_idx] = [
        xxhash.xxh3_64_intdigest(joined[pos : pos + size]) for pos, size in spans
    ]
    keys = (
        arrays.hash_rows([head, sizes, tail], len(sizes)) & (_MIN_WORD_KEY - 1)
        | _MIN_WORD_KEY
    )
    text_starts = arrays.offsets([len(text) + 1 for text in raw_texts])
    return keys, np.diff(np.searchsorted(starts, text_starts))
