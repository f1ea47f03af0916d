"""Task-local routines for one shard of a Katz model: count, discount, normalize and look up.

N-grams are stored as the columns of a matrix of token ids. The last row holds the predicted words,
and the preceding rows hold their contexts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillhouse.llm import arrays, packets

_LONG, _REAL = pa.int64(), pa.float64()
# "at" is the index of a context in ShardPartitioner.split.
SCHEMA = pa.schema(
    {
        "shard": _LONG,
        "ngrams": pa.binary(),
        "contexts": pa.binary(),
        "sums": pa.list_(
            pa.struct({"at": _LONG, "count": _LONG, "freed": _REAL, "seen": _REAL})
        ),
        "frequent": pa.list_(pa.struct({"at": _LONG, "key": _LONG, "count": _LONG})),
    }
)

_RANK_ENCODING_THRESHOLD = 1 << 20


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    return arrays.hash_rows(ngrams, ngrams.shape[1])


@dataclass(frozen=True)
class ShardPartitioner:
    """Hash-partitions n-grams into shards by context.

    To limit skew, each frequent context in ``split`` is salted with the predicted word, which
    spreads it over the number of shards given in ``parts``.
    """

    shards: int
    split: np.ndarray
    parts: np.ndarray

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        hashes = hash_ngrams(ngrams[:-1])
        split_idx = arrays.find(hashes, self.split)
        salted_idx = np.flatnonzero(split_idx >= 0)
        hashes[salted_idx] += (
            hash_ngrams(ngrams[-1:, salted_idx]) % self.parts[split_idx[salted_idx]]
        )
        # Floor division is many times faster than modulo in NumPy.
        return hashes - hashes // self.shards * self.shards


@dataclass(frozen=True)
class OrderSummary:
    """Statistics for one order that are sent to every task, bounded in size for any corpus.

    Attributes:
        discounts: The discount factor for each count. The last one applies to all higher counts.
        totals, backoffs: The total count and backoff weight of each context in ``placement.split``.
        frequent, counts, contexts: The hashes, counts and context indices of the hot n-grams, whose
            lookups would overload a single shard. Their contexts are all in ``placement.split``.
    """

    placement: ShardPartitioner
    discounts: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray
    frequent: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray

    def route(self, ngrams: np.ndarray, spread_by: np.ndarray) -> np.ndarray:
        """Return a shard that can serve the lookup of each n-gram.

        Any shard can serve a frequent n-gram, so those are distributed by a hash of ``spread_by``.
        """
        shard_ids = self.placement.shard_of(ngrams)
        frequent_idx = np.flatnonzero(
            arrays.find(hash_ngrams(ngrams), self.frequent) >= 0
        )
        shard_ids[frequent_idx] = (
            hash_ngrams(spread_by[:, frequent_idx]) % self.placement.shards
        )
        return shard_ids


class Shard:
    """A stored shard of one order, deserialized and indexed for lookups."""

    def __init__(self, shard_row: pa.Table, order: int, summary: OrderSummary):
        records = packets.unpack(shard_row["ngrams"], order + 1)
        ngrams, counts = records[:-1], records[-1]
        totals, backoffs = packets.unpack(shard_row["contexts"], 2)
        starts = arrays.run_starts(ngrams[:-1], len(counts))
        context_hashes = hash_ngrams(ngrams[:-1].take(starts, axis=1))
        split_idx = arrays.find(context_hashes, summary.placement.split)
        totals[split_idx >= 0] = summary.totals[split_idx[split_idx >= 0]]
        totals = np.repeat(totals, np.diff(starts, append=len(counts)))
        totals = np.append(summary.totals[summary.contexts], totals)
        counts = np.append(summary.counts, counts)

        # The summary's entries come first, and the last value is the default for missing keys.
        self._ngrams = arrays.HashIndex(
            np.append(summary.frequent, hash_ngrams(ngrams))
        )
        self._probabilities = np.append(
            _apply_discounts(counts, summary.discounts) / totals, 0
        )
        self._contexts = np.append(summary.placement.split, context_hashes)
        self._backoffs = np.concatenate(
            [summary.backoffs, backoffs.view(np.float64), [1]]
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the discounted probability of each n-gram, or 0 if it is unseen."""
        return self._probabilities[self._ngrams.find(hash_ngrams(ngrams))]

    def backoffs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the backoff weight of each n-gram's context, or 1 if the context is unseen."""
        return self._backoffs[self._context_index.find(hash_ngrams(ngrams[:-1]))]

    @cached_property
    def _context_index(self) -> arrays.HashIndex:
        return arrays.HashIndex(self._contexts)


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Compute Katz's Good-Turing discount factor for each count.

    The highest count given, and all counts above it, are not discounted. The factor falls back to 1
    where the counts of counts are too sparse or irregular to give a value in (0, 1).
    """
    n = counts_of_counts.astype(np.float64)
    cutoff = len(counts_of_counts) - 1
    count = np.arange(1, cutoff)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = cutoff * n[cutoff] / n[1]
        factors = ((count + 1) * n[2:] / (count * n[1:-1]) - correction) / (
            1 - correction
        )
    return np.concatenate(
        [[1], np.where((factors > 0) & (factors < 1), factors, 1), [1]]
    )


def compute_backoff_weights(
    count: np.ndarray, discount_mass: np.ndarray, seen_mass: np.ndarray
):
    """Return each context's total and the backoff weight that makes its probabilities sum to 1.

    If nothing was discounted, a pseudocount of 1 is added so that no word has zero probability.

    Args:
        count: The number of occurrences of the context.
        discount_mass: The part of that count removed by discounting.
        seen_mass: The total lower-order probability of the words seen after the context.
    """
    pseudocount = discount_mass == 0
    unseen_mass = np.maximum(1 - seen_mass, np.finfo(np.float64).eps)
    return (
        count + pseudocount,
        (discount_mass + pseudocount) / (count + pseudocount) / unseen_mass,
    )


def sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """Return the distinct n-grams sorted by suffix, with their summed counts as the last row."""
    packed = _PackedKeys([*ngrams[1:], ngrams[0]])
    if counts is None:
        keys, counts = np.unique_counts(packed.keys)
    else:
        sort_idx = np.argsort(packed.keys)
        keys = packed.keys.take(sort_idx)
        starts = arrays.run_starts([keys], len(keys))
        keys = keys[starts]
        counts = np.add.reduceat(counts.take(sort_idx), starts)
    *suffixes, first_tokens = packed.fields(keys)
    return np.stack([first_tokens, *suffixes, counts])


def build(
    shard_id: int,
    records: np.ndarray,
    partitioner: ShardPartitioner,
    discounts: np.ndarray,
    skew_threshold: int,
) -> pa.Table:
    """Build the row that stores one shard.

    Args:
        records: The shard's distinct n-grams, followed by a row of counts and a row of suffix
            probabilities (float64 viewed as int64). Sorted in place.
        skew_threshold: The count above which an n-gram is included in the summary.
    """
    sort_idx = np.argsort(_PackedKeys([*records[:-3][::-1], records[-3]]).keys)
    for field in records:
        field[:] = field.take(sort_idx)
    ngrams = records[:-2]
    counts = records[-2]
    suffix_probs = records[-1].view(np.float64)
    starts = arrays.run_starts(ngrams[:-1], len(counts))
    discount_mass = counts - _apply_discounts(counts, discounts)
    sums = [
        np.add.reduceat(values, starts)
        for values in (counts, discount_mass, suffix_probs)
    ]
    totals, backoffs = compute_backoff_weights(*sums)
    split_idx = arrays.find(
        hash_ngrams(ngrams[:-1].take(starts, axis=1)), partitioner.split
    )
    is_frequent = counts > skew_threshold
    frequent_columns = arrays.find(
        hash_ngrams(ngrams[:-1, is_frequent]), partitioner.split
    ), hash_ngrams(ngrams[:, is_frequent])
    row = {
        "shard": shard_id,
        "ngrams": packets.pack(records[:-1]),
        "contexts": packets.pack(np.stack([totals, backoffs.view(np.int64)])),
        "sums": list(zip(*(values[split_idx >= 0] for values in (split_idx, *sums)))),
        "frequent": list(zip(*frequent_columns, counts[is_frequent])),
    }
    return pa.Table.from_pylist([row], SCHEMA)


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


class _PackedKeys:
    """Packs several token id fields into one 64-bit key per row, preserving their sort order.

    Large ids are rank-encoded, as is the partial key whenever the next field would overflow it.
    """

    def __init__(self, fields: Sequence[np.ndarray]):
        self.keys = np.zeros(len(fields[0]), np.int64)
        self._steps = []
        used_bits = 0
        for field in fields:
            large_idx = np.flatnonzero(field >= _RANK_ENCODING_THRESHOLD)
            prefix_keys = None
            large_values, ranks = np.unique(field[large_idx], return_inverse=True)
            bits = (_RANK_ENCODING_THRESHOLD + len(large_values)).bit_length()
            if used_bits + bits > 63:
                prefix_keys, self.keys = np.unique(self.keys, return_inverse=True)
                used_bits = len(prefix_keys).bit_length()
            self.keys <<= bits
            self.keys += field
            self.keys[large_idx] += _RANK_ENCODING_THRESHOLD + ranks - field[large_idx]
            self._steps.append((bits, large_values, prefix_keys))
            used_bits += bits

    def fields(self, keys: np.ndarray) -> list[np.ndarray]:
        """Unpack the given keys into their original fields."""
        fields = []
        for bits, large_values, prefix_keys in reversed(self._steps):
            field = keys & (1 << bits) - 1
            large_idx = np.flatnonzero(field >= _RANK_ENCODING_THRESHOLD)
            field[large_idx] = large_values[field[large_idx] - _RANK_ENCODING_THRESHOLD]
            keys = keys >> bits if prefix_keys is None else prefix_keys[keys >> bits]
            fields.insert(0, field)
        return fields
