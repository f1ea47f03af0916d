"""NumPy helpers for ragged arrays and composite keys."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that mixes each input bit into higher bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHE_BLOCK_ROWS = 1 << 14


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(num_rows, bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def hash_rows(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Compute a signed 64-bit hash for each row of 64-bit columns. Column order matters."""
    columns = [*columns, np.broadcast_to(_HASH_MULTIPLIER, num_rows)]
    hashes = np.full(num_rows, _HASH_MULTIPLIER)
    for start in range(0, num_rows, _CACHE_BLOCK_ROWS):
        state = hashes[start : start + _CACHE_BLOCK_ROWS]
        for column in columns:
            state += column[start : start + _CACHE_BLOCK_ROWS].view(np.uint64)
            state *= _HASH_MULTIPLIER
            state ^= state >> np.uint64(32)
    return hashes.view(np.int64)


class HashIndex:
    """Hash table for vectorised lookups of 64-bit hashes in ``keys``.

    A key's low bits determine its slot. Keys that collide with an earlier, different key are
    rehashed into a nested overflow index.
    """

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._mask = (1 << max(14, len(keys).bit_length() + 1)) - 1
        self._slots, key_slots = (
            np.full(self._mask + 1, -1, np.int32),
            keys & self._mask,
        )
        self._slots[key_slots[::-1]] = np.arange(len(keys) - 1, -1, -1, dtype=np.int32)
        displaced = np.flatnonzero(
            self._slots.take(key_slots) != np.arange(len(keys), dtype=np.int32)
        )
        collisions = displaced[
            keys[self._slots[key_slots[displaced]]] != keys[displaced]
        ]
        self._losers = np.append(collisions, -1)
        self._next = (
            HashIndex(hash_rows([keys[collisions]], len(collisions)))
            if len(collisions)
            else None
        )

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash's first occurrence in the keys, or -1 if absent."""
        indices = self._slots.take(queries & self._mask)
        if len(self._keys):
            collisions = np.flatnonzero(
                (self._keys.take(indices) != queries) & (indices >= 0)
            )
            overflow_indices = (
                self._next.find(hash_rows([queries[collisions]], len(collisions)))
                if self._next
                else -1
            )
            indices[collisions] = self._losers[overflow_indices]
        return indices


def find(queries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Run a one-off :meth:`HashIndex.find` against ``keys``."""
    return HashIndex(keys).find(queries)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine small batches into tables of roughly ``target_rows`` rows."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= target_rows:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)
