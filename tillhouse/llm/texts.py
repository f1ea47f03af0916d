"""Text utilities for Spark columns and for size-bounded Arrow batches on executors."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F


class IndexedWords(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        spellings: The distinct words.
        positions: The index into ``spellings`` of each word, flattened across texts.
        per_text: The word count of each text.
    """

    spellings: pa.Array
    positions: np.ndarray
    per_text: np.ndarray


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 and map null to the empty string so Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``max_bytes`` bytes, each with at least one whole text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    start = 0
    while start < len(texts):
        offset = ends[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(ends, offset + max_bytes, side="right"))
        )
        yield slice(start, stop)
        start = stop


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each ``text`` column holds at most about ``max_bytes`` bytes."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], max_bytes):
            yield batch[chunk]


def index_words(split_texts: pa.ListArray) -> IndexedWords:
    """Dictionary-encode whitespace-split texts, dropping the empty strings left by splitting."""
    encoded = split_texts.flatten().dictionary_encode()
    dictionary = encoded.dictionary
    indices = encoded.indices.to_numpy()
    lengths = split_texts.value_lengths().to_numpy().astype(np.int64)
    if (empty_idx := dictionary.index("").as_py()) >= 0:
        empty_positions = np.flatnonzero(indices == empty_idx)
        text_idx = np.searchsorted(np.cumsum(lengths), empty_positions, side="right")
        lengths -= np.bincount(text_idx, minlength=len(lengths))
        indices = np.delete(indices, empty_positions)
        indices -= indices > empty_idx
        dictionary = pa.concat_arrays(
            [dictionary[:empty_idx], dictionary[empty_idx + 1 :]]
        )
    return IndexedWords(dictionary, indices, lengths)


def fingerprints(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
