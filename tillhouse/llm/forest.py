"""Task-local routines for a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

A text's signature is one path of MinHash labels per tree. Two texts with Jaccard similarity ``s``
share a path's first ``d`` labels with probability ``s ** d``, so shorter prefixes find more pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays, texts

LABEL_DTYPE = np.dtype("<u2")

_ROWS_AT_ONCE = 64
# Fibonacci hashing (2**32 / golden ratio) spreads small MinHash values over all bits of a label.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LSHForest:
    """A MinHash LSH forest, configured by a similarity threshold and a target recall.

    Attributes:
        threshold: The minimum Jaccard similarity between shingle sets for two texts to match.
        shingle_words: The number of words per shingle. Text is lowercased and split on whitespace,
            and a text with fewer words produces a single shingle.
        target_recall: The minimum probability of finding a pair that is exactly at the threshold.
        trees: The number of prefix trees (tries), at most 64.
        depth: The number of labels in a full path.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.999999
    trees: int = 32
    depth: int = 6
    seed: int = 0

    def __post_init__(self):
        if self.trees > 64 or self.recall(1) < self.target_recall:
            raise ValueError(
                "the target recall must be within reach of at most 64 trees"
            )

    def recall(self, prefix_len: int) -> float:
        """Return the probability that a pair at the threshold collides at this prefix length."""
        return 1 - (1 - self.threshold**prefix_len) ** self.trees

    @property
    def prefixes(self) -> list[int]:
        """The prefix lengths to match, descending from ``depth`` until the target recall is met."""
        lengths = [self.depth]
        while self.recall(lengths[-1]) < self.target_recall:
            lengths.append(lengths[-1] - 1)
        return lengths

    def shingles(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 64-bit shingle hashes of all texts and the count per text."""
        words = texts.index_words(pc.utf8_split_whitespace(pc.utf8_lower(batch)))
        padding = self.shingle_words - 1
        offsets = arrays.offsets(words.per_text + padding)
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        word_hashes = texts.fingerprints(words.spellings)[words.positions]
        padded_hashes[arrays.concat_ranges(offsets[:-1], words.per_text)] = word_hashes
        num_windows = len(padded_hashes) - padding
        window_hashes = arrays.hash_rows(
            (padded_hashes[i : i + num_windows] for i in range(padding + 1)),
            num_windows,
        )
        counts = np.maximum(words.per_text - padding, np.sign(words.per_text))
        return window_hashes[arrays.concat_ranges(offsets[:-1], counts)], counts

    def signatures(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of each text, or zeros for a text with no shingles."""
        values = shingles.astype(np.uint32)
        starts = arrays.offsets(counts)[:-1][counts > 0]
        seeds = np.arange(self.trees * self.depth) + (self.seed << 32)
        multipliers = arrays.hash_rows([seeds], len(seeds)).astype(np.uint32) | 1
        min_hashes = np.array(
            [np.minimum.reduceat(values * m, starts) for m in multipliers]
        )
        labels = np.zeros((len(counts), len(multipliers)), LABEL_DTYPE)
        labels[counts > 0] = (min_hashes.T * _HASH_MULTIPLIER) >> 16
        return labels

    def meeting_trees(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ):
        """For each (left, right) pair, return the first tree with their longest common prefix.

        Pairs that match at none of the prefix lengths get -1. Every task that sees a pair picks the
        same tree, which lets exactly one of them verify it.
        """
        nodes = self._trie_nodes(signatures)
        trees = np.full((len(left), len(right)), -1, np.int8)
        for start in range(0, len(left), _ROWS_AT_ONCE):
            chunk = left[start : start + _ROWS_AT_ONCE]
            chunk_trees = trees[start : start + _ROWS_AT_ONCE]
            for prefix_len in self.prefixes:
                same_node = (
                    nodes[prefix_len - 1][chunk, None]
                    == nodes[prefix_len - 1][None, right]
                )
                is_new_match = (chunk_trees < 0) & same_node.any(axis=2)
                chunk_trees[is_new_match] = same_node[is_new_match].argmax(axis=1)
                if chunk_trees.min() >= 0:
                    break
        return trees

    def _trie_nodes(self, signatures: np.ndarray) -> np.ndarray:
        """Return the trie node ids along each text's paths, indexed by depth, text and tree.

        A node corresponds to a run of sorted paths that share a prefix.
        """
        paths = signatures.reshape(-1, self.trees, self.depth).transpose(2, 0, 1)
        sort_idx = np.lexsort(paths[::-1], axis=0)[None]
        sorted_paths = np.take_along_axis(paths, sort_idx, axis=1)
        is_new_node = np.logical_or.accumulate(
            sorted_paths != np.roll(sorted_paths, 1, axis=1), axis=0
        )
        nodes = np.empty(paths.shape, np.int32)
        np.put_along_axis(nodes, sort_idx, is_new_node.cumsum(axis=1), axis=1)
        return nodes


def jaccard(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each (left, right) pair of sets.

    Intersections are counted using bitsets of only the elements that occur in more than one set.
    """
    sizes = np.array([len(elements) for elements in sets])
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[element_ids]
    set_idx = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    bit_idx = np.cumsum(counts > 1)[element_ids[is_shared]]
    bitsets = np.zeros((len(sets), bit_idx.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        set_idx * bitsets.shape[1] + bit_idx // 64,
        1 << (bit_idx % 64).astype(np.uint64),
    )
    chunks = np.array_split(
        np.arange(len(left)), 1 + (len(left) * bitsets.shape[1] >> 20)
    )
    intersection = np.concatenate(
        [
            np.bitwise_count(bitsets[left[idx]] & bitsets[right[idx]]).sum(
                axis=1, dtype=int
            )
            for idx in chunks
        ]
    )
    return intersection / (sizes[left] + sizes[right] - intersection)


def label_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum index in its component, given the (left, right) edges."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[left] != labels[right]).any():
        roots = labels[left[is_unmerged]], labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
