"""A gap-weighted subsequence kernel on words, and an SVM trained on its Nystroem approximation.

Similarity is based on shared subsequences, each down-weighted for every character it skips (Lodhi
et al., 2002). This makes the kernel robust to character insertions and deletions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tillhouse.llm import arrays, texts

_WORDS_PER_CHUNK = 4096
_NEWTON_STEPS = 30
_STEP_SIZES = np.linspace(0, 1, 33) ** 2
_MIN_IMPROVEMENT = 1e-4


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences of ``length`` characters with up to ``max_gaps`` skipped.

    Words are padded with start and end markers. Each skipped character multiplies a subsequence's
    weight by ``decay``, and features are normalised for word length. Subsequences are mapped to
    slots by feature hashing with ``slot_bits`` bits.
    """

    length: int = 4
    max_gaps: int = 3
    decay: float = 0.8
    slot_bits: int = 21

    def project(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's features with a vector of per-slot weights."""
        products = [np.empty(0)]
        for start in range(0, len(words), _WORDS_PER_CHUNK):
            chunk = words[start : start + _WORDS_PER_CHUNK]
            sums = sum(
                weights.take(slots) * values for slots, values in self._features(chunk)
            )
            products.append(
                np.add.reduceat(sums, arrays.offsets(_padded_lengths(chunk))[:-1])
            )
        return np.concatenate(products)

    def occurrences(self, words: Sequence[str], counts: np.ndarray) -> np.ndarray:
        """Count subsequence occurrences per slot, weighting each word by ``counts``."""
        totals = np.zeros(1 << self.slot_bits)
        for start in range(0, len(words), _WORDS_PER_CHUNK):
            chunk = slice(start, start + _WORDS_PER_CHUNK)
            char_counts = np.repeat(
                counts[chunk], _padded_lengths(words[chunk])
            ).astype(np.float64)
            for slots, values in self._features(words[chunk]):
                np.add.at(totals, slots, char_counts * (values > 0))
        return totals

    def sparse_features(
        self, words: Sequence[str]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each word's sparse feature vector as ``(slots, values)``."""
        slots, values = (
            np.stack(parts, axis=1) for parts in zip(*self._features(words))
        )
        ends = np.cumsum(_padded_lengths(words))[:-1]
        return [
            (s[v > 0], v[v > 0])
            for s, v in zip(np.split(slots, ends), np.split(values, ends))
        ]

    def _features(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each gap pattern, yield the slot and value of the subsequence at every position."""
        sizes = _padded_lengths(words)
        max_span = self.length + self.max_gaps
        chars = texts.code_points(f"^{'$^'.join(words)}${' ' * max_span}").astype(
            np.int64
        )
        position_hashes = [
            arrays.hash_rows([chars * self.length + position], len(chars)).astype(
                np.uint32
            )
            for position in range(self.length)
        ]
        patterns = [
            (0, *rest) for rest in combinations(range(1, max_span), self.length - 1)
        ]
        weights = {p[-1]: self.decay ** (p[-1] + 1 - self.length) for p in patterns}
        norms = np.sqrt(
            sum(weights[p[-1]] ** 2 * np.maximum(sizes - p[-1], 0) for p in patterns)
        )
        scale = np.repeat(1 / np.maximum(norms, 1), sizes).astype(np.float32)
        remaining = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(scale))
        values = {
            span: scale * weight * (remaining > span)
            for span, weight in weights.items()
        }
        for pattern in patterns:
            hashes = sum(
                h[offset : offset + len(scale)]
                for h, offset in zip(position_hashes, pattern)
            )
            yield hashes >> (32 - self.slot_bits), values[pattern[-1]]


@dataclass(frozen=True)
class KernelMachine:
    """A trained kernel SVM, with the sum over landmarks precomputed as one weight per slot."""

    kernel: SubsequenceKernel
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        words: Sequence[str],
        signs: np.ndarray,
        costs: np.ndarray,
    ) -> "KernelMachine":
        """Train a binary classifier in the span of the landmarks (Williams and Seeger).

        Args:
            signs: The class label of each word, +1 or -1.
            costs: The weight of each word's squared hinge loss.
        """
        features = kernel.sparse_features(landmarks)
        slots = np.unique(np.concatenate([word_slots for word_slots, _ in features]))
        slot_to_row = np.full(1 << kernel.slot_bits, len(slots), np.int32)
        slot_to_row[slots] = np.arange(len(slots))
        basis = np.zeros((len(slots) + 1, len(landmarks)), np.float32)
        for column, (word_slots, values) in enumerate(features):
            np.add.at(basis[:, column], slot_to_row[word_slots], values)

        def compute_kernel_matrix(
            sparse: list[tuple[np.ndarray, np.ndarray]],
        ) -> np.ndarray:
            return np.array([v @ basis[slot_to_row[s]] for s, v in sparse], np.float64)

        eigvals, eigvecs = np.linalg.eigh(compute_kernel_matrix(features))
        whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        mapped = compute_kernel_matrix(kernel.sparse_features(words)) @ whitening
        *coef, bias = _fit_linear_svm(
            np.column_stack([mapped, np.ones(len(words))]), signs, costs
        )
        return cls(
            kernel, slots, basis[:-1] @ (whitening @ coef).astype(np.float32), bias
        )

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return the decision value of each word. The margin boundaries are at +1 and -1."""
        dense_weights = np.zeros(1 << self.kernel.slot_bits, np.float32)
        dense_weights[self.slots] = self.weights
        return self.kernel.project(words, dense_weights) + self.bias


def _fit_linear_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise the squared hinge loss by Newton's method (Keerthi and DeCoste, 2005)."""
    signed = features * signs[:, None]
    coef = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        slack = 1 - signed @ coef
        sqrt_costs = np.sqrt(costs[slack > 0])
        weighted = signed[slack > 0] * sqrt_costs[:, None]
        hessian = weighted.T @ weighted + np.eye(len(coef))
        step = np.linalg.solve(hessian, sqrt_costs @ weighted) - coef
        # Use a line search: a full step can overshoot by moving other points inside the margin.
        hinge = np.maximum(slack - np.outer(_STEP_SIZES, signed @ step), 0)
        losses = hinge**2 @ costs + ((coef + np.outer(_STEP_SIZES, step)) ** 2).sum(
            axis=1
        )
        coef += _STEP_SIZES[losses.argmin()] * step
        if losses.min() > losses[0] * (1 - _MIN_IMPROVEMENT):
            break
    return coef


def _padded_lengths(words: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, words), np.int64, len(words)) + 2
