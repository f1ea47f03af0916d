"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. An n-gram is encoded by rotating each letter
vector by its distance from the end and multiplying the results element-wise (binding). A text
profile is the sum of its n-gram vectors (bundling), and a language prototype is the sum of its
text profiles. Texts are classified by cosine similarity to the prototypes.
"""

import hashlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import texts

UNDETERMINED = "und"

_BATCH_BYTES = 1 << 19
# Maximum number of bit vectors that can be summed without overflowing uint8.
_CHUNK_SIZE = 255


@dataclass(frozen=True)
class NgramVectorizer:
    """Encodes texts as vectors of size ``dimensions`` from character n-grams of length ``order``.

    Texts are lowercased, and each run of non-letters collapses to one space. N-gram counts are
    log2-scaled so that a single repeated word cannot dominate a text's profile.
    """

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions % 64 or not 1 <= self.order <= 4:
            raise ValueError(
                "dimensions must be a multiple of 64, and the order from 1 to 4"
            )

    def profiles(self, batch: pa.Array) -> Iterator[np.ndarray | None]:
        """Yield the profile vector of each text, or ``None`` if it contains no letters."""
        for chunk in texts.slice_by_bytes(batch, _BATCH_BYTES):
            lowered = pc.utf8_lower(batch[chunk]).to_pylist()
            padded = [f" {text} " for text in lowered]
            alphabet, symbols = _index_letters(texts.code_points("".join(padded)))
            rotated = self._rotated_vectors(alphabet)
            for text in np.split(symbols, np.cumsum(list(map(len, padded)))[:-1]):
                yield self._bundle(text, rotated) if text.any() else None

    def _rotated_vectors(self, alphabet: list[int]) -> list[np.ndarray]:
        """Return bit-packed letter vectors for each n-gram position. A set bit represents -1."""
        random_bytes = b"".join(
            hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
                self.dimensions // 8
            )
            for letter in alphabet
        )
        bits = np.unpackbits(np.frombuffer(random_bytes, np.uint8)).reshape(
            len(alphabet), -1
        )
        shifts = reversed(range(self.order))
        return [
            np.packbits(np.roll(bits, n, axis=1), axis=1).view(np.uint64)
            for n in shifts
        ]

    def _bundle(self, symbols: np.ndarray, rotated: list[np.ndarray]) -> np.ndarray:
        symbols = symbols[np.append(True, (symbols[1:] | symbols[:-1]) > 0)]
        if len(symbols) < self.order:
            symbols = np.append(symbols, 0)
        shape = (len(rotated[0]),) * self.order
        shifted = [
            symbols[i : len(symbols) - self.order + 1 + i] for i in range(self.order)
        ]
        ngrams, counts = np.unique(
            np.ravel_multi_index(shifted, shape), return_counts=True
        )
        ngrams = np.repeat(ngrams, np.frexp(counts)[1])
        negative_counts = np.zeros(self.dimensions, np.int64)
        for start in range(0, len(ngrams), _CHUNK_SIZE):
            letters = np.unravel_index(ngrams[start : start + _CHUNK_SIZE], shape)
            ngram_vectors = rotated[0].take(letters[0], axis=0)
            for vectors, letter in zip(rotated[1:], letters[1:]):
                ngram_vectors ^= vectors.take(letter, axis=0)
            bits = np.unpackbits(ngram_vectors.view(np.uint8)).reshape(
                len(ngram_vectors), -1
            )
            negative_counts += bits.sum(axis=0, dtype=np.uint8)
        return len(ngrams) - 2 * negative_counts


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one L2-normalised prototype per language, sorted alphabetically."""

    profiler: NgramVectorizer
    languages: list[str]
    prototypes: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, predicted language ``lang_pred`` and cosine ``score`` for each row.

        Negative similarities are clipped to 0, and ties are broken alphabetically. Null texts and
        texts without letters get ``und`` with score 0, as do all texts if the model has no
        languages. Duplicate rows and null ids are preserved; other columns are ignored.
        """
        return docs.select("doc_id", self._nearest("text").alias("best")).select(
            "doc_id", "best.*"
        )

    def accepted(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.0,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` (default: any) above ``min_score``."""
        prediction = self._nearest("text")
        allowed = list(self.languages if languages is None else languages)
        return docs.filter(
            prediction["lang_pred"].isin(allowed) & (prediction["score"] > min_score)
        )

    def _nearest(self, text_col: str) -> Column:
        @F.arrow_udf("lang_pred string, score double")
        def predict_language(batch: pa.Array) -> pa.Array:
            results = map(self._compare, self.profiler.profiles(batch))
            return pa.array(
                results, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            )

        return predict_language(texts.sanitize_utf8(text_col))

    def _compare(self, profile: np.ndarray | None) -> tuple[str, float]:
        if profile is None or not self.languages:
            return UNDETERMINED, 0.0
        similarities = np.einsum("ld,d->l", self.prototypes, _l2_normalise(profile))
        best_idx = similarities.argmax()
        return self.languages[best_idx], min(
            1.0, max(0.0, float(similarities[best_idx]))
        )


def fit(
    docs: DataFrame,
    vectorizer: NgramVectorizer = NgramVectorizer(),
    max_languages: int = 2000,
) -> LanguageModel:
    """Fit a language model by summing the ``text`` profiles for each ``lang``.

    Only one vector per language is collected to the driver. Rows with a null language or no
    letters are ignored. Duplicate rows are counted each time.

    Raises:
        ValueError: If there are more than ``max_languages`` languages. The limit exists because
            all prototypes are sent to every task.
    """

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for lang, profile in zip(
                batch["lang"].to_pylist(), vectorizer.profiles(batch["text"])
            ):
                if profile is not None:
                    sums[lang] += profile
        if sums:
            yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})

    sums = (
        docs.filter(F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), texts.sanitize_utf8("text").alias("text"))
        .mapInArrow(sum_profiles_by_language, "lang string, profile array<long>")
        .select("lang", F.posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(max_languages * vectorizer.dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if len(sums) > max_languages * vectorizer.dimensions:
        raise ValueError(f"the column lang has more than {max_languages} values")
    prototypes = _l2_normalise(
        sums["value"].to_numpy().reshape(-1, vectorizer.dimensions)
    )
    return LanguageModel(vectorizer, sums["lang"].unique().to_pylist(), prototypes)


def _index_letters(code_points: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Return the alphabet (space, then the observed letters) and each character's index in it."""
    observed = np.flatnonzero(np.bincount(code_points))
    alphabet = [ord(" "), *(code for code in observed.tolist() if chr(code).isalpha())]
    code_to_index = np.zeros(observed[-1] + 1, np.intp)
    code_to_index[alphabet] = np.arange(len(alphabet))
    return alphabet, code_to_index[code_points]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1)
