"""Toxicity scoring with a string-kernel support vector machine (SVM).

Training uses multiple-instance learning: each labelled sentence is represented by its
highest-scoring word (Andrews, Tsochantaridis and Hofmann, 2002). All sentences of a clean text are
negative. A sentence of a toxic text is positive if it contains a word or stem that is significantly
more frequent in toxic texts. A logistic regression, fitted on out-of-fold predictions, calibrates
the SVM margins into a probability.
"""

import random
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, texts
from tillhouse.llm.forest import LSHForest
from tillhouse.llm.string_kernel import KernelMachine, SubsequenceKernel

THRESHOLD = 0.7

_BATCH_BYTES = 3 << 20
_MIN_SPACED_LETTERS = 4
_MAX_SENTENCE_WORDS = 24
_TRAINING_PASSES = 3
_WORDS_PER_PASS = 1000
_AUGMENTATIONS_PER_WORD = 6
_MIN_ODDS_RATIO = 8
_STEM_KERNEL = SubsequenceKernel(length=6, max_gaps=0)
_FOLDS = 2
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Attributes:
        max_texts, max_bytes: Per-label limits on the training sample collected to the driver.
        landmarks: Number of words that span the SVM feature space: toxic words and hard negatives.
        cost: SVM penalty (C) for a sentence that violates the margin.
    """

    max_texts: int = 2000
    max_bytes: int = 6 << 20
    landmarks: int = 512
    cost: float = 4.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class Sentences:
    """Texts tokenized into letter-only words; "i.d.i.o.t" and "i d i o t" normalize to "idiot".

    Attributes:
        spellings: The vocabulary of distinct words.
        words, owners, opens: Parallel arrays with one element per token: its vocabulary index, the
            index of its text, and whether it starts a sentence.
    """

    spellings: np.ndarray
    words: np.ndarray
    owners: np.ndarray
    opens: np.ndarray
    texts: int

    @classmethod
    def of(cls, batch: pa.Array) -> "Sentences":
        tokens = texts.index_words(pc.utf8_split_whitespace(pc.utf8_lower(batch)))
        normalized = pc.replace_substring_regex(tokens.spellings, r"\PL+", "")
        text_ids = np.repeat(np.arange(len(batch), dtype=np.int32), tokens.per_text)
        normalized, word_ids = _join_spaced_letters(
            normalized, tokens.positions.copy(), text_ids
        )
        encoded = normalized.dictionary_encode()
        last_chars = pc.utf8_slice_codeunits(tokens.spellings, -1)
        ends_sentence = np.asarray(pc.is_in(last_chars, pa.array(list(".!?"))))[
            tokens.positions
        ]
        position_in_text = (
            np.arange(len(word_ids)) - arrays.offsets(tokens.per_text)[text_ids]
        )
        starts_sentence = np.roll(ends_sentence, 1) | (
            position_in_text % _MAX_SENTENCE_WORDS == 0
        )
        word_ids = encoded.indices.to_numpy()[word_ids]
        return cls(
            np.asarray(encoded.dictionary),
            word_ids,
            text_ids,
            starts_sentence,
            len(batch),
        )

    def only(self, text_mask: np.ndarray) -> "Sentences":
        """Return a copy in which texts outside the mask are empty. Text indices are preserved."""
        token_mask = text_mask[self.owners]
        vocab_mask = (
            np.bincount(self.words[token_mask], minlength=len(self.spellings)) > 0
        )
        word_ids = (np.cumsum(vocab_mask) - 1)[self.words[token_mask]]
        text_ids = self.owners[token_mask]
        starts_sentence = self.opens[token_mask]
        return Sentences(
            self.spellings[vocab_mask], word_ids, text_ids, starts_sentence, self.texts
        )

    def evidence(self, svm: KernelMachine) -> np.ndarray:
        """Return each text's log count and density of flagged words. Borderline words count partly."""
        soft_flags = np.clip(svm.margins(self.spellings) + 0.5, 0, 1)
        flagged_counts = np.bincount(self.owners, soft_flags[self.words], self.texts)
        density = (
            100 * flagged_counts / (np.bincount(self.owners, minlength=self.texts) + 50)
        )
        return np.log1p(np.column_stack([flagged_counts, density]))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM with the coefficients and intercept of its logistic calibration curve."""

    machine: KernelMachine
    curve: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1 computed over its full ``text``.

        A null or empty text is scored as having no flagged words. Duplicate rows and null ids are
        preserved; other columns are ignored.
        """
        return docs.select("doc_id", self._score("text").alias("score"))

    def accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return docs.where(self._score("text") < threshold)

    def _score(self, text_col: str) -> Column:
        @F.arrow_udf("double")
        def toxicity(batch: pa.Array) -> pa.Array:
            chunks = (
                Sentences.of(batch[span])
                for span in texts.slice_by_bytes(batch, _BATCH_BYTES)
            )
            scores = [
                _predict_probability(chunk.evidence(self.machine), self.curve)
                for chunk in chunks
            ]
            return pa.array(np.concatenate([[], *scores]))

        return toxicity(texts.sanitize_utf8(text_col))


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    A text may be a single sentence or a whole document. Null labels are ignored, an id with both
    labels is treated as toxic, and near-duplicates are reduced to roughly one text per group. Unless
    both classes are present, the model flags nothing.
    """
    return _fit_sample(_sample_per_label(docs, labels, config), config)


def _fit_sample(sample: pa.Table, config: TrainingConfig) -> ToxicityModel:
    is_toxic = np.asarray(sample["toxic"]) == 1
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            _empty_kernel_machine(config.kernel), np.array([0, 0, -np.inf])
        )
    sentences = Sentences.of(sample["text"].combine_chunks())
    # Arrow's pool retains freed memory; release it so that NumPy can use it during training.
    pa.default_memory_pool().release_unused()
    folds = np.where(is_toxic, np.cumsum(is_toxic), np.cumsum(~is_toxic)) % _FOLDS
    out_of_fold_features = sum(
        sentences.only(folds == held_out).evidence(
            _train_kernel_machine(sentences.only(folds != held_out), is_toxic, config)
        )
        for held_out in range(_FOLDS)
    )
    return ToxicityModel(
        _train_kernel_machine(sentences, is_toxic, config),
        _fit_logistic_regression(out_of_fold_features, is_toxic),
    )


def _sample_per_label(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample the texts with the lowest id hashes per label, within the row and byte limits."""
    spark = docs.sparkSession
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sanitized = docs.select("doc_id", texts.sanitize_utf8("text").alias("text"))
    doc_sizes = sanitized.groupBy("doc_id").agg(
        F.max(F.octet_length("text")).alias("bytes")
    )
    eligible = doc_sizes.where(F.col("bytes") <= config.max_bytes).join(
        doc_labels, "doc_id"
    )
    hash_ordered = eligible.withColumn("draw", F.xxhash64("doc_id")).orderBy("draw")
    clean, toxic = (
        hash_ordered.where(F.col("toxic") == label).limit(config.max_texts)
        for label in (0, 1)
    )
    candidates = clean.union(toxic).toArrow().sort_by("draw")
    cumulative_bytes = candidates.to_pandas().groupby("toxic")["bytes"].cumsum()
    selected = spark.createDataFrame(
        candidates.filter(pa.array(cumulative_bytes <= config.max_bytes))
    )
    sample = (
        sanitized.join(F.broadcast(selected), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return _drop_near_duplicates(sample) if len(sample) else sample


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Deduplicate by label and MinHash, so the rare words of a copied text don't look toxic."""
    shingles, counts = LSHForest().shingles(sample["text"].combine_chunks())
    non_empty = np.flatnonzero(counts)
    min_hashes = np.minimum.reduceat(shingles, arrays.offsets(counts)[non_empty])
    _, first_indices = np.unique(
        min_hashes + np.asarray(sample["toxic"])[non_empty], return_index=True
    )
    return sample.take(non_empty[first_indices])


def _train_kernel_machine(
    sentences: Sentences, is_toxic: np.ndarray, config: TrainingConfig
) -> KernelMachine:
    """Train the SVM on the words that represent toxic sentences, mining hard negatives each pass."""
    vocab = sentences.spellings
    in_toxic_text = is_toxic[sentences.owners]
    if in_toxic_text.all() or not in_toxic_text.any():
        return _empty_kernel_machine(config.kernel)
    word_scores = _initial_word_scores(sentences, is_toxic)
    toxic_counts = _count_toxic_sentences(sentences, is_toxic, word_scores)
    positive_ids = _top_k_indices(
        toxic_counts, (word_scores > 0) & (toxic_counts > 0), _WORDS_PER_PASS
    )
    if not len(positive_ids):
        return _empty_kernel_machine(config.kernel)
    top_positive_ids = positive_ids[: config.landmarks // 2]
    positive_words = np.append(
        vocab[positive_ids], _augment_with_typos(vocab[top_positive_ids])
    )
    weights = np.append(
        toxic_counts[positive_ids],
        toxic_counts[top_positive_ids].repeat(_AUGMENTATIONS_PER_WORD)
        / _AUGMENTATIONS_PER_WORD**2,
    )

    clean_counts = np.bincount(sentences.words[~in_toxic_text], minlength=len(vocab))
    negative_mask = np.zeros(len(vocab), bool)
    negative_mask[_top_k_indices(clean_counts, clean_counts > 0, _WORDS_PER_PASS)] = (
        True
    )
    for _ in range(_TRAINING_PASSES):
        negative_mask[
            _top_k_indices(word_scores, clean_counts > 0, _WORDS_PER_PASS)
        ] = True
        negative_ids = _top_k_indices(word_scores, negative_mask, len(vocab))
        svm = KernelMachine.train(
            config.kernel,
            vocab[np.append(top_positive_ids, negative_ids)[: config.landmarks]],
            np.append(positive_words, vocab[negative_ids]),
            signs=np.repeat([1, -1], [len(positive_words), len(negative_ids)]),
            costs=config.cost
            * np.log1p(np.append(weights, clean_counts[negative_ids])),
        )
        word_scores = svm.margins(vocab)
    return svm


def _initial_word_scores(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Score each word by the smoothed fraction of its texts that are toxic, adjusted for significance.

    A word gains 1 if it is significantly associated with toxic texts, and another 1 if any of its
    character n-grams is, so rare words with a common stem pool their evidence. Words that are common
    in clean texts lose 1 instead.
    """
    pair_keys = np.sort(
        sentences.words.astype(np.int64) * sentences.texts + sentences.owners
    )
    word_ids, text_ids = np.divmod(
        pair_keys[arrays.run_starts([pair_keys], len(pair_keys))], sentences.texts
    )
    vocab = sentences.spellings
    prior = is_toxic[text_ids].mean()
    n_toxic, n_clean = (
        np.bincount(word_ids, is_toxic[text_ids] == label) for label in (True, False)
    )
    significant_stems = _is_significant_feature(
        *(_STEM_KERNEL.occurrences(vocab, counts) for counts in (n_toxic, n_clean)),
        prior
    )
    stem_bonus = np.sign(_STEM_KERNEL.project(vocab, significant_stems))
    adjustment = np.where(
        _exceeds_odds_ratio(n_toxic, n_clean, prior),
        _is_significant_feature(n_toxic, n_clean, prior) + stem_bonus,
        -1,
    )
    return adjustment + n_toxic / (n_toxic + n_clean + 5)


def _exceeds_odds_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, prior: float
) -> np.ndarray:
    return n_toxic * (1 - prior) > _MIN_ODDS_RATIO * n_clean * prior


def _is_significant_feature(
    n_toxic: np.ndarray, n_clean: np.ndarray, prior: float
) -> np.ndarray:
    """Return a mask of the features that are strongly and significantly associated with toxic texts."""
    mask = _exceeds_odds_ratio(n_toxic, n_clean, prior)
    totals = np.sort((n_toxic + n_clean)[n_toxic + n_clean > 0])
    n_toxic, n_clean = n_toxic[mask], n_clean[mask]
    log_likelihood_ratio = n_toxic * np.log(n_toxic / (n_toxic + n_clean) / prior)
    log_likelihood_ratio += n_clean * np.log(
        np.maximum(n_clean, 1) / (n_toxic + n_clean) / (1 - prior)
    )
    # Correct for multiple testing: of n features at least this frequent, one reaches log(n) by chance.
    mask[mask] = log_likelihood_ratio > np.log(
        len(totals) - np.searchsorted(totals, n_toxic + n_clean)
    )
    return mask


def _count_toxic_sentences(
    sentences: Sentences, is_toxic: np.ndarray, word_scores: np.ndarray
) -> np.ndarray:
    """Count the toxic sentences in which each word is the highest-scoring one (the witness).

    If no sentence of a toxic text scores at least 1, its highest-scoring sentence is used as a
    fallback, weighted by 1 / the number of sentences in the text.
    """
    witnesses = _argmax_per_run(
        word_scores[sentences.words], np.flatnonzero(sentences.opens)
    )
    witnesses = witnesses[is_toxic[sentences.owners[witnesses]]]
    word_ids = sentences.words[witnesses]
    text_ids = sentences.owners[witnesses]
    weights = (word_scores[word_ids] >= 1).astype(np.float64)
    top_per_text = _argmax_per_run(
        word_scores[word_ids], arrays.run_starts([text_ids], len(text_ids))
    )
    weights[top_per_text] = np.maximum(
        weights[top_per_text], 1 / np.bincount(text_ids)[text_ids[top_per_text]]
    )
    return np.bincount(word_ids, weights, len(word_scores))


def _augment_with_typos(words: np.ndarray) -> list[str]:
    """Return several variants of each word, each with a random letter inserted at a random position."""
    rng = random.Random(0)
    insertions = [
        (word, rng.randint(1, max(1, len(word) - 1)))
        for word in words.repeat(_AUGMENTATIONS_PER_WORD)
    ]
    return [
        word[:pos] + rng.choice(string.ascii_lowercase) + word[pos:]
        for word, pos in insertions
    ]


def _argmax_per_run(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each run."""
    run_max = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(values))
    )
    max_indices = np.flatnonzero(values == run_max)
    return max_indices[np.searchsorted(max_indices, starts)]


def _top_k_indices(values: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    candidates = np.flatnonzero(eligible)
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _empty_kernel_machine(kernel: SubsequenceKernel) -> KernelMachine:
    return KernelMachine(kernel, np.empty(0, np.intp), np.empty(0, np.float32), -1.0)


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with balanced class weights and a small L2 penalty."""
    design = np.column_stack([features, np.ones(len(is_toxic))])
    weights = 0.5 / np.where(is_toxic, is_toxic.mean(), 1 - is_toxic.mean())
    coefs = np.zeros(design.shape[1])
    ridge = 0.3 * np.eye(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _predict_probability(features, coefs)
        hessian = (design.T * weights * probs * (1 - probs)) @ design + ridge
        coefs -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - is_toxic)) + ridge @ coefs
        )
    return coefs


def _predict_probability(features: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((features @ coefs[:-1] + coefs[-1]) / 2)


def _join_spaced_letters(vocab: pa.Array, word_ids: np.ndarray, text_ids: np.ndarray):
    """Replace the first token of each long enough run of single letters with the word they spell."""
    letter_positions = np.flatnonzero((pc.utf8_length(vocab).to_numpy() == 1)[word_ids])
    starts = arrays.run_starts(
        [
            letter_positions - np.arange(len(letter_positions)),
            text_ids[letter_positions],
        ],
        len(letter_positions),
    )
    lengths = np.diff(starts, append=len(letter_positions))
    long_enough = lengths >= _MIN_SPACED_LETTERS
    first_positions = letter_positions[starts[long_enough]]
    lengths = lengths[long_enough]
    letters = vocab.take(word_ids[arrays.concat_ranges(first_positions, lengths)])
    runs = pa.ListArray.from_arrays(arrays.offsets(lengths).astype(np.int32), letters)
    word_ids[first_positions] = len(vocab) + np.arange(len(first_positions))
    return (
        pa.concat_arrays([vocab, pc.binary_join(runs, pa.scalar("", letters.type))]),
        word_ids,
    )
