"""Detect benchmark contamination in training text and remove the matching spans or documents.

The benchmark's word n-grams (windows) are broadcast as a hash set. Every n-gram of every document
is looked up by hash during the scan, and matches are verified word by word. Only matches are
shuffled. Only built-in Spark SQL functions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import sieve
from tillhouse.llm.texts import ascii_lower
from tillhouse.operators.joins import union_all
from tillhouse.storage.scratch import materialize

# Words consist of ASCII letters, ASCII digits and any non-ASCII character.
_WORD_CHARS = r"a-zA-Z0-9\x{80}-\x{10FFFF}"
_WORD = f"[{_WORD_CHARS}]+"
_SEPARATORS = f"[^{_WORD_CHARS}]*"

# Memory overhead of a broadcast row, in addition to its text bytes.
_BYTES_PER_WORD = 16
_BYTES_PER_WINDOW = 96


@dataclass(frozen=True)
class Benchmark:
    """An n-gram index over a benchmark's items.

    Attributes:
        windows: One row per ``item_id`` and distinct word n-gram (``window``).
        parts: Number of hash buckets the n-grams are split into, each small enough to broadcast.
    """

    windows: DataFrame
    parts: int

    @classmethod
    def index(
        cls,
        items: DataFrame,
        ngram_size: int = 10,
        max_broadcast_bytes: int = 128 << 20,
    ) -> "Benchmark":
        """Index all word n-grams in each item's ``text``, lowercasing ASCII letters only.

        An item shorter than ``ngram_size`` words yields one n-gram; null text or text without words
        yields none. Rows that share an ``item_id`` form one item. An item with a null id still
        produces matches but is not listed in ``item_ids``.

        Args:
            max_broadcast_bytes: A larger benchmark is split into buckets, with one scan per bucket.
        """
        words_df = items.select(
            F.col("item_id").cast("string"), _tokenize("text").alias("words")
        )
        starts = F.sequence(
            F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
        )
        ngrams_df = materialize(
            words_df.filter(F.size("words") > 0)
            .select("item_id", "words", F.explode(starts).alias("start"))
            .select(
                "item_id", F.slice("words", F.col("start"), ngram_size).alias("window")
            )
            .distinct()
        )
        text_bytes = F.octet_length(F.array_join("window", ""))
        total_bytes = F.sum(
            text_bytes + _BYTES_PER_WORD * F.size("window") + _BYTES_PER_WINDOW
        )
        return cls(
            ngrams_df,
            math.ceil(
                (ngrams_df.agg(total_bytes).first()[0] or 1) / max_broadcast_bytes
            ),
        )

    def overlap(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and matched ``item_ids`` per row.

        A span is a maximal run of matched words, as a zero-based ``[start, end)`` range. Item ids
        are sorted as strings. Null text has no words. Duplicate rows and null ids are preserved,
        and each row is matched on its own text; other columns are ignored.
        """
        word_counts_df = _with_text_hash(docs).select(
            "doc_id",
            "text_hash",
            F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).alias("n_words"),
        )
        matches_df = self._findings(docs)
        spans = F.coalesce(matches_df["spans"], F.array())
        n_hit = F.aggregate(
            spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        return word_counts_df.join(
            matches_df,
            _doc_join_condition(
                word_counts_df, word_counts_df["text_hash"], matches_df
            ),
            "left",
        ).select(
            "doc_id",
            F.col("n_words").cast("long"),
            n_hit.cast("long").alias("n_hit"),
            spans.alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )

    def remove_documents(self, docs: DataFrame) -> DataFrame:
        """Drop rows that contain a benchmark n-gram and return the rest unchanged."""
        matches_df = self._findings(docs)
        docs, clean_df = sieve.split(docs, matches_df.select("found_in.doc_id"))
        join_condition = _doc_join_condition(docs, F.xxhash64(docs["text"]), matches_df)
        return clean_df.union(docs.join(matches_df, join_condition, "left_anti"))

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Strip matched words and trailing separators from ``text``, keeping all rows and columns."""
        matches_df = self._findings(docs)
        docs, clean_df = sieve.split(docs, matches_df.select("found_in.doc_id"))
        spans = matches_df["spans"]
        cleaned_text = F.when(spans.isNull(), docs["text"]).otherwise(
            _remove_spans(docs["text"], spans)
        )
        joined_df = docs.join(
            matches_df,
            _doc_join_condition(docs, F.xxhash64(docs["text"]), matches_df),
            "left",
        )
        columns = [
            cleaned_text if name == "text" else docs[f"`{name}`"]
            for name in docs.columns
        ]
        return clean_df.union(joined_df.select(columns))

    def _findings(self, docs: DataFrame) -> DataFrame:
        """Return the matched spans and item ids for each distinct contaminated document."""
        bucket = F.pmod(F.xxhash64("window"), F.lit(self.parts))
        hits_df = union_all(
            materialize(
                _find_window_matches(docs, self.windows.filter(bucket == bucket_id))
            )
            for bucket_id in range(self.parts)
        )
        ngram_items_df = self.windows.select(
            _hash_window("window").alias("window_id"), "item_id"
        )
        matched_items_df = (
            hits_df.join(ngram_items_df, "window_id")
            .groupBy("found_in")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        return materialize(_merge_spans(hits_df).join(matched_items_df, "found_in"))


def _find_window_matches(docs: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Find all n-gram occurrences. Matching runs in one codegen loop without copying text."""
    distinct_ngrams_df = ngrams_df.select("window").distinct()
    lengths_by_first_word = distinct_ngrams_df.select(
        F.col("window")[0].alias("word"), F.size("window").alias("length")
    ).distinct()
    return (
        _with_text_hash(docs)
        .select(
            F.struct("doc_id", "text_hash").alias("found_in"),
            _tokenize("text").alias("words"),
        )
        # Use the outer explode so Spark does not re-tokenize each text to check that it has words.
        .select("*", F.posexplode_outer("words").alias("start", "word"))
        .join(F.broadcast(lengths_by_first_word), "word")
        .withColumn("window", F.slice("words", F.col("start") + 1, F.col("length")))
        # The hash join also compares the words, so hash collisions cannot cause false positives.
        .join(F.broadcast(distinct_ngrams_df), "window", "left_semi")
        .select(
            "found_in",
            "start",
            (F.col("start") + F.col("length")).alias("end"),
            _hash_window("window").alias("window_id"),
        )
    )


def _merge_spans(hits_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits. Each group is bounded by the size of one document."""
    doc_window = Window.partitionBy("found_in").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits_df.select("found_in", "start", "end")
        .distinct()
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("found_in", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy("found_in")
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    leading_separators = F.regexp_extract(text, f"^{_SEPARATORS}", 0)
    words = F.regexp_extract_all(text, F.lit(_WORD + _SEPARATORS), 0)

    def join_unmatched_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        unmatched_slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(unmatched_slices), "")

    # Wrap the words in a single-element array so they are evaluated once, not once per span.
    return F.concat(
        leading_separators, F.transform(F.array(words), join_unmatched_words)[0]
    )


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(ascii_lower(text_col), F.lit(_WORD), 0)


def _hash_window(ngram_col: str) -> Column:
    return F.unhex(F.md5(F.array_join(ngram_col, " ")))


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def _doc_join_condition(
    docs: DataFrame, text_hash: Column, matches_df: DataFrame
) -> Column:
    join_key = matches_df["found_in"]
    return docs["doc_id"].eqNullSafe(join_key["doc_id"]) & (
        text_hash == join_key["text_hash"]
    )
