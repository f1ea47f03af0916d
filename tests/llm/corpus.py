"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "best",
    "digest",
    "spans",
    "found_in",
    "words",
    "root",
    "count",
    "rank",
)


def generate_words(
    count: int, seed: int, syllables: str = "ba ke li mo nu ra se ti vo zu"
) -> list:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(count: int, seed: int, **kwargs) -> str:
    """Generate ``count`` random words, grouped into ten-word sentences."""
    words = generate_words(count, seed, **kwargs)
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, coalesced to three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
