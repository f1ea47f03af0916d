"""Pre-filter documents to avoid shuffling most texts in a join that matches only a few ids."""

from pyspark.sql import DataFrame

from tillhouse.storage import sieve


def split(
    docs: DataFrame, ids: DataFrame, max_words: int = 1 << 23, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Call :func:`tillhouse.storage.sieve.split` with a large filter, as text shuffles are slow."""
    return sieve.split(docs, ids, key, max_words)
