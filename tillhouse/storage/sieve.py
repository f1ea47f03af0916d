"""Bloom filter for pre-filtering the input of a highly selective join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize

_IDS_PER_WORD = 4
_BITS_PER_ID = 4


def split(
    df: DataFrame, ids: DataFrame, key: str, max_words: int = 1 << 20
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``ids`` and rows whose key definitely is not.

    Broadcasts a Bloom filter of at most ``max_words`` 64-bit words, built from the single column of
    ``ids``. False positives increase as the number of IDs exceeds the filter's capacity, but there
    are no false negatives.
    """
    num_words = min(ids.count() // _IDS_PER_WORD + 1, max_words)
    word_index, mask = _get_bloom_word_and_mask(ids[0], num_words)
    bloom_words = ids.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    bloom = F.broadcast(materialize(bloom_words))
    word_index, mask = _get_bloom_word_and_mask(df[key], num_words)
    might_contain = (word_index == bloom["word"]) & (
        bloom["bits"].bitwiseAND(mask) == mask
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def _get_bloom_word_and_mask(row_id: Column, num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for an ID."""
    id_str = row_id.cast("string")
    one = F.lit(1).cast("long")
    mask = F.lit(0)
    for seed in range(_BITS_PER_ID):
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", one, F.hash(id_str, F.lit(seed)))
        )
    return F.pmod(F.xxhash64(id_str), F.lit(num_words)), mask
