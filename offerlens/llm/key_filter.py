"""A table-backed Bloom filter for pre-filtering joins, so that most non-matching rows avoid the shuffle.

Each key sets a few bits in one 64-bit word (Putze et al., "Cache-, hash- and space-efficient Bloom filters", 2007).
The table has one row per non-zero word, so its size is bounded regardless of the key count. More keys only raise the
false positive rate: by default about 0.2% at four million keys and 20% at forty million.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from offerlens.scratch import scratch_table

# Session config key for the number of words. At 32 bytes per row, the default caps the broadcast at 64 MB.
FILTER_WORDS_CONF = "spark.offerlens.filterWords"
_DEFAULT_FILTER_WORDS = 1 << 21
# Offsets of the 6-bit fields in a key's hash that select which bits to set.
_BIT_FIELDS = (46, 52, 58)


def split_by_bloom_filter(
    df: DataFrame, filter_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``filter_keys`` and rows whose key definitely is not.

    Every row appears in exactly one output, and neither output is shuffled. Null is treated as a regular key.
    """
    n_words = int(
        df.sparkSession.conf.get(FILTER_WORDS_CONF, str(_DEFAULT_FILTER_WORDS))
    )
    word_idx, mask = _bloom_word_and_mask(filter_keys[key], n_words)
    bloom = broadcast(
        scratch_table(
            filter_keys.groupBy(word_idx.alias("word")).agg(bit_or(mask).alias("bits"))
        )
    )
    word_idx, mask = _bloom_word_and_mask(df[key], n_words)
    might_contain = (bloom["word"] == word_idx) & (
        bloom["bits"].bitwiseAND(mask) == mask
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def _bloom_word_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_FIELDS
    )
    masks = (call_function("shiftleft", one, position) for position in positions)
    return pmod(key_hash, lit(n_words)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )
