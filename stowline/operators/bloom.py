"""A distributed Bloom filter, stored as a table of 64-bit words so it doesn't have to fit on one machine.

Each key sets several bits in a single word. At four keys per word, the false positive rate is about 1 in 200.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.lookup import lookup_join
from stowline.schemas import LONG, columns

# All-zero words are not stored, so every row carries the filter's total word count.
BLOOM_FILTER = columns(word_count=LONG, word=LONG, bits=LONG)

KEYS_PER_WORD = 4
BITS_PER_KEY = 6


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on `key`, sized by its approximate distinct count. Scans `df` twice."""
    word_count = df.agg(F.approx_count_distinct(key)).first()[0] // KEYS_PER_WORD + 1
    words_df = df.groupBy(_word_index(key, word_count).alias("word")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )
    return words_df.select(
        F.lit(word_count).cast("long").alias("word_count"), "word", "bits"
    )


def apply_bloom_filter(
    df: DataFrame, bloom_filter_df: DataFrame, key: str
) -> DataFrame:
    """Keep rows whose `key` is in the filter, plus a few false positives. The key type must match the filter's."""
    first_row = bloom_filter_df.select("word_count").first()
    if first_row is None:
        return df.limit(0)
    probe_df = df.withColumns(
        {"_word": _word_index(key, first_row.word_count), "_mask": _bit_mask(key)}
    )
    words_df = bloom_filter_df.selectExpr("word AS _word", "bits AS _bits")
    joined_df = lookup_join(
        probe_df, words_df, ["_word"], "inner", at_most=first_row.word_count
    )
    return joined_df.filter("(_bits & _mask) = _mask").select(*df.columns)


def _word_index(key: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(word_count))


def _bit_mask(key: str) -> Column:
    bits = [
        F.expr(f"shiftleft(1L, int(xxhash64({seed}, `{key}`) & 63))")
        for seed in range(BITS_PER_KEY)
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
