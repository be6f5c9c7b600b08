"""Bounded-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62
# Margin on top of 2x oversampling, which makes it extremely unlikely that too few rows pass the pre-filter.
_OVERSAMPLE_ROWS = 100


def sample_by_hash(
    df: DataFrame, key: str, row_count: int, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to `max_rows` of `row_count` rows by smallest hash of the unique `key`, regardless of partitioning.

    Rows with large hashes are filtered out first; otherwise every partition would emit `max_rows` candidates.
    """
    key_hash = F.pmod(F.xxhash64(key, F.lit(seed)), _HASH_RANGE)
    threshold = min(
        _HASH_RANGE * (2 * max_rows + _OVERSAMPLE_ROWS) // max(row_count, 1),
        _HASH_RANGE,
    )
    return df.filter(key_hash < threshold).orderBy(key_hash, key).limit(max_rows)
