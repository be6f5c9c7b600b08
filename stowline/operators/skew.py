"""Data skew mitigation: repartitioning, partition-local deduplication and key salting."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.scratch import materialize

SALT = "_salt"

ROWS_PER_SALT_SETTING = "spark.stowline.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 50_000

# Caps the broadcast list of hot keys. Any key past the cap has under 1/10,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4096

# Target number of sampled rows per salt bucket when estimating key frequencies.
_SAMPLES_PER_SALT = 100


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a scan has so few partitions that repartitioning is worth a shuffle. False for large inputs."""
    return (
        2 * df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_to_cores(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Repartition to one partition per core. Hashing by id avoids the sort that round-robin partitioning needs."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *id_cols)


def deduplicate_within_partitions(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key` within each Arrow batch (a few thousand rows), without a shuffle or state.

    On a stream, `dropDuplicates` shuffles every row, which would send all rows of a hot key to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    row_cost: int = 1,
    max_salts: int = MAX_SALTS,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT` to both sides of a join to spread the hot keys of `skewed_df`, including null, across tasks.

    Each `skewed_df` row gets one salt, and each `other_df` row is replicated for every salt of its key.
    Joining on key and salt thus yields each matching pair exactly once, whichever keys are detected as hot.
    All other keys get salt 0. A `row_cost` above 1 divides the target rows per salt by that factor.

    Salts are derived from row content and input partition id, so duplicate rows are only bound to share a
    salt if they were already in the same partition, and a retried task assigns the same salts.
    """
    rows_per_salt = int(
        skewed_df.sparkSession.conf.get(
            ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)
        )
    )
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(skewed_df.schema[key].dataType) for key in keys]
    )
    hot_keys = _find_hot_keys(
        skewed_df.select(key_hash.alias("_key")),
        max(rows_per_salt // row_cost, 1),
        max_salts,
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return joined.select(*df.columns, salt.alias(SALT))

    # Spark cannot hash maps, so cast columns that contain them to strings.
    hash_cols = [
        F.col(name).cast("string") if "map<" in dtype else name
        for name, dtype in skewed_df.dtypes
    ]
    row_salt = F.pmod(F.hash(F.spark_partition_id(), *hash_cols), "_salts")
    all_salts = F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)
    return with_salt(skewed_df, F.coalesce(row_salt, F.lit(0))), with_salt(
        other_df, F.explode(all_salts)
    )


def _find_hot_keys(
    key_hashes: DataFrame, rows_per_salt: int, max_salts: int
) -> DataFrame:
    """Return the salt count (`_salts`) of each hot `_key`. Sampling suffices, as counts only affect partitioning."""
    fraction = min(_SAMPLES_PER_SALT / rows_per_salt, 1.0)
    num_salts = F.least(
        F.ceil(F.count("*") / (fraction * rows_per_salt)), F.lit(max_salts)
    ).cast("int")
    salt_counts = (
        key_hashes.sample(fraction, seed=0)
        .groupBy("_key")
        .agg(num_salts.alias("_salts"))
    )
    return materialize(
        salt_counts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS)
    )
