"""Exact deduplication of documents by text, after collapsing each run of ASCII whitespace to one space.

Each task deduplicates its own rows first, so even a text that makes up a third of the corpus is shuffled only
once per task. The shuffle is the first level of a Grace hash partitioning: downstream tasks partition further
into spill files when their input doesn't fit in memory. Full texts are compared, not hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.batches import null_to_empty
from stowline.llm.grace import deduplicate_records
from stowline.operators.lookup import salted_lookup_join
from stowline.scratch import materialize, new_scratch_path

MEMORY_BYTES = 96 * 1024 * 1024

# Matches any run of whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalize_text(text: Column | str) -> Column:
    """Normalize text for comparison: treat null as empty and collapse each run of ASCII whitespace to one space."""
    return F.regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE, " ")


def drop_exact_duplicates(
    docs: DataFrame, memory_bytes: int = MEMORY_BYTES
) -> DataFrame:
    """Keep the row with the smallest `doc_id` for each normalized text, with all its columns unchanged.

    Null and empty texts are equal, and texts are compared in full. Null ids sort last. If duplicates share an
    id, only one is kept. Empty input gives empty output. Other columns may have any names.
    """
    return _deduplicate_by_content(
        docs, normalize_text("row.text"), memory_bytes
    ).select("row.*")


def find_duplicate_groups(
    docs: DataFrame, memory_bytes: int = MEMORY_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    `keep_id` is the id that `drop_exact_duplicates` keeps for the row's group, and edge cases are handled the
    same way. Duplicates that share an id each count towards `group_size` and get identical results.
    """
    texts = docs.select("doc_id", normalize_text("text").alias("text"))
    groups = _deduplicate_by_content(texts, F.col("row.text"), memory_bytes).select(
        F.sha2("row.text", 256).alias("text_sha256"),
        F.col("doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
    )
    members = materialize(
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    )
    return salted_lookup_join(members, groups, ["text_sha256"], "inner").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def _deduplicate_by_content(
    docs: DataFrame, content: Column, memory_bytes: int
) -> DataFrame:
    """Return one `row` of `docs` per distinct `content`, with its `doc_id` and the group size in `copies`."""
    spill_dir = new_scratch_path(docs.sparkSession)

    def deduplicate_within_partitions(records: DataFrame) -> DataFrame:
        with_content = records.withColumn("content", content.cast("binary"))
        return with_content.mapInArrow(
            lambda batches: (
                batch.drop_columns("content")
                for batch in deduplicate_records(batches, memory_bytes, spill_dir)
            ),
            records.schema,
        )

    records = docs.select(F.struct("*").alias("row")).select(
        "row", "row.doc_id", F.lit(1).cast("long").alias("copies")
    )
    hashed = records.withColumn("bucket", F.xxhash64(content))
    return deduplicate_within_partitions(
        deduplicate_within_partitions(hashed).repartition("bucket")
    )
