"""Queries that run each operator with its production settings on a full table in a corpus directory.

Large outputs, such as token IDs and payloads, are returned as digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm import bpe, exact_dedup, packing, pii, simhash, toxicity, warc
from stowline.llm.language_model import InterpolatedModel
from stowline.llm.neighbours import nearest_neighbours
from stowline.llm.tables import in_fold, coalesce_small_splits, read_table, read_texts
from stowline.llm.tokenizing import TextEncoder, vocabulary_path
from stowline.operators.lookup import lookup_join
from stowline.scratch import materialize, new_scratch_path
from stowline.session import preferring

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.5

# DuckDB SQL equivalent of `exact_copies`.
EXACT_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY content)
"""


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and then decode every document with the multilingual byte-level vocabulary."""
    ranks = bpe.read_ranks(vocabulary_path(BYTE_RANKS, tokenizer_dir))
    digests = bpe.encode(
        coalesce_small_splits(read_texts(spark, data_dir), data_dir), ranks
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )
    with preferring(spark, bpe.PREFERRED_SETTINGS):
        return materialize(digests)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, after normalizing whitespace."""
    return exact_dedup.find_duplicate_groups(read_texts(spark, data_dir))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into 4096-token sequences and return each segment with its token `ids` and their checksum."""
    encoder = TextEncoder(
        docs.sparkSession, vocabulary_path(WORD_VOCABULARY, tokenizer_dir), by_word=True
    )
    return packing.pack(docs, encoder, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    docs = coalesce_small_splits(read_table(spark, data_dir, "documents"), data_dir)
    return pack_documents(docs, tokenizer_dir).drop("ids")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, searching all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5
    ).neighbours


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back and summarize each record."""
    index = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark)
    )
    payload_size = F.octet_length("payload").cast("long").alias("payload_bytes")
    digest = warc.sha1_base32("payload").alias("payload_digest")
    raw_records = warc.read_records(index)
    records = materialize(
        raw_records.select(
            "page_id", payload_size, digest, "record_type", "record_id", "refers_to"
        )
    )
    responses = records.filter("record_type = 'response'").drop("refers_to")
    revisits = records.filter("record_type = 'revisit'").selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisited = originals.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    return responses.unionByName(
        lookup_join(revisits, revisited, ["record_id"]), allowMissingColumns=True
    ).drop("record_id")


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score every document with an interpolated n-gram model (trigram by default) trained on 6/7 of the corpus."""
    model = InterpolatedModel(
        read_texts(spark, data_dir), trains=~in_fold(2, of=7), order=order
    )
    return model.scores().select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count the matches for the four core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return (
        read_texts(spark, data_dir)
        .select("doc_id", pii.spans("text").alias("found"))
        .select(
            "doc_id",
            *[
                F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in pii.CORE_KINDS
            ],
            F.sha2(format_spans(filter_spans(*pii.CORE_KINDS)), 256).alias(
                "base_sha256"
            ),
            format_spans(F.col("found")).alias("spans"),
        )
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on 80% of the corpus labels, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0, of=5))
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    model = train_toxicity_model(spark, data_dir)
    scored = read_texts(spark, data_dir).select(
        "doc_id", model.assess("text").alias("found")
    )
    return scored.select(
        "doc_id",
        in_fold(0, of=5).alias("held_out"),
        "found.score",
        (F.col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("found.matches").alias("matched_clauses"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints differ in at most three bits."""
    groups = simhash.find_near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
