"""From raw documents to packed training sequences.

The pipeline filters toxic documents, removes exact and near duplicates, redacts PII, and packs the remaining
tokens into sequences. Each stage's output is materialized as Parquet in the shared directory before the next
stage reads it, so losing an executor never recomputes an earlier stage.

Every stage treats null text as empty, processes text of any length without truncation, and returns empty output
for empty input. All columns are preserved until the last stage, regardless of their names or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm import exact_dedup, pii, simhash
from stowline.llm.queries import (
    TOXICITY_THRESHOLD,
    pack_documents,
    train_toxicity_model,
)
from stowline.llm.tables import read_table
from stowline.scratch import materialize_as_parquet
from stowline.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Duplicate rows are kept or dropped together."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null ids sort last, and ties keep a single row."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each group of SimHash near duplicates, breaking ties as in `drop_copies`."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`, if present, for rows whose text changed."""
    redacted_text = pii.redact_text("text")
    n_chars = F.when(redacted_text != F.col("text"), F.length(redacted_text)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns(
        {"text": redacted_text}
        | ({"n_chars": n_chars} if "n_chars" in docs.columns else {})
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document into 4096-token sequences and return each chunk with its token ids and position."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
