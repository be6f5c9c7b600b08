"""Schemas and readers for the tables in a corpus directory."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from stowline.operators.conform import require_columns
from stowline.operators.skew import is_underpartitioned, repartition_to_cores
from stowline.schemas import INT, LONG, TEXT, columns
from stowline.sources.datasets import dataset_path
from stowline.sources.files import Location

# Columns required by the operators.
TABLES = {
    "documents": columns(doc_id=LONG, text=TEXT),
    "labels": columns(doc_id=LONG, toxic=INT),
    "pages": columns(page_id=LONG, url=TEXT, html=TEXT),
    "embeddings": columns(vec_id=LONG, embedding=ArrayType(FloatType())),
}

_TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `TABLES` and check that it has the required columns. Extra columns are preserved."""
    df = spark.read.parquet(dataset_path(data_dir, name))
    require_columns(df, TABLES[name].names)
    return df


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read document IDs and texts, repartitioning if needed to use all cores."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repartition_to_cores(docs, ["doc_id"]) if is_underpartitioned(docs) else docs


def coalesce_small_splits(docs: DataFrame, data_dir: str) -> DataFrame:
    """Coalesce the `docs` read from `data_dir`, for operators that do expensive work per distinct word in each task.

    Small splits are merged up to Spark's default partition size, as long as every core still gets a task.
    """
    spark = docs.sparkSession
    stored_bytes = Location(spark, dataset_path(data_dir, "documents")).size()
    return docs.coalesce(
        max(
            math.ceil(stored_bytes / _TARGET_PARTITION_BYTES),
            spark.sparkContext.defaultParallelism,
        )
    )


def in_fold(fold: int, of: int) -> Column:
    """Return whether a row is in `fold` out of `of` folds, using the CRC-32 of its `doc_id` string for portability."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
