"""The six input datasets in a data directory, read with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowline.schemas import ARCHIVED_EVENT, ITEM_LOAD, TOPIC_RECORD, VOLUME_VERSION

DATASETS = {
    "item_topic": TOPIC_RECORD,
    "pair_topic": TOPIC_RECORD,
    "item_archive": ARCHIVED_EVENT,
    "item_loads": ITEM_LOAD,
    "product_volumes": VOLUME_VERSION,
    "volume_updates": VOLUME_VERSION,
}
TOPICS = ("item_topic", "pair_topic")


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the columns in `schema` from Parquet files.

    Raises if a column is missing or has the wrong type. With an explicit read schema, Spark would silently fill
    a missing column with nulls.
    """
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"{path} doesn't have the declared columns: {'; '.join(mismatches)}"
        )
    return df.selectExpr(*schema.names)


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of one of `DATASETS` under `data_dir`. It may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `DATASETS` and validate its schema."""
    return read_validated_parquet(spark, dataset_path(data_dir, name), DATASETS[name])
