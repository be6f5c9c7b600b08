"""The common sink interface for plain directories and Parquet, catalog and database tables."""

import re
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

_LOAD_NAME = re.compile(r"[\w.-]+", re.ASCII)


class Sink(ABC):
    """A table that a job can append to.

    The job gives each write a name, `load`, which acts as an idempotency key. Committed loads are skipped, so a
    job can safely retry any write after a crash.
    """

    spark: SparkSession
    schema: StructType

    @abstractmethod
    def address(self) -> str:
        """Return the table's unique identifier."""

    @abstractmethod
    def prepare(self) -> None:
        """Create the table if it doesn't exist, and raise if its columns don't match `schema`."""

    @abstractmethod
    def append(self, df: DataFrame, load: str) -> None:
        """Append `df` unless `load` is already committed. Retrying an interrupted load completes it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored rows."""

    def refusals(self, df: DataFrame) -> dict[str, Column]:
        """Return rejection conditions, keyed by column name, for values in `df` that this table can't store."""
        return {}


def validate_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise unless both schemas have the same column names and types in the same order."""
    if actual.simpleString() != expected.simpleString():
        raise ValueError(
            f"{table_name} has the columns {expected.simpleString()}, not {actual.simpleString()}"
        )


def validate_load_name(load: str) -> None:
    """Raise unless `load` is safe to use in a path and in SQL."""
    if not _LOAD_NAME.fullmatch(load):
        raise ValueError(
            f"A load name has only letters, digits, '_', '.' and '-', unlike {load!r}"
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def align_to_sink_schema(sink: Sink, df: DataFrame) -> DataFrame:
    """Select the sink's columns from `df` by name, in schema order."""
    return df.selectExpr(*[f"`{name}`" for name in sink.schema.names])


def append_if_nonempty(sink: Sink, df: DataFrame, load: str) -> int:
    """Append the sink's columns from the materialized `df` and return the row count. Skips the write if empty."""
    if row_count := df.count():
        sink.append(align_to_sink_schema(sink, df), load)
    return row_count
