"""Spark catalog tables, which can be queried by name with SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowline.functions.defaults import default_literal
from stowline.sources.files import Location
from stowline.sources.folders import append_files
from stowline.sources.sinks import (
    Sink,
    validate_schema,
    align_to_sink_schema,
    create_empty_df,
)


class CatalogTable(Sink):
    """A catalog table with the columns of `schema` and no metadata columns.

    Reads support any matching table or view. Appends add files to the table location and require a Parquet
    table, which may be partitioned or created by another application. If the table does not exist, it is created
    at `path`, or in Spark's warehouse directory by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        path: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.path = path
        self._folder: Location | None = None
        self._partition_by: list[str] = []

    def address(self) -> str:
        """Return the lowercase, fully qualified name that uniquely identifies this table."""
        default_namespace = [
            self.spark.catalog.currentCatalog(),
            self.spark.catalog.currentDatabase(),
        ]
        return ".".join(
            [*default_namespace[: 2 - self.name.count(".")], self.name]
        ).lower()

    def prepare(self) -> None:
        """Create the table if it does not exist. Raise unless it is an unbucketed Parquet table matching `schema`."""
        if self._folder:
            return
        writer = (
            create_empty_df(self.spark, self.schema)
            .write.format("parquet")
            .mode("ignore")
        )
        (writer.option("path", self.path) if self.path else writer).saveAsTable(
            self.name
        )
        validate_schema(self.schema, self.spark.table(self.name).schema, self.name)
        table_columns = self.spark.catalog.listColumns(self.name)
        metadata = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        storage_format = metadata.get(
            "Serde Library" if metadata.get("Provider") == "hive" else "Provider", ""
        )
        if "parquet" not in storage_format.lower() or any(
            column.isBucket for column in table_columns
        ):
            raise ValueError(
                f"{self.name} must be a Parquet table without buckets to be appended to"
            )
        self._partition_by = [
            column.name for column in table_columns if column.isPartition
        ]
        self._folder = Location(self.spark, metadata["Location"])

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append `df` as new files without reading or rewriting existing rows."""
        validate_schema(df.schema, self.schema, self.name)
        self.prepare()
        append_files(self._folder, df, self._partition_by, load_id)
        if self._partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def add_missing_columns(self) -> None:
        """Add any missing trailing columns of `schema` to the table. Existing rows return default values for them."""
        existing_schema = self.spark.table(self.name).schema
        validate_schema(self.schema[: len(existing_schema)], existing_schema, self.name)
        column_definitions = [
            f"`{field.name}` {field.dataType.simpleString()} DEFAULT {default_literal(field.name, field.dataType)}"
            for field in self.schema[len(existing_schema) :]
        ]
        if column_definitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(column_definitions)})"
            )

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows appended by other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return align_to_sink_schema(self, self.spark.table(self.name))
