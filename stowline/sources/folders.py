"""Plain Parquet directories, which any tool can read correctly and which may predate the job.

There is no transaction log. Each write first goes to a hidden staging directory, so that a job can complete
it after a crash, and a marker file in the hidden `_loads` directory then records its load name. Only one
writer is supported at a time, and readers may see partial results of a write in progress.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowline.operators.lookup import lookup_join
from stowline.schemas import TEXT, columns
from stowline.sources.files import Location
from stowline.sources.sinks import (
    Sink,
    validate_schema,
    validate_load_name,
    align_to_sink_schema,
    create_empty_df,
)


class Folder(Sink):
    """A directory of Parquet files at `path` with the given `schema`.

    It can be partitioned by one named expression over its columns, e.g. `event_date=F.to_date("dt")`. The
    values become partition directory names, so they must be non-null and path-safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, **partition_by: Column
    ):
        if len(partition_by) > 1:
            raise ValueError("A folder is divided by one expression at most")
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema
        self._division = {name: expr.cast(TEXT) for name, expr in partition_by.items()}
        parent, _, name = self.location.qualified().rpartition("/")
        self._stage = Location(spark, f"{parent}/.{name}.rewrite")
        self._checked = False

    def address(self) -> str:
        """Return the table's unique identifier."""
        return self.location.qualified()

    def prepare(self) -> None:
        """Complete any interrupted rewrite, and raise unless existing files match the schema and partitioning."""
        self._finish_rewrite()
        if self._checked or not _contains_files(self.location):
            return
        try:
            existing_df = self.spark.read.parquet(self.location.path)
        except AnalysisException as error:
            raise ValueError(
                f"{self.location.path} holds something other than one table"
            ) from error
        expected_schema = (
            create_empty_df(self.spark, self.schema).drop(*self._division).schema
        )
        validate_schema(
            expected_schema,
            existing_df.drop(*self._division).schema,
            self.location.path,
        )
        partition_cols = {
            name.partition("=")[0]
            for name in _list_visible_names(self.location)
            if "=" in name
        }
        if partition_cols != self._division.keys():
            raise ValueError(
                f"{self.location.path} is divided by {sorted(partition_cols)}, not {list(self._division)}"
            )
        self._checked = True

    def has(self, load: str) -> bool:
        """Return whether a load with this name has been committed."""
        return _load_marker_path(self.location, load).exists()

    def partitions(self) -> list[str]:
        """List the existing partition values."""
        prefix = f"{self._partition_column()}="
        return [
            name.removeprefix(prefix)
            for name in self.location.names()
            if name.startswith(prefix)
        ]

    def with_partition(self, df: DataFrame, col_name: str) -> DataFrame:
        """Add each row's partition value to `df` as the column `col_name`."""
        return df.withColumn(col_name, self._division[self._partition_column()])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in `df`."""
        return [
            row[0]
            for row in self.with_partition(df, "_partition")
            .select("_partition")
            .distinct()
            .collect()
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the others."""
        locations = (
            [self.location] if partitions is None else map(self._partition, partitions)
        )
        if not (
            paths := [location.path for location in locations if location.exists()]
        ):
            return create_empty_df(self.spark, self.schema)
        read_schema = columns(
            self.schema,
            **{name: TEXT for name in self._division if name not in self.schema.names},
        )
        return align_to_sink_schema(
            self,
            self.spark.read.schema(read_schema)
            .option("basePath", self.location.path)
            .parquet(*paths),
        )

    def append(self, df: DataFrame, load: str) -> None:
        """Append `df` as new files, without reading or rewriting existing rows."""
        validate_schema(df.schema, self.schema, self.location.path)
        self.prepare()
        append_files(
            self.location, df.withColumns(self._division), list(self._division), load
        )

    def replace(self, df: DataFrame, load: str | None = None) -> None:
        """Overwrite the whole directory with `df`. Uses `rewrite` if `df` reads from it or `load` is given."""
        validate_schema(df.schema, self.schema, self.location.path)
        self.prepare()
        if load is None and set(df.inputFiles()).isdisjoint(self.read().inputFiles()):
            writer = _writer(df.withColumns(self._division), list(self._division))
            writer.option("partitionOverwriteMode", "static").parquet(
                self.location.path
            )
        else:
            self.rewrite(df, self.partitions() if self._division else [], load)

    def rewrite(
        self,
        df: DataFrame,
        partitions: Sequence[str],
        load: str | None = None,
        rows_per_file: int | None = None,
        check: Callable[[DataFrame], None] = lambda staged_df: None,
    ) -> None:
        """Overwrite `partitions`, and any other partitions present in `df`, with `df`. Idempotent per `load`.

        Call `prepare` before reading the data that `df` is derived from. `check` receives the staged rows and can
        raise to abort the rewrite. With `rows_per_file`, each partition is compacted into files of about that size.
        """
        load = load or uuid.uuid4().hex
        validate_schema(df.schema, self.schema, self.location.path)
        self.prepare()
        if self.has(load):
            return
        df.write.mode("overwrite").parquet(self._stage.path)
        check(self._staged())
        plan = {
            "load": load,
            "partitions": list(partitions),
            "rows_per_file": rows_per_file,
        }
        (self._stage / "_draft").create(json.dumps(plan))
        (self._stage / "_draft").move_to(self._stage / "_plan")
        self._finish_rewrite()
        self._stage.remove()

    def _finish_rewrite(self) -> None:
        """Overwrite the target partitions with the staged rows. Safe to retry until it succeeds."""
        if not (self._stage / "_plan").exists():
            return
        plan = json.loads((self._stage / "_plan").read_text())
        staged_df = self._staged()
        markers_dir = self.location / "_loads"
        markers_backup = self._stage / "_loads"
        if not self._division and markers_dir.exists():
            markers_dir.move_to(markers_backup)
        writer = _writer(
            staged_df.withColumns(self._division),
            list(self._division),
            plan["rows_per_file"],
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.location.path)
        for partition in set(plan["partitions"]).difference(
            self.partitions_of(staged_df) if self._division else []
        ):
            empty_df = create_empty_df(self.spark, self.schema).drop(*self._division)
            empty_df.write.mode("overwrite").parquet(self._partition(partition).path)
        if markers_backup.exists():
            markers_backup.move_to(markers_dir)
        markers_dir.make_folder()
        (self._stage / "_plan").move_to(_load_marker_path(self.location, plan["load"]))

    def _staged(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._stage.path)

    def _partition(self, value: str) -> Location:
        return self.location / f"{self._partition_column()}={value}"

    def _partition_column(self) -> str:
        if not self._division:
            raise ValueError(f"{self.location.path} isn't divided into partitions")
        return next(iter(self._division))


def append_files(
    table_dir: Location, df: DataFrame, partition_by: Sequence[str], load: str
) -> None:
    """Append `df` to a Parquet directory. Idempotent per `load`.

    Rows are staged under the load name, so a retry overwrites the partial output of an interrupted write. Once
    staging is complete the files are moved into place, and a retry only moves the remaining ones.
    """
    marker = _load_marker_path(table_dir, load)
    staging_dir = table_dir / f"_loads/{load}+staged"
    if marker.exists():
        return
    if owns_staging_dir := not (staging_dir / "_complete").exists():
        _writer(df, partition_by).option("partitionOverwriteMode", "static").parquet(
            staging_dir.path
        )
        (staging_dir / "_complete").create()
    _move_files(staging_dir, table_dir, depth=len(partition_by))
    (table_dir / "_loads").make_folder()
    (staging_dir / "_complete").move_to(marker)
    if owns_staging_dir:
        staging_dir.remove()


def _writer(
    df: DataFrame, partition_by: Sequence[str], rows_per_file: int | None = None
) -> DataFrameWriter:
    """Build a writer that produces few files per partition, but spreads large partitions across several tasks."""
    if not partition_by:
        return df.write.mode("overwrite")
    if not rows_per_file:
        return (
            df.hint("rebalance", *partition_by)
            .write.mode("overwrite")
            .partitionBy(*partition_by)
        )
    file_counts_df = df.groupBy(*partition_by).agg(
        F.ceil(F.count("*") / rows_per_file).alias("_files")
    )
    numbered_df = lookup_join(
        df.withColumn("_row", F.monotonically_increasing_id()),
        file_counts_df,
        partition_by,
    )
    salted_df = numbered_df.repartition(*partition_by, F.pmod("_row", "_files")).drop(
        "_row", "_files"
    )
    return (
        salted_df.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("maxRecordsPerFile", 2 * rows_per_file)
    )


def _move_files(source: Location, target: Location, depth: int) -> None:
    target.make_folder()
    for name in _list_visible_names(source):
        if depth:
            _move_files(source / name, target / name, depth - 1)
        else:
            (source / name).move_to(target / name)


def _list_visible_names(folder: Location) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]


def _contains_files(folder: Location) -> bool:
    return any(
        (folder / name).is_file() or _contains_files(folder / name)
        for name in _list_visible_names(folder)
    )


def _load_marker_path(table_dir: Location, load: str) -> Location:
    validate_load_name(load)
    return table_dir / f"_loads/{load}"
