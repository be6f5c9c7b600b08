"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowline.operators.lookup import BROADCAST_BYTES_SETTING
from stowline.operators.skew import ROWS_PER_SALT_SETTING
from stowline.queries.registry import prepend_shared_blocks
from stowline.schemas import TOPIC_RECORD
from stowline.sources.datasets import DATASETS, dataset_path
from stowline.sources.feeds import FolderFeed

NOON = datetime(2024, 3, 1, 12)

# Forces small inputs through the code paths used for large datasets.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    ROWS_PER_SALT_SETTING: "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `NOON`."""
    return NOON + timedelta(seconds=seconds)


def record(
    offset: int,
    payload: dict | str | bytes | None,
    partition: int = 0,
    time: datetime = NOON,
    key: bytes | None = None,
) -> dict:
    """Build a topic record, serializing a dict payload as JSON."""
    if isinstance(payload, dict):
        payload = json.dumps(payload, ensure_ascii=False)
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "test-topic",
        "msg_time": time,
        "msg_time_type": 0,
        "msg_key": key,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
    }


def make_load_row(**overrides) -> dict:
    """Build an `item_loads` row, using defaults for unspecified columns."""
    defaults = {"string": "", "timestamp_ntz": datetime(1970, 1, 1), "double": 0.0}
    return {
        field.name: defaults.get(field.dataType.simpleString(), 0)
        for field in DATASETS["item_loads"]
    } | overrides


def to_arrow_table(rows: Iterable[dict | Sequence], schema: StructType) -> pa.Table:
    """Convert tuples or dicts to an Arrow table. Columns missing from a dict are null."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from `rows`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def make_messages_df(
    spark: SparkSession, payloads: Iterable[dict | str | bytes | None]
) -> DataFrame:
    """Create a DataFrame of topic records from `payloads`, with consecutive offsets starting at 0."""
    return make_df(
        spark,
        [record(offset, payload) for offset, payload in enumerate(payloads)],
        TOPIC_RECORD,
    )


def write_parquet_file(
    path: Path | str, rows: Iterable[dict | Sequence], schema: StructType
) -> None:
    """Write `rows` as one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)


def write_data_folder(folder: Path, **tables: list) -> str:
    """Write every table to `folder` and return its path. Unspecified tables are empty."""
    for name, schema in DATASETS.items():
        write_parquet_file(
            dataset_path(str(folder), name), tables.get(name, []), schema
        )
    return str(folder)


def split_data_folder(data_dir: str, folder: Path, files: int) -> str:
    """Copy a data folder, distributing each table's rows round-robin across the given number of files."""
    for name, schema in DATASETS.items():
        rows = pq.read_table(dataset_path(data_dir, name)).to_pylist()
        for file_index in range(files):
            write_parquet_file(
                f"{dataset_path(str(folder), name)}/{file_index}.parquet",
                rows[file_index::files],
                schema,
            )
    return str(folder)


class FolderFeedHarness:
    """Test harness that writes input files for a `FolderFeed`, one file per micro-batch."""

    def __init__(self, folder: Path, schema: StructType = TOPIC_RECORD):
        folder.mkdir()
        self.folder = folder
        self.feed = FolderFeed(str(folder), folder.name, schema, files_per_batch=1)
        self._files = 0
        self._offset = 0

    def deliver(self, *rows: dict | Sequence) -> None:
        """Write `rows` to a new file with a later modification time than all previous files."""
        self._files += 1
        temp_path = self.folder / "_unfinished"
        write_parquet_file(temp_path, rows, self.feed.schema)
        os.utime(temp_path, (self._files, self._files))
        temp_path.rename(self.folder / f"{self._files}.parquet")

    def send(self, *payloads: dict | str | bytes | None, time: datetime = NOON) -> None:
        """Deliver messages at the next offsets."""
        self.deliver(
            *[
                record(offset, payload, time=time)
                for offset, payload in enumerate(payloads, self._offset)
            ]
        )
        self._offset += len(payloads)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Wrap `df` so that each task's first attempt fails after emitting its rows and only a retry succeeds."""

    def yield_then_fail_once(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This task stands for one on a lost executor")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows scanned. The plan must have a single scan and no shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB over a data folder."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in DATASETS:
            path = dataset_path(data_dir, name)
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement and return its rows as tuples. It may reference the library's shared SQL blocks."""
    return [
        tuple(row.values())
        for row in run_sql(data_dir, prepend_shared_blocks(statement)).to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list, nulls first."""
    return [value for (value,) in collect_sorted_tuples(df, column)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows in sorted order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Tolerates rounding error in floating-point sums."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(
        _normalize_rows(actual), _normalize_rows(expected), strict=True
    ):
        assert got == wanted or all(
            map(_is_close, got.values(), wanted.values())
        ), f"{got} instead of {wanted}"


def _normalize_rows(table: pa.Table) -> list[dict]:
    """Return sorted rows with dates and timestamps as integers, since Python cannot represent year 0 or 10000."""
    temporal_to_int = {pa.timestamp("us"): pa.int64(), pa.date32(): pa.int32()}
    table = table.cast(
        pa.schema(
            [
                (field.name, temporal_to_int.get(field.type, field.type))
                for field in table.schema
            ]
        )
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
