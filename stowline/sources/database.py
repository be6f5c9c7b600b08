"""Relational database tables, read and written by the executors over JDBC."""

import hashlib
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stowline.operators.conform import fill_defaults
from stowline.operators.lookup import build_key_pushdown_filter
from stowline.schemas import DOUBLE, INT, LONG, TEXT, TIME, columns
from stowline.scratch import materialize, new_scratch_path, staged_in_files
from stowline.session import is_local_mode
from stowline.sources.feeds import Credentials
from stowline.sources.files import Location
from stowline.sources.sinks import Sink, validate_schema, create_empty_df

_LOAD_LOG_SCHEMA = columns(load_name=TEXT)
_UPLOAD_ATTEMPTS = 3
# The largest IN list that all common databases accept.
_MAX_IN_LIST_KEYS = 1000

_SHORT_TEXT = "VARCHAR(32)"
# JDBC type codes for CHAR, VARCHAR, LONGVARCHAR and CLOB, and their national character variants.
_TEXT_TYPES = (1, 12, -1, 2005, -15, -9, -16, 2011)
# Databases whose double type supports NaN and infinity.
_NAN_CAPABLE_URL_PREFIXES = (
    "jdbc:postgresql:",
    "jdbc:clickhouse:",
    "jdbc:ch:",
    "jdbc:h2:",
)

# Stop Derby from writing a log file to the working directory and from flushing to disk every few rows.
_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.logBufferSize": str(1024 * 1024),
}


class _ColumnMetadata(NamedTuple):
    name: str
    sql_type: str
    jdbc_type: int

    @property
    def is_text(self) -> bool:
        return self.jdbc_type in _TEXT_TYPES


@dataclass(frozen=True)
class Database:
    """The JDBC URL and credentials of a database.

    `connections` limits how many tasks connect concurrently. `extra_options` are passed to Spark's JDBC reader
    and writer, e.g. `createTableOptions`. Connection properties belong in the URL.
    """

    url: str
    login: Credentials | None = None
    connections: int = 8
    rows_per_request: int = 10_000
    extra_options: dict[str, str] = field(default_factory=dict, repr=False)
    rows_per_read: int = 250_000
    rows_per_transaction: int = 1_000_000

    def options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        options = {
            "numPartitions": str(self.connections),
            "batchsize": str(self.rows_per_request),
            "fetchsize": str(self.rows_per_request),
            "preferTimestampNTZ": "true",
        }
        return options | self._login_options() | self.extra_options

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC connection whose statements commit atomically, if the database supports transactions."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self._login_options())
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            if not connection.getMetaData().supportsTransactions():
                yield connection
                return
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _login_options(self) -> dict[str, str]:
        return (
            {"user": self.login.user, "password": self.login.password}
            if self.login
            else {}
        )


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an embedded Derby database in the driver JVM, for trial runs without a database server.

    No other process can open it, so it only works in local mode.
    """
    scratch_uri = urlparse(Location(spark, new_scratch_path(spark)).qualified())
    if scratch_uri.scheme != "file" or not is_local_mode(spark):
        raise RuntimeError(
            "An embedded database needs a local master and disk; pass a Database that executors reach"
        )
    for name, value in _DERBY_PROPERTIES.items():
        spark._jvm.System.getProperties().putIfAbsent(name, value)
    return Database(f"jdbc:derby:{scratch_uri.path};create=true")


class DatabaseTable(Sink):
    """A database table with a declared schema.

    Timestamps are transferred as strings and cast by the database, which avoids time zone shifts. Tables created
    by a job store them as strings, since SQL timestamps end at year 9999, and do the same for doubles if the
    database doesn't support NaN. `column_types` overrides the SQL types, e.g. TIMESTAMP or VARCHAR(16). For tables
    with SQL timestamps, `refuse_far_years` makes jobs reject messages with a year outside 1 to 9999.

    Reads are range-partitioned on the integer columns in `split_by`, and a new table is indexed on them.
    `scratch_schema` is the database schema in which `read_matching` may create a temporary table.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType,
        split_by: Sequence[str],
        column_types: Mapping[str, str] | None = None,
        scratch_schema: str | None = None,
        refuse_far_years: bool = False,
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema
        self.split_by = split_by
        self.column_types = column_types or {}
        self.scratch_schema = scratch_schema
        self.refuse_far_years = refuse_far_years
        self._ledger = f"{name}_ledger"
        self._prepared = False

    def address(self) -> str:
        """Return the table's unique identifier."""
        return f"{self.database.url}/{self.name.lower()}"

    def prepare(self) -> None:
        """Create the table and its load log if they don't exist, and raise if the column names don't match."""
        if self._prepared:
            return
        if not self._exists():
            self._create()
        if list(self._stored) != [name.lower() for name in self.schema.names]:
            raise ValueError(
                f"{self.name} has the columns {list(self._stored)}, not {self.schema.names}"
            )
        self._create_if_absent(
            self._ledger, _LOAD_LOG_SCHEMA, {"load_name": "VARCHAR(255)"}
        )
        self._prepared = True

    def refusals(self, df: DataFrame) -> dict[str, Column]:
        """Return rejection conditions for timestamps outside SQL's year range, if `refuse_far_years` is set.

        A single out-of-range value would fail its load on every retry.
        """
        time_cols = [
            column.name
            for column in self.schema
            if column.dataType == TIME and column.name in df.columns
        ]
        return {
            name: ~F.year(name).between(1, 9999)
            for name in time_cols
            if self.refuse_far_years
        }

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._fetch("1 = 1")

    def read_matching(self, df: DataFrame, key: str) -> DataFrame:
        """Read at least the rows whose `key` occurs in the materialized `df`, pushing the filter to the database.

        With a `scratch_schema`, the keys are uploaded to a temporary table there and only exact matches are
        fetched. Otherwise the keys are inlined in the query, as ranges if there are many.
        """
        if not self.scratch_schema:
            return self._fetch("1 = 1", in_parts=False).filter(
                build_key_pushdown_filter(df, key, _MAX_IN_LIST_KEYS)
            )
        keys_table = f"{self.scratch_schema}.keys_{uuid.uuid4().hex}"
        keys_df = df.select(key).distinct()
        self._create_if_absent(keys_table, keys_df.schema, {})
        try:
            self._writer(keys_df, keys_table, {}).mode("append").save()
            key_filter = f"{self._sql_name(key)} IN (SELECT {self._quoted(key)} FROM {keys_table})"
            return materialize(
                self._fetch(
                    key_filter, in_parts=keys_df.count() > self.database.rows_per_read
                )
            )
        finally:
            self._run(f"DROP TABLE {keys_table}")

    def append(self, df: DataFrame, load: str) -> None:
        """Append `df` exactly once, creating the table if it doesn't exist.

        Each task commits independently, so a failed or retried upload would leave missing or duplicate rows.
        Tasks therefore write to a staging table. Once its row count is verified, a single transaction moves the
        rows to the target table and records `load` in the load log. Input larger than `rows_per_transaction` is
        split into chunks by content hash, and each chunk is committed as its own load.
        """
        validate_schema(df.schema, self.schema, self.name)
        self.prepare()
        if self._has(load):
            return
        row_count = df.count()
        num_chunks = math.ceil(row_count / self.database.rows_per_transaction)
        if num_chunks <= 1:
            self._load(df, row_count, load)
            return
        # Exclude doubles from the hash: a replay must produce the same chunks even if a volume has since changed.
        row_hash = F.xxhash64(
            *[column.name for column in self.schema if column.dataType != DOUBLE]
        )
        with staged_in_files(
            df.withColumn("load_part", F.pmod(row_hash, num_chunks)), "load_part"
        ) as staged_df:
            for i in range(num_chunks):
                chunk_df, name = (
                    staged_df.filter(F.col("load_part") == i).drop("load_part"),
                    f"{load}-{i}-of-{num_chunks}",
                )
                if not self._has(name):
                    self._load(chunk_df, chunk_df.count(), name)

    def _load(self, df: DataFrame, row_count: int, load: str) -> None:
        staging_table = f"{self.name}_{hashlib.sha256(load.encode()).hexdigest()[:12]}"
        text_cols = [
            column.name for column in self.schema if self._travels_as_text(column)
        ]
        # Encode nulls as empty strings, since Spark can't write a null to a VARCHAR in some databases.
        text_df = fill_defaults(
            df.withColumns({name: F.col(name).cast(TEXT) for name in text_cols}),
            text_cols,
        )
        self._upload(
            text_df,
            row_count,
            staging_table,
            {**self.column_types, **dict.fromkeys(text_cols, _SHORT_TEXT)},
        )

        def cast_to_target_type(name: str) -> str:
            target_col = self._stored[name.lower()]
            expr = f"NULLIF({self._quoted(name)}, '')"
            return (
                expr if target_col.is_text else f"CAST({expr} AS {target_col.sql_type})"
            )

        exprs = [
            cast_to_target_type(name) if name in text_cols else self._quoted(name)
            for name in self.schema.names
        ]
        with self.database.transaction(self.spark) as connection:
            _execute(
                connection,
                f"INSERT INTO {self.name} SELECT {', '.join(exprs)} FROM {staging_table}",
            )
            _execute(connection, f"INSERT INTO {self._ledger} VALUES (?)", load)
            _execute(connection, f"DROP TABLE {staging_table}")

    def _travels_as_text(self, column: StructField) -> bool:
        return (
            column.dataType == TIME
            or column.dataType == DOUBLE
            and self._stored[column.name.lower()].is_text
        )

    def _fetch(self, condition: str, in_parts: bool = True) -> DataFrame:
        def to_select_expr(column: StructField) -> str:
            name = self._sql_name(column.name)
            return (
                f"CAST({name} AS CHAR(32)) AS {name}"
                if column.dataType == TIME
                else name
            )

        integer_cols = [
            column.name for column in self.schema if column.dataType in (INT, LONG)
        ]
        split_keys = [
            self._sql_name(name)
            for name in dict.fromkeys([*self.split_by, *integer_cols])
        ]
        query = f"(SELECT {', '.join(map(to_select_expr, self.schema))} FROM {self.name} WHERE {condition}) fetched"
        jdbc_df = self._open(
            query, self._ranges(condition, "1 = 1", split_keys) if in_parts else None
        )
        return jdbc_df.coalesce(self.database.connections).selectExpr(
            *[
                f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
                for column in self.schema
            ]
        )

    def _ranges(self, condition: str, bounds: str, keys: Sequence[str]) -> list[str]:
        """Build predicates that split the rows in `bounds` into size-limited partitions by bisecting the first key.

        Rows that share a value of that key, such as a hot item or the default 0, are split on the remaining keys.
        """
        if not keys:
            return [bounds]
        key, *remaining_keys = keys
        aggs = f"COUNT(*), COUNT({key}), MIN({key}), MAX({key})"
        count, non_null_count, low, high = self._run(
            f"SELECT {aggs} FROM {self.name} WHERE {condition} AND {bounds}"
        )
        if count <= self.database.rows_per_read:
            return [bounds]
        if 0 < non_null_count < count:
            splits = f"{key} IS NULL", f"{key} IS NOT NULL"
        elif low < high:
            splits = f"{key} <= {(low + high) // 2}", f"{key} > {(low + high) // 2}"
        else:
            return self._ranges(condition, bounds, remaining_keys)
        return [
            predicate
            for split in splits
            for predicate in self._ranges(condition, f"{bounds} AND {split}", keys)
        ]

    @cached_property
    def _stored(self) -> dict[str, _ColumnMetadata]:
        """Column metadata reported by the database, keyed by lowercase column name."""
        with self.database.transaction(self.spark) as connection, closing(
            connection.createStatement()
        ) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {self.name} WHERE 1 = 0"
            ).getMetaData()
            table_cols = [
                _ColumnMetadata(
                    metadata.getColumnName(i),
                    metadata.getColumnTypeName(i),
                    metadata.getColumnType(i),
                )
                for i in range(1, metadata.getColumnCount() + 1)
            ]
        return {column.name.lower(): column for column in table_cols}

    def _sql_name(self, name: str) -> str:
        """Return a column's quoted SQL identifier, in the case used by the database."""
        return self._quoted(self._stored[name.lower()].name)

    def _quoted(self, name: str) -> str:
        return f"{self._quote}{name}{self._quote}"

    @cached_property
    def _quote(self) -> str:
        with self.database.transaction(self.spark) as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _exists(self) -> bool:
        # JDBC has no portable existence check. Any unrelated error resurfaces when the table is created.
        try:
            self._run(f"SELECT 1 FROM {self.name} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def _create(self) -> None:
        lossy_types = (
            (TIME,)
            if self.database.url.startswith(_NAN_CAPABLE_URL_PREFIXES)
            else (TIME, DOUBLE)
        )
        text_overrides = {
            column.name: _SHORT_TEXT
            for column in self.schema
            if column.dataType in lossy_types
        }
        self._create_if_absent(
            self.name, self.schema, text_overrides | dict(self.column_types)
        )
        keys = ", ".join(map(self._sql_name, self.split_by))
        with self.database.transaction(self.spark) as connection:
            # Non-transactional OLAP databases set a sort key through a table option instead.
            if connection.getMetaData().supportsTransactions():
                _execute(
                    connection,
                    f"CREATE INDEX {self.name.rpartition('.')[2]}_reads ON {self.name} ({keys})",
                )

    def _create_if_absent(
        self, table: str, schema: StructType, column_types: Mapping[str, str]
    ) -> None:
        self._writer(create_empty_df(self.spark, schema), table, column_types).mode(
            "ignore"
        ).save()

    def _has(self, load: str) -> bool:
        return bool(
            self._run(
                f"SELECT 1 FROM {self._ledger} WHERE {self._quoted('load_name')} = ?",
                load,
            )
        )

    def _upload(
        self,
        df: DataFrame,
        expected_count: int,
        staging_table: str,
        column_types: Mapping[str, str],
    ) -> None:
        for _ in range(_UPLOAD_ATTEMPTS):
            self._writer(df, staging_table, column_types).mode("overwrite").save()
            if self._run(f"SELECT COUNT(*) FROM {staging_table}") == [expected_count]:
                return
        raise RuntimeError(
            f"{staging_table} didn't hold exactly {expected_count} rows after {_UPLOAD_ATTEMPTS} uploads"
        )

    def _run(self, sql: str, *params: str) -> list[int]:
        with self.database.transaction(self.spark) as connection:
            return _execute(connection, sql, *params)

    def _open(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.database.url,
            table,
            predicates=predicates,
            properties=self.database.options(),
        )

    def _writer(
        self, df: DataFrame, table: str, column_types: Mapping[str, str]
    ) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(
            url=self.database.url, dbtable=table, **self.database.options()
        )
        column_ddl = ", ".join(
            f"{name} {sql_type}" for name, sql_type in column_types.items()
        )
        return (
            writer.option("createTableColumnTypes", column_ddl)
            if column_ddl
            else writer
        )


def _execute(connection: JavaObject, sql: str, *params: str) -> list[int]:
    """Execute a prepared statement and return its first row as integers, or an empty list if there is none."""
    with closing(connection.prepareStatement(sql)) as statement:
        for position, param in enumerate(params, start=1):
            statement.setString(position, param)
        if not (
            statement.execute() and (result_set := statement.getResultSet()).next()
        ):
            return []
        return [
            result_set.getLong(i)
            for i in range(1, result_set.getMetaData().getColumnCount() + 1)
        ]
