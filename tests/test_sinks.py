"""Tests for the guarantees shared by all sinks and those specific to catalog and database tables."""

import uuid
from dataclasses import replace
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from stowline.schemas import DOUBLE, LONG, TEXT, TIME, columns
from stowline.sources.catalog import CatalogTable
from stowline.sources.database import Database, DatabaseTable, create_embedded_database
from stowline.sources.feeds import Credentials
from stowline.sources.folders import Folder
from stowline.sources.tables import Table
from tests.support import (
    fail_first_task_attempt,
    make_df,
    count_scanned_rows,
    settings,
    collect_sorted_tuples,
    values,
)

ID_SCHEMA = columns(id=LONG)


@pytest.fixture(scope="module")
def database(spark):
    return create_embedded_database(spark)


@pytest.fixture
def name():
    return f"table_{uuid.uuid4().hex}"


@pytest.fixture(params=["folder", "parquet", "catalog", "database"])
def open_sink(request, spark, database, name, tmp_path):
    """Return a factory that reopens the same table on each call, simulating a job restart."""
    return {
        "folder": lambda schema: Folder(spark, str(tmp_path / name), schema),
        "parquet": lambda schema: Table(spark, str(tmp_path / name), schema),
        "catalog": lambda schema: CatalogTable(
            spark, name, schema, str(tmp_path / name)
        ),
        "database": lambda schema: DatabaseTable(
            spark, database, name, schema, split_by=["id"]
        ),
    }[request.param]


def test_prepared_table_is_empty_and_appends_are_idempotent(spark, open_sink):
    open_sink(ID_SCHEMA).prepare()
    reader = open_sink(ID_SCHEMA)
    assert reader.read().isEmpty()
    for load_id in ("first", "second", "first"):
        open_sink(ID_SCHEMA).append(spark.range(2), load_id)
    assert values(reader.read(), "id") == [0, 0, 1, 1]


def test_failed_load_commits_no_rows_and_can_be_retried(spark, open_sink):
    failing_df = spark.range(100, numPartitions=8).selectExpr(
        "if(id = 99, raise_error('broke off'), id) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="broke off"):
        open_sink(ID_SCHEMA).append(failing_df, "load")
    assert open_sink(ID_SCHEMA).read().isEmpty()
    open_sink(ID_SCHEMA).append(fail_first_task_attempt(spark.range(100)), "load")
    assert values(open_sink(ID_SCHEMA).read(), "id") == list(range(100))


def test_edge_case_values_round_trip(spark, open_sink):
    schema = columns(id=LONG, note=TEXT, moment=TIME, volume=DOUBLE)
    rows = [
        (None, None, None, None),
        (-(2**63), "", datetime(1970, 1, 1), -1.0),
        (2**53 + 1, "  Ж📦 ' ", datetime(2024, 3, 10, 2, 30), 0.1),
        (2**63 - 1, "x" * 70_000, datetime(2260, 1, 1), 1e300),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        open_sink(schema).append(make_df(spark, rows, schema), "load")
        assert collect_sorted_tuples(open_sink(schema).read()) == rows


def test_extreme_years_and_non_finite_volumes_round_trip(spark, open_sink):
    df = spark.sql("""
        SELECT id, CAST(moment AS TIMESTAMP_NTZ), double(volume) AS volume
        FROM VALUES (1L, '0000-12-31 09:00:00', 'NaN'), (2L, '+10000-01-01 20:59:59', '-Infinity')
            AS awkward(id, moment, volume)
    """)
    open_sink(df.schema).append(df, "load")
    actual_df = (
        open_sink(df.schema).read().selectExpr("string(moment)", "string(volume)")
    )
    assert collect_sorted_tuples(actual_df) == [
        ("+10000-01-01 20:59:59", "-Infinity"),
        ("0000-12-31 09:00:00", "NaN"),
    ]


@pytest.fixture
def jvm_in_new_york(spark):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone("America/New_York"))
    yield
    time_zone_class.setDefault(original_zone)


@pytest.mark.parametrize("column_types", [{}, {"moment": "TIMESTAMP"}])
def test_database_preserves_timestamps_regardless_of_jvm_time_zone(
    spark, database, name, jvm_in_new_york, column_types
):
    schema = columns(id=LONG, moment=TIME)
    timestamp_strings = [
        "2024-03-01 12:00:00",
        *[f"2023-11-05 0{hour}:30:00" for hour in (1, 5, 6)],
    ]
    if not column_types:
        # Derby's native TIMESTAMP can't return a time in a DST gap of its JVM's time zone, regardless of the client.
        timestamp_strings.append("2024-03-10 02:30:00")
    rows = [
        (row_id, datetime.fromisoformat(text))
        for row_id, text in enumerate(timestamp_strings)
    ]
    table = DatabaseTable(spark, database, name, schema, ["id"], column_types)
    table.append(make_df(spark, rows, schema), "load")
    stored_df = spark.read.jdbc(
        database.url,
        f'(SELECT "id", CAST("moment" AS VARCHAR(32)) AS kept FROM {name}) texts',
    )
    assert [
        text[:19] for _, text in collect_sorted_tuples(stored_df)
    ] == timestamp_strings
    assert collect_sorted_tuples(table.read()) == rows


def test_database_limits_transaction_and_read_partition_sizes_with_skewed_key(
    spark, database, name
):
    skewed_df = spark.range(300).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id * 1000000 END AS id", "id AS other"
    )
    small_batch_db = replace(
        database, rows_per_read=40, rows_per_transaction=100, connections=99
    )
    for _ in range(2):
        DatabaseTable(
            spark, small_batch_db, name, skewed_df.schema, split_by=["id"]
        ).append(skewed_df, "load")
    actual_df = DatabaseTable(
        spark, small_batch_db, name, skewed_df.schema, split_by=["id"]
    ).read()
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(skewed_df)
    assert (
        max(
            values(
                actual_df.selectExpr("spark_partition_id() AS part")
                .groupBy("part")
                .count(),
                "count",
            )
        )
        <= 40
    )
    assert spark.read.jdbc(database.url, f"{name}_ledger").count() == 3


@pytest.mark.parametrize("partition_by", [[], ["kind"]])
def test_appends_to_existing_catalog_table_in_place(spark, name, partition_by):
    df = spark.range(4).selectExpr("id", "string(id % 2) AS kind")
    df.filter("id = 0").write.saveAsTable(
        name, "parquet", partitionBy=partition_by or None
    )
    files_query = f"SELECT DISTINCT input_file_name() FROM {name}"
    original_files = set(spark.sql(files_query).collect())
    for _ in range(2):
        CatalogTable(spark, name, df.schema).append(df.filter("id > 0"), "load")
    assert collect_sorted_tuples(spark.table(name)) == collect_sorted_tuples(df)
    assert original_files < set(spark.sql(files_query).collect())


def test_rejects_non_parquet_catalog_table(spark, name):
    spark.range(1).write.saveAsTable(name, "json")
    with pytest.raises(ValueError, match="must be a Parquet table"):
        CatalogTable(spark, name, ID_SCHEMA).prepare()


def test_rejects_schema_mismatch_before_writing(spark, open_sink):
    open_sink(ID_SCHEMA).append(spark.range(1), "first")
    extra_column_df = spark.range(1).selectExpr("id", "id AS other")
    with pytest.raises(ValueError, match="has the columns"):
        open_sink(ID_SCHEMA).append(extra_column_df, "second")
    with pytest.raises(ValueError, match="has the columns"):
        open_sink(columns(ID_SCHEMA, other=LONG)).append(extra_column_df, "second")
    assert open_sink(ID_SCHEMA).read().count() == 1


def test_catalog_table_is_queryable_by_name_and_has_canonical_address(spark, name):
    CatalogTable(spark, name, ID_SCHEMA).append(spark.range(3), "load")
    assert collect_sorted_tuples(spark.sql(f"SELECT * FROM {name}")) == [
        (0,),
        (1,),
        (2,),
    ]
    identifiers = [name, f"DEFAULT.{name}", f"spark_catalog.default.{name}"]
    assert (
        len(
            {
                CatalogTable(spark, identifier, ID_SCHEMA).address()
                for identifier in identifiers
            }
        )
        == 1
    )


def test_appends_to_existing_database_table_and_drops_staging_table(
    spark, database, name
):
    with database.transaction(spark) as connection:
        connection.createStatement().execute(
            f"CREATE TABLE {name} (id BIGINT NOT NULL)"
        )
    table = DatabaseTable(spark, database, name, ID_SCHEMA, split_by=["id"])
    table.append(spark.range(-20, 20), "load")
    assert values(table.read(), "id") == list(range(-20, 20))
    table_names = values(spark.read.jdbc(database.url, "sys.systables"), "tablename")
    assert [
        table_name.lower()
        for table_name in table_names
        if table_name.lower().startswith(name)
    ] == [name, f"{name}_ledger"]


@pytest.mark.parametrize("scratch_schema", ["scratch", None])
def test_read_matching_filters_in_database_and_drops_key_table(
    spark, database, name, scratch_schema
):
    table = DatabaseTable(
        spark, database, name, ID_SCHEMA, split_by=["id"], scratch_schema=scratch_schema
    )
    table.append(make_df(spark, [(1,), (1,), (2,), (None,)], ID_SCHEMA), "load")
    keys_df = make_df(spark, [(1,), (1,), (3,), (None,)], ID_SCHEMA)
    assert values(table.read_matching(keys_df, "id"), "id") == [1, 1]
    assert count_scanned_rows(table.read_matching(keys_df, "id")) == 2
    assert (
        spark.read.jdbc(database.url, "sys.systables")
        .filter("tablename LIKE 'KEYS%'")
        .isEmpty()
    )


def test_database_options_include_credentials_and_repr_hides_password():
    # The URL and credentials are dummy values.
    database = Database(
        "jdbc:postgresql://db.example/warehouse",
        Credentials("loader", "made-up-secret"),
    )
    assert (
        database.options().items()
        >= {"user": "loader", "password": "made-up-secret"}.items()
    )
    assert "made-up-secret" not in repr(database)
