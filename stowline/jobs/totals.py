"""Maintain aggregate tables incrementally, without rereading their source rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.schemas import DATE, DOUBLE, LONG, TIME, columns
from stowline.scratch import staged
from stowline.sources.folders import Folder

SUPPLIER_DAY_KEY = ("supplier_id", "event_date")
SUPPLIER_DAY = columns(
    supplier_id=LONG,
    event_date=DATE,
    row_count=LONG,
    surplus_rows=LONG,
    excise_rows=LONG,
    total_volume=DOUBLE,
    last_dt=TIME,
)


def merge_increment(
    totals: Folder,
    increment_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    load_id: str,
) -> None:
    """Merge an increment with the same schema into `totals` once per `load_id`, touching only affected partitions.

    `combine` aggregates to one row per group and must give the same result in a single pass as over partial aggregates.
    A group must not span partitions.
    """
    totals.prepare()
    if not totals.has(load_id):
        with staged(combine(increment_df)) as partial_df:
            affected_partitions = totals.partitions_of(partial_df)
            totals.rewrite(
                combine(totals.read(affected_partitions).unionByName(partial_df)),
                affected_partitions,
                load_id,
            )


def supplier_days_folder(spark: SparkSession, path: str) -> Folder:
    """Return the daily supplier summary folder, partitioned by week."""
    return Folder(spark, path, SUPPLIER_DAY, week=F.trunc("event_date", "week"))


def add_to_supplier_days(summary: Folder, loads_df: DataFrame, load_id: str) -> None:
    """Merge newly loaded rows into the daily supplier summary. Late-arriving rows count towards their event date."""
    increment_df = loads_df.selectExpr(
        "supplier_id",
        "date(dt) AS event_date",
        "1 AS row_count",
        "int(is_surplus = 1) AS surplus_rows",
        "int(has_excise = 1) AS excise_rows",
        "volume_sm AS total_volume",
        "dt AS last_dt",
    )
    merge_increment(summary, increment_df, _combine_supplier_days, load_id)


def _combine_supplier_days(rows: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("row_count", "surplus_rows", "excise_rows", "total_volume")
    ]
    return rows.groupBy(*SUPPLIER_DAY_KEY).agg(
        *sum_exprs, F.max("last_dt").alias("last_dt")
    )
