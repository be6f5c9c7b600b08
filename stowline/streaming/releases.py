"""Blue-green releases: reprocess a feed alongside its existing output and switch readers over once it is complete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.schemas import MESSAGE_ID, REJECTED_MESSAGE, TRACED_ITEM_LOAD
from stowline.scratch import materialize
from stowline.sources.files import Location
from stowline.sources.tables import Table


class Releases:
    """Manages the main job's outputs under `root`, one per checkpoint version, and tracks which is published."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._published = Location(spark, root) / "_published"

    def destination(self, version: str) -> Table:
        """Return the destination table for `version`."""
        return Table(self.spark, f"{self.root}/{version}/loads", TRACED_ITEM_LOAD)

    def rejects(self, version: str) -> Table:
        """Return the rejected messages table for `version`."""
        return Table(self.spark, f"{self.root}/{version}/rejects", REJECTED_MESSAGE)

    def current_version(self) -> str | None:
        """Return the most recently published version, or None if there is none."""
        markers = self._published.names()
        return markers[-1].split("-", 1)[1] if markers else None

    def read(self) -> DataFrame:
        """Read the published version's destination table."""
        if (version := self.current_version()) is None:
            raise LookupError(f"No version of {self.root} has been published")
        return self.destination(version).read()

    def publish(self, version: str) -> None:
        """Switch readers to `version` without validating it."""
        (self._published / f"{len(self._published.names()):08d}-{version}").create()

    def promote(self, version: str) -> DataFrame:
        """Publish `version` if it contains every currently published message. Return the `compare_outputs` result."""
        comparison_df = materialize(
            compare_outputs(self.read(), self.destination(version).read())
        )
        if missing_count := comparison_df.agg(F.sum("missing_rows")).first()[0]:
            raise RuntimeError(
                f"{version} lacks {missing_count} rows of {self.current_version()} and stays unpublished"
            )
        self.publish(version)
        return comparison_df


def compare_outputs(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare row counts and total volume per event date, counting changed volumes and rows missing from `new_df`."""

    def select_volume(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            *MESSAGE_ID.names, "date(dt) AS event_date", f"volume_sm AS {alias}"
        )

    return (
        select_volume(old_df, "old")
        .join(select_volume(new_df, "new"), [*MESSAGE_ID.names, "event_date"], "full")
        .groupBy("event_date")
        .agg(
            F.count("old").alias("rows_old"),
            F.count("new").alias("rows_new"),
            F.sum("old").alias("volume_old"),
            F.sum("new").alias("volume_new"),
            F.count_if(F.col("old") != F.col("new")).alias("changed_rows"),
            F.count_if(F.isnull("new")).alias("missing_rows"),
        )
    )
