"""Per-batch lookup of up-to-date product volumes that avoids a full table scan on every batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stowline.operators.lookup import build_key_pushdown_filter
from stowline.plans.volumes import get_current_versions
from stowline.scratch import new_scratch_path
from stowline.sources.database import DatabaseTable
from stowline.sources.files import Location, get_source_fingerprint

# A database table, or a function that reads the table's current state. A DataFrame would reuse a stale file listing.
# The table has nm_id and vol, plus version_ts if it stores multiple versions per product.
VolumeSource = DatabaseTable | Callable[[], DataFrame]

# Parquet skips pages using min/max key statistics, so looking up a product reads at most this many rows.
ROWS_PER_PAGE = 256


class VolumeLookup:
    """Per-job reader for the volume table.

    A batch's product keys are always pushed down to the source, and source files are listed on every batch.
    Once two consecutive batches see the same files, the current versions are cached in a copy sorted by product.
    Batches then read only the pages of that copy that contain their products, until the source files change.
    """

    def __init__(self, source: VolumeSource):
        self._source = source
        self._state: tuple | None = None
        self._copy: tuple[Location, DataFrame] | None = None

    def versions_for(self, staged_df: DataFrame) -> DataFrame:
        """Return volume rows that include at least the current version of each product in `staged_df`."""
        if isinstance(self._source, DatabaseTable):
            return self._source.read_matching(staged_df, "nm_id")
        return self._table().filter(build_key_pushdown_filter(staged_df, "nm_id"))

    def _table(self) -> DataFrame:
        versions_df = self._source()
        previous_fingerprint, self._state = self._state, get_source_fingerprint(
            versions_df
        )
        if self._state is not None and self._state == previous_fingerprint:
            self._copy = self._copy or _write_sorted_copy(
                get_current_versions(versions_df).select("nm_id", "vol")
            )
            return self._copy[1]
        if self._copy:
            self._copy[0].remove()
            self._copy = None
        return versions_df


def _write_sorted_copy(current_df: DataFrame) -> tuple[Location, DataFrame]:
    spark = current_df.sparkSession
    scratch_path = new_scratch_path(spark)
    current_df.sort("nm_id").write.option(
        "parquet.page.row.count.limit", ROWS_PER_PAGE
    ).parquet(scratch_path)
    return Location(spark, scratch_path), spark.read.schema(current_df.schema).parquet(
        scratch_path
    )
