"""Parquet tables for jobs that need upserts or atomic writes. Other jobs use a plain `Folder`.

Spark writes each load to its own directory, which becomes visible only once an empty commit marker exists for it:

    <path>/commit=00000007-append-<load>/...parquet
    <path>/_commits/00000007-append-<load>

A retried load overwrites any partial output left by a killed process. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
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

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"

# Above this many directories, file listing slows down every read, no matter how small the changes are.
_MAX_CHANGE_FOLDERS = 1000


class Commit(NamedTuple):
    """A single write in a table's commit log."""

    number: int
    kind: str
    load: str

    def __str__(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.load}"

    @classmethod
    def parse(cls, marker_name: str) -> "Commit":
        """Parse a commit from its marker file name."""
        number, kind, load_name = marker_name.split("-", 2)
        return cls(int(number), kind, load_name)


class CommitLog:
    """A table's commit log, stored as marker files.

    A long-running job creates too many markers to list on every batch. Each marker is therefore indexed by commit
    number and by load name, and the directory is listed again only when an unknown commit number appears.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        self._live: list[Commit] = []

    def commits(self) -> Sequence[Commit]:
        """Return the active commits, oldest first: the latest replace and all commits after it."""
        if (self._folder / f"{self._next_number():08d}").exists():
            self._live = []
            for name in self._folder.names():
                if "-" in name:
                    self._remember(Commit.parse(name))
        return self._live

    def following(self, kind: str, load_name: str) -> Commit:
        """Build the next commit without recording it."""
        self.commits()
        return Commit(self._next_number(), kind, load_name)

    def find(self, load_name: str) -> list[Commit]:
        """Look up the completed commit for `load_name` in the full history. Return an empty list if there is none."""
        attempts = (self._folder / f"loads/{load_name}").names()
        return [
            Commit.parse(name) for name in attempts if (self._folder / name).exists()
        ]

    def add(self, commit: Commit) -> None:
        """Record `commit` as complete. Raise if it is not the next in sequence."""
        if commit != self.following(commit.kind, commit.load):
            raise RuntimeError(
                f"Another writer changed {self._folder.path}; the load {commit.load} was not committed"
            )
        for name in (
            f"{commit.number:08d}",
            f"loads/{commit.load}/{commit}",
            str(commit),
        ):
            if not (self._folder / name).exists():
                (self._folder / name).create()
        self._remember(commit)

    def _next_number(self) -> int:
        return self._live[-1].number + 1 if self._live else 1

    def _remember(self, commit: Commit) -> None:
        if commit.kind == REPLACE:
            self._live = []
        self._live.append(commit)


class Table(Sink):
    """A Parquet table at `path`.

    `key` is required only for upserts. Every `compact_every` commits, an upsert checks whether the delta files
    have outgrown the base data and, if so, compacts the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        compact_every: int = 32,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema
        self.key = list(key)
        self.compact_every = compact_every
        self._markers = CommitLog(self.location / "_commits")
        self._written: list[Commit] = []
        self._read_up_to: int | None = None

    def address(self) -> str:
        """Return the fully qualified path that uniquely identifies this table."""
        return self.location.qualified()

    def commits(self) -> Sequence[Commit]:
        """Return the active commits, oldest first: the latest replace and all commits after it."""
        return self._markers.commits()

    def has(self, load_name: str) -> bool:
        """Return whether `load_name` has been committed."""
        return bool(self._markers.find(load_name))

    def prepare(self) -> None:
        """Raise if the stored files don't match `schema`. An empty table needs no initialization."""
        latest = self.commits()[-1:]
        if latest and latest != self._written[-1:]:
            validate_schema(
                self.schema,
                self.spark.read.parquet(self._folder(*latest)).schema,
                self.location.path,
            )

    def append(self, df: DataFrame, load_name: str) -> None:
        """Append `df` without reading or rewriting existing rows."""
        self._commit(df, APPEND, load_name)

    def replace(self, df: DataFrame, load_name: str | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from this table.

        Raises if another writer has committed since the last `read`, as its rows would be lost.
        """
        self._commit(df, REPLACE, load_name or uuid.uuid4().hex)
        self._remove_own_outdated_folders()

    def upsert(self, df: DataFrame, load_name: str) -> None:
        """Upsert `df`, replacing all existing rows with matching keys.

        Only the changes are written, so the cost is independent of table size. Keys must not be null.
        """
        if not self.key:
            raise ValueError(f"{self.location.path} has no key to upsert by")
        self._commit(df, UPSERT, load_name)
        if self._changes_have_outgrown_rest():
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single directory of evenly sized files."""
        self.replace(self.read().hint("rebalance"))

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes.

        `key_filter` may filter on key columns. It is applied before upserts are merged, so only the
        selected keys are shuffled.
        """
        active_commits = self.commits()
        self._read_up_to = active_commits[-1].number if active_commits else 0
        if not active_commits:
            return create_empty_df(self.spark, self.schema)
        df = key_filter(self._scan(active_commits))
        if upsert_commits := [
            commit for commit in active_commits[1:] if commit.kind == UPSERT
        ]:
            if not self.key:
                raise ValueError(
                    f"{self.location.path} holds upserts and can't be read without its key"
                )
            upserts_df = self._scan(upsert_commits)
            latest_df = (
                key_filter(upserts_df)
                .groupBy(*self.key)
                .agg(F.max("_number").alias("_newest"))
            )
            df = lookup_join(
                df, latest_df, self.key, at_most=upserts_df.count()
            ).filter("_number >= coalesce(_newest, 0)")
        return align_to_sink_schema(self, df)

    def read_load(self, load_name: str) -> DataFrame:
        """Return the rows added by one append, or an empty DataFrame if it was never committed."""
        commits = self._markers.find(load_name)
        return (
            align_to_sink_schema(self, self._scan(commits))
            if commits
            else create_empty_df(self.spark, self.schema)
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self.location.path}/commit={commit}"

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by `commits`, adding the commit number as `_number`."""
        return (
            self.spark.read.schema(columns(self.schema, commit=TEXT))
            .option("basePath", self.location.path)
            .parquet(*[self._folder(commit) for commit in commits])
            .withColumn("_number", F.expr("int(substring_index(`commit`, '-', 1))"))
        )

    def _commit(self, df: DataFrame, kind: str, load_name: str) -> None:
        validate_schema(df.schema, self.schema, self.location.path)
        validate_load_name(load_name)
        if self.has(load_name):
            return
        self.prepare()
        commit = self._markers.following(kind, load_name)
        follows_last_read = self._read_up_to == commit.number - 1
        if kind == REPLACE and self._read_up_to is not None and not follows_last_read:
            raise RuntimeError(
                f"Another writer changed {self.location.path} since it was read; it was not replaced"
            )
        try:
            df.write.mode("overwrite").parquet(self._folder(commit))
        except Exception:
            Location(self.spark, self._folder(commit)).remove()
            raise
        self._markers.add(commit)
        self._written.append(commit)
        if follows_last_read:
            self._read_up_to = commit.number

    def _changes_have_outgrown_rest(self) -> bool:
        active_commits = self.commits()
        if len(active_commits) % self.compact_every:
            return False
        base_size, *delta_sizes = [
            Location(self.spark, self._folder(commit)).size()
            for commit in active_commits
        ]
        return sum(delta_sizes) > base_size or len(delta_sizes) > _MAX_CHANGE_FOLDERS

    def _remove_own_outdated_folders(self) -> None:
        """Delete this writer's obsolete data to limit disk usage, retaining one prior snapshot for active readers."""
        replace_numbers = [
            commit.number for commit in self._written if commit.kind == REPLACE
        ]
        while (
            len(replace_numbers) > 1 and self._written[0].number < replace_numbers[-2]
        ):
            Location(self.spark, self._folder(self._written.pop(0))).remove()
