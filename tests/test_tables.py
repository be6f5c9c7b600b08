"""Tests for replacing, upserting and compacting Parquet tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from stowline.sources.files import Location
from stowline.sources.tables import APPEND, REPLACE, UPSERT, Commit, CommitLog
from tests.support import make_df, collect_sorted_tuples, write_parquet_file

SCHEMA = "k long, v string"


def list_commit_dirs(table):
    return sorted(path.name for path in Path(table.location.path).glob("commit=*"))


def test_upsert_replaces_all_rows_with_matching_keys(spark, table, either_size):
    target = table("t", SCHEMA, key=["k"])
    target.append(
        make_df(spark, [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "d")], SCHEMA),
        "base",
    )
    target.upsert(make_df(spark, [(1, "new"), (4, "e")], SCHEMA), "first")
    target.upsert(make_df(spark, [(4, "f")], SCHEMA), "second")
    target.upsert(make_df(spark, [(4, "replayed")], SCHEMA), "first")
    target.append(make_df(spark, [(1, "later")], SCHEMA), "more")
    assert collect_sorted_tuples(target.read()) == [
        (1, "later"),
        (1, "new"),
        (2, "c"),
        (2, "c"),
        (3, "d"),
        (4, "f"),
    ]
    assert collect_sorted_tuples(target.read(lambda df: df.filter("k >= 3"))) == [
        (3, "d"),
        (4, "f"),
    ]
    with pytest.raises(ValueError, match="without its key"):
        table("t", SCHEMA).read()


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    target = table("t", SCHEMA)
    target.replace(make_df(spark, [(1, "a")], SCHEMA))
    snapshot_df = target.read()
    target.replace(snapshot_df.selectExpr("k + 1 AS k", "v"))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(target.read()),
    ) == ([(1, "a")], [(2, "a")])


def test_rewrite_does_not_lose_concurrent_append(spark, table):
    target = table("t", SCHEMA)
    target.append(make_df(spark, [(1, "a")], SCHEMA), "first")
    stale_df = target.read()
    table("t", SCHEMA).append(make_df(spark, [(2, "b")], SCHEMA), "meanwhile")
    with pytest.raises(RuntimeError, match="Another writer"):
        target.replace(stale_df)
    target.compact()
    assert collect_sorted_tuples(target.read()) == [(1, "a"), (2, "b")]


def test_run_removes_only_its_own_obsolete_commit_dirs(spark, table):
    df = make_df(spark, [(1, "a")], SCHEMA)
    table("t", SCHEMA).replace(df, "earlier_run")
    target = table("t", SCHEMA)
    for load in "abc":
        target.replace(df, load)
    assert [name.split("-")[-1] for name in list_commit_dirs(target)] == [
        "earlier_run",
        "b",
        "c",
    ]


def test_failed_write_removes_its_commit_dir(spark, table):
    target = table("t", SCHEMA)
    failing_df = spark.range(9, numPartitions=1).selectExpr(
        "id AS k", "if(id = 8, raise_error('broke off'), 'a') AS v"
    )
    with pytest.raises(PySparkException, match="broke off"):
        target.append(failing_df, "load")
    assert list_commit_dirs(target) == target.commits() == []


def test_uncommitted_files_are_ignored_on_read_and_removed_on_replay(
    spark, table, tmp_path
):
    target = table("t", SCHEMA)
    orphan_file = (
        tmp_path / "t" / f"commit={Commit(1, APPEND, 'load')}" / "half.parquet"
    )
    write_parquet_file(orphan_file, [(9, "half")], target.schema)
    assert target.read().isEmpty()
    target.append(make_df(spark, [(1, "a")], SCHEMA), "load")
    assert collect_sorted_tuples(target.read()) == [(1, "a")]
    assert not orphan_file.exists()


def test_upserts_are_compacted_only_when_larger_than_base_data(spark, table):
    small, large = (
        table(name, SCHEMA, key=["k"], compact_every=3) for name in ("small", "large")
    )
    small.replace(make_df(spark, [(0, "a")], SCHEMA).coalesce(1))
    large.replace(spark.range(5000).selectExpr("id AS k", "md5(string(id)) AS v"))
    for target in (small, large):
        for load in "xy":
            target.upsert(make_df(spark, [(0, load)], SCHEMA), load)
    assert (small.commits()[-1].kind, large.commits()[-1].kind) == (REPLACE, UPSERT)
    assert (
        collect_sorted_tuples(small.read())
        == collect_sorted_tuples(large.read().filter("k = 0"))
        == [(0, "y")]
    )


def test_compaction_merges_files_and_keeps_loads_idempotent(spark, table):
    target = table("t", SCHEMA)
    df = make_df(spark, [(1, "a"), (2, "b")], SCHEMA)
    for load in "abc":
        target.append(df, load)
    target.compact()
    target.append(df, "c")
    assert len(target.read().inputFiles()) == 1
    assert target.read().count() == 6
    assert [commit.kind for commit in table("t", SCHEMA).commits()] == [REPLACE]


@pytest.mark.parametrize("load", ["", "../elsewhere", "it's"])
def test_unsafe_load_names_are_rejected(spark, table, load):
    with pytest.raises(ValueError, match="load name"):
        table("t", SCHEMA).append(make_df(spark, [], SCHEMA), load)


def test_commit_log_detects_concurrent_writer(spark, tmp_path):
    first_log, second_log = (
        CommitLog(Location(spark, str(tmp_path))) for _ in range(2)
    )
    assert second_log.commits() == []
    first_log.add(Commit(1, APPEND, "a"))
    with pytest.raises(RuntimeError, match="Another writer"):
        second_log.add(Commit(1, APPEND, "b"))
    assert second_log.commits() == [Commit(1, APPEND, "a")]


def test_commit_log_does_not_relist_its_own_commits(spark, tmp_path, monkeypatch):
    commit_log = CommitLog(Location(spark, str(tmp_path)))
    monkeypatch.setattr(
        Location, "names", lambda _: pytest.fail("The markers were listed")
    )
    for number in range(1, 4):
        commit_log.add(Commit(number, APPEND, f"batch-{number}"))
    assert len(commit_log.commits()) == 3
