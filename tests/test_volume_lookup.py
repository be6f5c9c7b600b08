"""Tests for per-batch lookups against the volume table."""

import os

from stowline.operators.lookup import build_key_pushdown_filter
from stowline.plans.volumes import build_volume_lookup_table
from stowline.schemas import PRODUCT_VOLUME, VOLUME_VERSION
from stowline.sources.files import get_source_fingerprint
from stowline.streaming.volumes import ROWS_PER_PAGE, VolumeLookup
from tests.support import (
    at,
    make_df,
    count_scanned_rows,
    collect_sorted_tuples,
    values,
    write_parquet_file,
)


def test_later_batches_scan_at_most_one_page_per_product(spark, tmp_path):
    versions = [
        (product * 7919 % 50_000, float(age), at(-age))
        for age in range(4)
        for product in range(50_000)
    ]
    write_parquet_file(tmp_path / "volumes" / "all.parquet", versions, VOLUME_VERSION)
    lookup = VolumeLookup(lambda: spark.read.parquet(str(tmp_path / "volumes")))
    batch_df = make_df(
        spark, [(5,), (5,), (25_000,), (49_000,), (60_000,)], "nm_id long"
    )
    first_df, *later_dfs = (lookup.versions_for(batch_df) for _ in range(3))
    for later_df in later_dfs:
        assert count_scanned_rows(later_df) <= 3 * ROWS_PER_PAGE
        assert collect_sorted_tuples(build_volume_lookup_table(later_df)) == [
            (5, 0.0),
            (25_000, 0.0),
            (49_000, 0.0),
        ]
    assert collect_sorted_tuples(
        build_volume_lookup_table(first_df)
    ) == collect_sorted_tuples(build_volume_lookup_table(later_df))


def test_next_batch_reads_added_or_overwritten_files(spark, tmp_path):
    path = tmp_path / "odd name+" / "first.parquet"
    lookup = VolumeLookup(lambda: spark.read.parquet(str(path.parent)))
    batch_df = make_df(spark, [(1,), (2,)], "nm_id long")
    write_parquet_file(path, [(1, 1.0)], PRODUCT_VOLUME)
    os.utime(path, (1, 1))
    assert [values(lookup.versions_for(batch_df), "vol") for _ in range(2)] == [
        [1.0]
    ] * 2
    write_parquet_file(path, [(1, 2.0)], PRODUCT_VOLUME)
    assert [values(lookup.versions_for(batch_df), "vol") for _ in range(2)] == [
        [2.0]
    ] * 2
    write_parquet_file(path.with_name("second.parquet"), [(2, 3.0)], PRODUCT_VOLUME)
    assert values(lookup.versions_for(batch_df), "vol") == [2.0, 3.0]


def test_source_fingerprint_requires_file_only_sources_and_reflects_filters(
    spark, tmp_path
):
    write_parquet_file(tmp_path / "volumes.parquet", [(1, 1.0)], PRODUCT_VOLUME)
    parquet_df = spark.read.parquet(str(tmp_path))
    assert (
        get_source_fingerprint(
            parquet_df.union(make_df(spark, [(2, 2.0)], PRODUCT_VOLUME))
        )
        is None
    )
    assert get_source_fingerprint(parquet_df) != get_source_fingerprint(
        parquet_df.filter("vol > 5")
    )


def test_pushdown_filter_covers_many_keys_with_ranges_that_exclude_gaps(spark):
    keys = [-(2**63), *range(-5, 5), *range(10**18, 10**18 + 10), 2**63 - 1]
    condition = build_key_pushdown_filter(
        make_df(spark, [(None,), *zip(keys)], "k long"), "k", max_listed=5
    )
    assert (
        values(make_df(spark, zip([*keys, 5, 10**17]), "k long").filter(condition), "k")
        == keys
    )
