"""Tests for the physical plan properties that job performance depends on at scale."""

import re

import pytest

from stowline.operators.conform import get_accepted_rows
from stowline.plans.items import clean_messages
from stowline.queries.registry import get_all_queries
from stowline.sources.datasets import read_dataset
from tests.support import physical_plan, settings

REPORTS = [
    name
    for name, query in get_all_queries().items()
    if query.__module__.rsplit(".", 1)[1] in ("feed_health", "reports", "volumes")
]


@pytest.fixture
def plan_of(spark, data_dirs):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: physical_plan(
            get_all_queries()[name](spark, data_dirs["small"])
        )


def test_payload_is_parsed_once_for_all_field_checks(spark, data_dirs):
    plan = physical_plan(
        get_accepted_rows(
            clean_messages(read_dataset(spark, data_dirs["small"], "item_topic"))
        )
    )
    assert len(re.findall(r"cast\(msg_value#\d+ as string\)", plan)) == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("name", ["enrich_pipeline", "self_match_pipeline"])
def test_lookup_uses_broadcast_join_without_shuffling_batch(plan_of, name):
    plan_above_batch_scan = plan_of(name).split("FileScan")[0]
    assert "BroadcastHashJoin" in plan_above_batch_scan
    assert "Exchange" not in plan_above_batch_scan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_single_partition_stages(
    plan_of, name
):
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan_of(name))


def test_field_profile_does_not_cast_numbers_to_strings_or_shuffle_field_names(plan_of):
    plan = plan_of("field_profile")
    assert set(re.findall(r"cast\((\w+)#[.\w]+ as string\)", plan)) == {"msg_value"}
    assert not re.search("Exchange.*field_name", plan)
    assert plan.count("FileScan") == plan.count("jsonObjectKeys") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "msg_value" not in plan_of("offset_gaps")
    occupancy_plan = plan_of("place_occupancy")
    assert "ext_ids" not in occupancy_plan
    assert "Not(EqualTo(shk_id,0))" in occupancy_plan
