"""Tests for session configuration, the shared scratch directory and DataFrame staging."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from stowline.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    get_shared_folder,
    staged,
)
from stowline.session import preferring
from tests.support import settings


def test_spark_submit_config_overrides_defaults():
    submit_args = "--master local --conf spark.ui.enabled=false --conf spark.sql.session.timeZone=Asia/Tokyo pyspark-shell"
    script = "from stowline.session import build_session; print(build_session().conf.get('spark.sql.session.timeZone'))"
    environment = os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args}
    repo_root = Path(__file__).parents[1]
    output = subprocess.check_output(
        [sys.executable, "-c", script],
        cwd=repo_root,
        env=environment,
        text=True,
        timeout=300,
    )
    assert output.split()[-1] == "Asia/Tokyo"


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get(CHECKPOINT_SETTING) + "/")


def test_raises_on_cluster_without_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_staged_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(77)
    with pytest.raises(ZeroDivisionError), staged(df):
        assert df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk


def test_preferred_settings_are_temporary_and_do_not_override_session_config(spark):
    with settings(spark, {"spark.test.own": "session"}):
        with preferring(
            spark, {"spark.test.own": "library", "spark.test.unset": "library"}
        ):
            assert (
                spark.conf.get("spark.test.own"),
                spark.conf.get("spark.test.unset"),
            ) == ("session", "library")
        assert (
            spark.conf.get("spark.test.own"),
            spark.conf.get("spark.test.unset", None),
        ) == ("session", None)
