"""SparkSession setup and recommended configuration. Job results do not depend on these settings."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete unreferenced checkpoints, which would otherwise accumulate in long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression takes longer than processing a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every batch repeats the same few dozen stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

_settings_lock = threading.RLock()


def build_session(
    app_name: str = "stowline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. spark-submit options and `settings` take precedence over `DEFAULTS`."""
    overrides = list((settings or {}).items())
    # SparkConf exposes spark-submit options only after it is connected to the JVM.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    builder = SparkSession.builder.appName(app_name).config(conf=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. Intended for short blocks.

    Streams started and caches declared within the block retain these settings after it exits.
    """
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
