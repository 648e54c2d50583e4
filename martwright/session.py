"""SparkSession setup and the configuration that the jobs expect."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # AQE skips skew join optimization when the next operator could reuse the join's partitioning. When one
    # material or tree accounts for a third of the rows, the extra shuffle is cheaper.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Streaming state holds every line version seen so far, which does not fit in executor heap memory.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "martwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session for the jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply the runtime defaults and any extra ``settings`` to a session, without overriding values already set."""
    _set_missing_configs(spark, {**RUNTIME_SETTINGS, **(settings or {})})
    return spark


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all executors share this machine's disk."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in threads so their Spark jobs execute concurrently, and return the results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def added_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings within a ``with`` block, without overriding values already set."""
    added_keys = _set_missing_configs(spark, settings)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def _set_missing_configs(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
