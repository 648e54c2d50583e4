"""Scratch space on shared storage that is accessible to all executors.

Data is written to a per-application subdirectory of ``spark.checkpoint.dir``, so
intermediate results survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from threading import Lock
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from martwright.session import added_settings, runs_on_one_machine
from martwright.sources.tables import create_namespace

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, a finished job's shuffle files stay on the executors until garbage collection triggers cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CHECKPOINT_DIR_LOCK = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _CHECKPOINT_DIR_LOCK:
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None or urlsplit(configured_dir).path not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not runs_on_one_machine(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{_unique_name(prefix)}"


def create_scratch_namespace(spark: SparkSession, prefix: str) -> str:
    """Create an empty catalog namespace whose tables are stored under the checkpoint directory."""
    name = _unique_name(prefix)
    create_namespace(spark, name, f"{get_checkpoint_dir(spark)}/{name}")
    return name


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint to avoid recomputation and truncate lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_measured(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and evaluate one aggregate over them in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, measure.alias("measure")))
    return materialized, observation.get["measure"]


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    This truncates lineage like a checkpoint, and suits large results thanks to compression and column
    pruning. Spark removes the upstream shuffle files as soon as the write completes.
    """
    path = new_scratch_path(rows.sparkSession, "stash")
    with added_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
