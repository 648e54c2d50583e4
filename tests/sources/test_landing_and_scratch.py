import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from martwright import Landing
from martwright.session import RUNTIME_SETTINGS, configure_session
from martwright.sources.landing import register_landing
from martwright.sources.schemas import LANDING_SCHEMAS
from martwright.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize_measured,
    get_checkpoint_dir,
)
from tests.support import collect_sorted, settings


def test_declared_schemas_match_parquet_files_in_folder_and_namespace(
    spark, data_root, namespace
):
    data_dir = str(data_root / "sf0.001")
    register_landing(spark, data_dir, namespace)
    for name in LANDING_SCHEMAS:
        parquet_dtypes = spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes
        assert Landing.in_folder(spark, data_dir).table(name).dtypes == parquet_dtypes
        assert (
            Landing.in_namespace(spark, namespace).table(name).dtypes == parquet_dtypes
        )


def test_register_landing_accepts_relative_path_and_rejects_missing_path(
    spark, data_root, namespace
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        register_landing(spark, str(data_root / "nowhere"), namespace, "bom_links")
    register_landing(
        spark, os.path.relpath(data_root / "sf0.001"), namespace, "bom_links"
    )
    assert not Landing.in_namespace(spark, namespace).table("bom_links").isEmpty()


def test_catalog_table_is_conformed_to_declared_schema(spark, namespace):
    spark.sql(
        f"CREATE VIEW {namespace}.bom_links AS SELECT 4 AS STLAN, 'x' AS extra, 'b' AS STLNR, 'e' AS EQUNR"
    )
    links_df = Landing.in_namespace(spark, namespace).source("EQST")
    assert links_df.columns == ["equnr", "stlnr", "stlan"]
    assert collect_sorted(links_df) == [("e", "b", "4")]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    df, total = materialize_measured(spark.range(10), F.sum("id"))
    assert (df.count(), total) == (10, 45)
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before


def test_cluster_without_shared_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_configure_session_preserves_user_settings(spark):
    with settings(spark, dict.fromkeys(RUNTIME_SETTINGS, "false")):
        assert {configure_session(spark).conf.get(key) for key in RUNTIME_SETTINGS} == {
            "false"
        }
