import os
from pathlib import Path

import pytest

from martwright import build_session
from martwright.sources.scratch import create_scratch_namespace
from tests.dirty_tables import generate_dirty_tables
from tests.support import write_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so test in one with a UTC offset and daylight saving time.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("martwright-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def namespace(spark):
    return create_scratch_namespace(spark, "test")


@pytest.fixture(scope="session")
def landing_folders(spark, data_root, tmp_path_factory):
    """Return landing directories keyed by dataset name: 'dirty', 'empty' and the sample scale factors."""
    return {
        "dirty": write_landing(
            tmp_path_factory.mktemp("dirty"), generate_dirty_tables(seed=1)
        ),
        "empty": write_landing(tmp_path_factory.mktemp("empty"), {}),
        **{scale: str(data_root / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
    }


@pytest.fixture
def data_dir(request, landing_folders):
    """Return the landing directory selected by indirect parametrization."""
    return landing_folders[request.param]
