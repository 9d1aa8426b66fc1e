import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stockstrata.operators.hot_keys import MIN_ROWS_SETTING
from stockstrata.session import SETTINGS
from stockstrata.sources.lakehouse import Lakehouse
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose any dependence on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_data.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, tmp_path / "the lake", f"test_{uuid.uuid4().hex[:8]}_")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_at_scale(settings):
    """Treat every table as large so that joins and sequence operations use their large-scale code paths."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1, MIN_ROWS_SETTING: 1})
