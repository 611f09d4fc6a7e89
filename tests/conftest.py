"""Shared pytest fixtures for the Spark session and sample extracts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lendmill.ml import training
from lendmill.ml.boosting import BoostingParams
from lendmill.operators.skew import HOT_KEY_ROWS
from lendmill.runtime import get_application_dir, build_session, session_settings
from lendmill.sources.warehouse import Warehouse
from tests.data import write_dirty_extracts, write_extracts

# Test jobs are too short to benefit from the JVM's optimising JIT compiler.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving time, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_extracts() -> str:
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def extracts() -> str:
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_extracts() -> str:
    """Return extracts large enough for meaningful model evaluation on the holdout set."""
    return _get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def rough_extracts(
    small_extracts: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_dirty_extracts(small_extracts, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_extracts(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path: Path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def stored_steps(spark: SparkSession) -> Callable[[], set[Path]]:
    """Return a function that lists the intermediate results written during the test and not yet cleaned up."""
    scratch_dir = Path(get_application_dir(spark).removeprefix("file:"))
    existing_paths = set(scratch_dir.glob("step_*"))
    return lambda: set(scratch_dir.glob("step_*")) - existing_paths


@pytest.fixture
def split_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold so that small inputs exercise the skew-handling code path."""
    with session_settings(spark, {HOT_KEY_ROWS: "20"}):
        yield


@pytest.fixture
def split_skewed_joins(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcasts and lower the AQE thresholds to 1 KB so that small skewed joins are split."""
    skew_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_config):
        yield


@pytest.fixture
def shallow_searches(monkeypatch: pytest.MonkeyPatch) -> None:
    """Restrict hyperparameter searches to small models, which use the same code paths as large ones."""
    sample_params = training.draw_settings
    bounds = (BoostingParams(1, 0.1, max_trees=2), BoostingParams(3, 0.5, max_trees=3))
    monkeypatch.setattr(
        training,
        "draw_settings",
        lambda _, __, count, seed: sample_params(*bounds, count, seed),
    )


@pytest.fixture(params=["whole keys", "split hot keys"])
def either_route(request: pytest.FixtureRequest) -> None:
    if request.param == "split hot keys":
        request.getfixturevalue("split_hot_keys")
