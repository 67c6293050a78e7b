"""Shared pytest fixtures: the Spark session and the input data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from lyceum.operators.ordered import SPLIT_THRESHOLD
from lyceum.session import build_session
from lyceum.sources.schemas import SCHEMAS
from tests.hostile_data import generate_fuzz_tables
from tests.support import PipelineHarness

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    # Results must not depend on the session time zone, so use one that is far from UTC and has daylight saving time.
    "spark.sql.session.timeZone": "America/St_Johns",
    # Low enough to trigger hot key splitting on the shared inputs.
    SPLIT_THRESHOLD: "200",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("lyceum tests", "local[*]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample inputs at several scale factors."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Return the directory of a dataset with enough learners to evaluate a model."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return (
        PipelineHarness(spark, tmp_path_factory.mktemp("hostile"))
        .deliver(**generate_fuzz_tables())
        .inputs
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return (
        PipelineHarness(spark, tmp_path_factory.mktemp("empty"))
        .deliver(**{name: [] for name in SCHEMAS})
        .inputs
    )


@pytest.fixture
def site(spark, tmp_path) -> PipelineHarness:
    return PipelineHarness(spark, tmp_path)
