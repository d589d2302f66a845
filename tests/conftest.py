"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from shiftloom import retries
from shiftloom.operators.chunks import MIN_CHUNK_ROWS_SETTING
from shiftloom.session import build_session
from shiftloom.storage.folders import Folder
from tests.support.datasets import Dataset
from tests.support.odd_plant import write_edge_case_plant


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="made-up",
        help="inputs of the query tests, with commas: made-up, empty, or a folder like sf0.01",
    )
    parser.addoption(
        "--plant-seed", type=int, default=7, help="seed of the made-up plant"
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        names = metafunc.config.getoption("datasets").split(",")
        metafunc.parametrize("dataset", names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone. This one has a DST gap within the synthetic data.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("shiftloom-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def waits(monkeypatch):
    """Record retry delays, in seconds, instead of sleeping."""
    delays = []
    monkeypatch.setattr(retries, "sleep", delays.append)
    return delays


@pytest.fixture
def folder(spark, tmp_path):
    """Return a temporary folder for job output."""
    return Folder(spark, str(tmp_path / "job"))


@pytest.fixture
def inputs(spark, tmp_path):
    """Create empty input tables for a test to populate."""
    return Dataset.create(spark, tmp_path / "inputs")


@pytest.fixture(scope="session")
def odd_plant(spark, tmp_path_factory, pytestconfig):
    tables = Dataset.create(spark, tmp_path_factory.mktemp("odd_plant"))
    return write_edge_case_plant(tables, pytestconfig.getoption("plant_seed"))


@pytest.fixture(scope="session")
def sample(spark):
    return Dataset(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="module")
def dataset(request, spark, tmp_path_factory):
    """Return the query tests' dataset. The synthetic plant data is split into many small chunks."""
    if request.param == "made-up":
        session = spark.newSession()
        session.conf.set(MIN_CHUNK_ROWS_SETTING, 20)
        return Dataset(session, request.getfixturevalue("odd_plant").path)
    if request.param == "empty":
        return Dataset.create(spark, tmp_path_factory.mktemp("empty"))
    return Dataset(spark, Path(os.environ["TEST_DATA_DIR"]) / request.param)
