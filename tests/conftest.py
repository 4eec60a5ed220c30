"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward_shop, tiny_shop
from tests.support.datasets import write_dataset
from tillwise.plans.outputs import OutputPaths
from tillwise.session import build_session
from tillwise.store import Store


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillwise-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples: Path) -> str:
    """Path to a realistic dataset of about 40,000 order lines."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small dataset with edge-case text, ties, hot keys, orphans and extreme values."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_shop.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset of empty tables."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def dataset(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over both non-empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tiny_store(spark: SparkSession) -> Store:
    """A store with eight order lines, small enough to verify every report by hand."""
    return tiny_shop.store(spark)


@pytest.fixture
def outputs(spark: SparkSession, tmp_path: Path) -> OutputPaths:
    return OutputPaths(spark, str(tmp_path / "outputs"))
