"""Shared fixtures for the job tests."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import tiny_shop
from tillwise.sources.dataset import read_store
from tillwise.store import Store


@pytest.fixture
def export(tmp_path_factory: pytest.TempPathFactory) -> Callable[[list[str]], str]:
    """Return a function that writes a CSV export to a new directory and returns that directory."""

    def write_export(lines: list[str]) -> str:
        export_dir: Path = tmp_path_factory.mktemp("exports")
        (export_dir / "sales.csv").write_text(tiny_shop.csv_text(lines))
        return str(export_dir)

    return write_export


@pytest.fixture
def awkward_store(spark: SparkSession, awkward: str) -> Store:
    return read_store(spark, awkward)
