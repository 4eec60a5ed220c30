"""Directory fixtures for the streaming tests."""

from pathlib import Path

import pytest


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    """Create an empty source directory for incoming Parquet files."""
    path = tmp_path / "inbox.parquet"
    path.mkdir()
    return path


@pytest.fixture
def folder(tmp_path: Path) -> str:
    """Return the directory for a streaming job's tables and checkpoint."""
    return str(tmp_path / "job")
