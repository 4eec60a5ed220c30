"""Helpers for injecting job failures and inspecting the output left on disk."""

import csv
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tillwise.sources import files


@contextmanager
def stopped_before_publishing(name: str) -> Iterator[None]:
    """Inject a failure just before the named output is published, and assert that it is raised."""
    original_create_marker = files.create_marker

    def failing_create_marker(spark, path: str) -> None:
        marker = Path(path)
        if marker.name == "_PUBLISHED" and marker.parent.parent.name == name:
            raise OSError("stopped by the test")
        original_create_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_marker", failing_create_marker)
        with pytest.raises(
            (OSError, StreamingQueryException), match="stopped by the test"
        ):
            yield


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a folder."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_csv_records(folder: str) -> list[dict[str, str]]:
    """Read a folder's CSV files with `csv.DictReader`, asserting that none are in subfolders."""
    csv_paths = sorted(Path(folder).glob("*.csv"))
    assert csv_paths == sorted(Path(folder).rglob("*.csv"))
    records = []
    for path in csv_paths:
        with path.open(newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records
