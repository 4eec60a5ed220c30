"""Versioned outputs for atomic overwrites on plain file systems.

Overwriting a folder in place deletes the old data before the new data exists. Instead, each write
goes to a new numbered subfolder and commits by creating a marker file. Readers see only committed
versions, so a failed job changes nothing, and a job can read a table while writing a new version.

Each output supports one writer at a time. Superseded versions are listed but never deleted here,
since only the operator knows when their last readers have finished.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillwise.errors import MissingDataError
from tillwise.sources import files

# Marks a version as an incremental change set rather than a full snapshot.
CHANGES_TAG = "changes"

# Marks a compacted change set: ``since12`` supersedes all earlier ones from version 12 onward.
SINCE_TAG = "since"

_STARTED = "_STARTED"
_PUBLISHED = "_PUBLISHED"
_VERSION_NAME = re.compile(r"v(\d+)((?:-\w+)*)")


@dataclass(frozen=True)
class Version:
    """A numbered version folder with tags encoded in its name, e.g. ``v00000002-changes``."""

    path: str
    number: int
    tags: tuple[str, ...]

    def numbered_tag(self, prefix: str, default: int | None = None) -> int | None:
        """Return the numeric suffix of the tag with the given prefix, e.g. 7 for ``batch7``."""
        values = (
            int(tag.removeprefix(prefix)) for tag in self.tags if tag.startswith(prefix)
        )
        return next(values, default)


@dataclass(frozen=True)
class VersionHistory:
    """The version history of an output folder."""

    spark: SparkSession
    folder: str

    def begin(self, *tags: str) -> Version:
        """Reserve the next version. Readers ignore it, and the output counts as unfinished."""
        number = max((version.number for version in self.started()), default=0) + 1
        path = f"{self.folder}/" + "-".join([f"v{number:08d}", *tags])
        files.create_marker(self.spark, f"{path}/{_STARTED}")
        return Version(path, number, tags)

    @contextmanager
    def publish(self, *tags: str) -> Iterator[str]:
        """Yield the path of a new version, and publish it if the block succeeds."""
        version = self.begin(*tags)
        yield version.path
        files.create_marker(self.spark, f"{version.path}/{_PUBLISHED}")

    def published(self) -> Iterator[Version]:
        """Iterate over the published versions, newest first."""
        return filter(self._is_published, self.started())

    def current(self) -> Version:
        """Return the latest published version."""
        for version in self.published():
            return version
        raise MissingDataError(f"No finished output in {self.folder}")

    def live(self) -> list[Version]:
        """Return the versions that make up the output, newest first, back to the last snapshot."""
        live_versions, covered_from = [], math.inf
        for version in self.started():
            if version.number < covered_from and self._is_published(version):
                live_versions.append(version)
                if CHANGES_TAG not in version.tags:
                    break
                covered_from = version.numbered_tag(SINCE_TAG, version.number)
        return live_versions

    def superseded(self) -> list[Version]:
        """Return replaced and abandoned versions, excluding any that may still be in progress."""
        live_versions = set(self.live())
        latest_number = max((version.number for version in live_versions), default=0)
        return [
            v
            for v in self.started()
            if v.number < latest_number and v not in live_versions
        ]

    def is_finished(self) -> bool:
        """Return whether the output has been written and the latest write attempt succeeded."""
        return any(self._is_published(version) for version in self.started()[:1])

    def started(self) -> list[Version]:
        """Return all versions, published or not, newest first."""
        matches = map(
            _VERSION_NAME.fullmatch, files.list_child_names(self.spark, self.folder)
        )
        versions = [
            Version(
                f"{self.folder}/{match[0]}",
                int(match[1]),
                tuple(match[2].split("-")[1:]),
            )
            for match in matches
            if match
        ]
        return sorted(versions, key=lambda version: version.number, reverse=True)

    def _is_published(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.path}/{_PUBLISHED}")
