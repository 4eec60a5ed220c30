"""Outputs published at a fixed path for downstream tools.

New files are staged in a hidden folder next to the output, then swapped in with two renames, so a
failed write leaves the existing files intact. The path is briefly absent between the renames, but
never holds a mix of old and new files. The replaced files are retained with the version that
replaced them. Renames are fast and atomic on HDFS and local disks, but not on object stores.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import files
from tillwise.sources.versions import VersionHistory

HISTORY_FOLDER = "_versions"

_INCOMING = "incoming"
_REPLACED = "replaced"


@dataclass(frozen=True)
class FixedPathOutput:
    """An output folder containing exactly the files from the last completed write."""

    spark: SparkSession
    path: str

    @property
    def versions(self) -> VersionHistory:
        """The output's version history."""
        parent, name = posixpath.split(self.path.rstrip("/"))
        return VersionHistory(self.spark, posixpath.join(parent, HISTORY_FOLDER, name))

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a staging path, and swap it into place if the block succeeds."""
        with self.versions.publish() as version_path:
            yield f"{version_path}/{_INCOMING}"
        is_replacement = files.exists(self.spark, self.path)
        if is_replacement:
            files.move(self.spark, self.path, f"{version_path}/{_REPLACED}")
        try:
            files.move(self.spark, f"{version_path}/{_INCOMING}", self.path)
        except BaseException:
            if is_replacement:
                files.move(self.spark, f"{version_path}/{_REPLACED}", self.path)
            raise

    def current(self) -> str:
        """Return the output path, or the staging path if a job was killed between the renames."""
        staging_path = f"{self.versions.current().path}/{_INCOMING}"
        is_mid_swap = not files.exists(self.spark, self.path) and files.exists(
            self.spark, staging_path
        )
        return (
            staging_path if is_mid_swap else files.require_path(self.spark, self.path)
        )

    def is_finished(self) -> bool:
        """Return whether the latest write attempt succeeded, including the swap."""
        return (
            self.versions.is_finished()
            and files.exists(self.spark, self.path)
            and not files.exists(
                self.spark, f"{self.versions.current().path}/{_INCOMING}"
            )
        )


def publish_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a fixed-path output with the rows as plain Parquet files and read them back."""
    spark = rows.sparkSession
    with FixedPathOutput(spark, path).publish() as staging_path:
        rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(path)
