"""Find superseded versions that new readers no longer use and that can be deleted."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from tillwise.plans.outputs import OutputPaths
from tillwise.sources import files
from tillwise.sources.fixed_folders import HISTORY_FOLDER
from tillwise.sources.versions import VersionHistory
from tillwise.streaming.job import CHECKPOINT_FOLDER


def list_superseded_folders(outputs: OutputPaths) -> list[str]:
    """List the folders of all superseded versions, including those of the current store's tables.

    Retention cannot be age-based: an upserted table may depend on a full snapshot of any age.
    """
    spark = outputs.spark
    store_paths = [
        version.path for version in VersionHistory(spark, outputs.store_folder).live()
    ]
    return sorted(
        path
        for root in (outputs.folder, *store_paths)
        for path in _iter_superseded_folders(spark, root)
    )


def _iter_superseded_folders(spark: SparkSession, folder: str) -> Iterator[str]:
    versions = VersionHistory(spark, folder)
    if versions.started():
        yield from (version.path for version in versions.superseded())
    else:
        fixed_folders = files.list_child_names(spark, f"{folder}/{HISTORY_FOLDER}")
        for name in set(files.list_child_names(spark, folder)) - {
            CHECKPOINT_FOLDER,
            *fixed_folders,
        }:
            yield from _iter_superseded_folders(spark, f"{folder}/{name}")
