"""Versioned Parquet tables that support overwrite, upsert by key and exactly-once append.

An upsert or append writes only its own rows, as a change set. Once enough change sets accumulate at
one level, they are compacted into one at the next level. Write amplification and the number of
folders a reader opens therefore grow only logarithmically with the number of writes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year
from pyspark.sql.types import StructType

from tillwise import schemas
from tillwise.errors import MissingDataError
from tillwise.key_filter import anti_join
from tillwise.sources.versions import CHANGES_TAG, SINCE_TAG, Version, VersionHistory
from tillwise.workspace import staged

CHANGE_SETS_PER_COMPACTION = 8

_BATCH_TAG = "batch"
_LEVEL_TAG = "level"
_YEAR_PARTITION_SCHEMA = schemas.schema(year=schemas.INT)
_CHANGE_METADATA_SCHEMA = schemas.schema(
    _removed=schemas.BOOLEAN, _change_set=schemas.INT
)


@dataclass(frozen=True)
class Table:
    """A merge-on-read table consisting of its latest full snapshot and subsequent change sets.

    Reads apply the change sets with an anti-join that avoids shuffling the unchanged rows.
    Only `replace` and `compact` rewrite the full snapshot.

    Attributes:
        key: Upsert key columns. Several rows may share a key.
        dated_by: A date column. Snapshots are partitioned by its year and sorted by it, so date
            range reads benefit from partition pruning and data skipping on Parquet statistics.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    merge_every: int = CHANGE_SETS_PER_COMPACTION

    @property
    def versions(self) -> VersionHistory:
        """The table's version history."""
        return VersionHistory(self.spark, self.folder)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return any(self.versions.published())

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to an inclusive date range.

        Later writes do not affect the returned DataFrame.
        """
        live_versions = self.versions.live()
        if not live_versions:
            raise MissingDataError(f"No finished table in {self.folder}")
        *change_sets, snapshot = live_versions
        df = self._read_years(snapshot, start, end)
        if change_sets:
            changes = self._read_changes(change_sets)
            unchanged = anti_join(df, changes.select(*self.key))
            upserted = self._latest_changes(change_sets).filter(~col("_removed"))
            df = unchanged.unionByName(upserted.select(df.columns))
        df = df.filter(col(self.dated_by) >= start) if start else df
        return df.filter(col(self.dated_by) <= end) if end else df

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""
        return (
            self.read()
            if self.exists()
            else _read_versions(self.spark, [], self.schema)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with the DataFrame."""
        self._publish_full(df.to(self.schema))

    def upsert(
        self,
        df: DataFrame,
        remove_if: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert by key, replacing all stored rows that match. Empty input writes no change set.

        Args:
            remove_if: Marks input rows as tombstones, which only delete the rows with their key.
            batch_id: Identifies the input batch. A replay of the latest batch is skipped.
        """
        latest_version = next(self.versions.published(), None)
        is_tombstone = lit(False) if remove_if is None else remove_if
        if latest_version is None:
            self._publish_full(df.to(self.schema).filter(~is_tombstone), batch_id)
        elif not _contains_batch(latest_version, batch_id):
            metadata = {
                "_removed": is_tombstone,
                "_change_set": lit(latest_version.number + 1),
            }
            # Stage the input: it may be expensive, or a micro-batch to be evaluated exactly once.
            with staged(
                self.spark, df.to(self.schema).withColumns(metadata)
            ) as changes:
                _publish_changes(self.versions, changes, batch_id)
            _compact_change_sets(self.versions, self.merge_every, self._latest_changes)

    def compact(self) -> None:
        """Compact the change sets, if any, into a new full snapshot."""
        latest_version = self.versions.current()
        if CHANGES_TAG in latest_version.tags:
            self._publish_full(self.read(), latest_version.numbered_tag(_BATCH_TAG))

    def _read_years(
        self, snapshot: Version, start: date | None, end: date | None
    ) -> DataFrame:
        if not (start or end):
            return _read_versions(self.spark, [snapshot], self.schema)
        df = self.spark.read.schema(
            StructType([*self.schema, *_YEAR_PARTITION_SCHEMA])
        ).parquet(snapshot.path)
        partition_filter = col("year").between(
            (start or date.min).year, (end or date.max).year
        )
        return df.filter(partition_filter).drop("year")

    def _read_changes(self, change_sets: list[Version]) -> DataFrame:
        return _read_versions(
            self.spark,
            change_sets,
            StructType([*self.schema, *_CHANGE_METADATA_SCHEMA]),
        )

    def _latest_changes(self, change_sets: list[Version]) -> DataFrame:
        """Return each key's rows from the latest change set containing that key."""
        changes = self._read_changes(change_sets)
        if len(change_sets) == 1:
            return changes
        latest_per_key = changes.groupBy(*self.key).agg(
            F.max("_change_set").alias("_change_set")
        )
        return changes.join(latest_per_key, latest_per_key.columns, "left_semi")

    def _publish_full(self, df: DataFrame, batch_id: int | None = None) -> None:
        writer = df.write
        if self.dated_by:
            with_year = df.withColumn("year", year(self.dated_by))
            writer = with_year.sortWithinPartitions(
                "year", self.dated_by
            ).write.partitionBy("year")
        with self.versions.publish(*_batch_tags(batch_id)) as path:
            writer.mode("append").parquet(path)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table for streaming micro-batches."""

    spark: SparkSession
    folder: str
    schema: StructType
    merge_every: int = CHANGE_SETS_PER_COMPACTION

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a staged batch, unless it is a replay of the last appended batch."""
        history = VersionHistory(self.spark, self.folder)
        latest_version = next(history.published(), None)
        if latest_version is None or not _contains_batch(latest_version, batch_id):
            _publish_changes(history, df.to(self.schema), batch_id)
            _compact_change_sets(history, self.merge_every, self._read_batches)

    def read(self) -> DataFrame:
        """Read all batches appended so far."""
        return self._read_batches(VersionHistory(self.spark, self.folder).live())

    def _read_batches(self, batches: list[Version]) -> DataFrame:
        return _read_versions(self.spark, batches, self.schema)


def save_table(df: DataFrame, folder: str, dated_by: str | None = None) -> DataFrame:
    """Overwrite the table in a folder with the DataFrame and read it back."""
    table = Table(df.sparkSession, folder, df.schema, dated_by=dated_by)
    table.replace(df)
    return table.read()


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the table last written to a folder by `save_table`."""
    return spark.read.parquet(
        VersionHistory(spark, folder).current().path, recursiveFileLookup=True
    )


def _publish_changes(
    history: VersionHistory, df: DataFrame, batch_id: int | None
) -> None:
    if not df.isEmpty():
        with history.publish(CHANGES_TAG, *_batch_tags(batch_id)) as path:
            df.write.mode("append").parquet(path)


def _compact_change_sets(
    history: VersionHistory, threshold: int, merge: Callable[[list[Version]], DataFrame]
) -> None:
    """Compact the latest change sets into the next level while ``threshold`` of them share one."""
    while True:
        change_sets = [
            version for version in history.live() if CHANGES_TAG in version.tags
        ]
        level = change_sets[0].numbered_tag(_LEVEL_TAG, 0) if change_sets else 0
        candidates = list(
            takewhile(lambda v: v.numbered_tag(_LEVEL_TAG, 0) <= level, change_sets)
        )
        if len(candidates) < threshold:
            return
        since = candidates[-1].numbered_tag(SINCE_TAG, candidates[-1].number)
        batch_tags = _batch_tags(candidates[0].numbered_tag(_BATCH_TAG))
        with history.publish(
            CHANGES_TAG, f"{_LEVEL_TAG}{level + 1}", f"{SINCE_TAG}{since}", *batch_tags
        ) as path:
            merge(candidates).write.mode("append").parquet(path)


def _read_versions(
    spark: SparkSession, versions: list[Version], schema: StructType
) -> DataFrame:
    paths = [version.path for version in versions]
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _batch_tags(batch_id: int | None) -> list[str]:
    return [] if batch_id is None else [f"{_BATCH_TAG}{batch_id}"]


def _contains_batch(version: Version, batch_id: int | None) -> bool:
    return batch_id is not None and version.numbered_tag(_BATCH_TAG) == batch_id
