"""Persist intermediate results to the cluster's shared storage so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwise.errors import ConfigurationError
from tillwise.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        sc.setCheckpointDir(configured_folder or _create_local_temp_folder(sc.master))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subfolder of the shared folder that lasts for the application's lifetime."""
    return TemporaryFolder(spark, get_shared_folder(spark), purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and truncate its lineage, for results several steps read in full."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table in the shared folder.

    This is slightly more expensive than `materialize`, but enables column pruning downstream and
    gives Spark accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    return _materialize_to_parquet(spark, rows, create_scratch_folder(spark, "staged"))


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `stage`, but read the table in the given session and delete it when the block exits."""
    with closing(TemporaryFolder(spark, get_shared_folder(spark), "staged")) as folder:
        yield _materialize_to_parquet(spark, rows, folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for repeated use within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, folder: str
) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _create_local_temp_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ConfigurationError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor of {master} can reach"
        )
    return tempfile.mkdtemp(prefix="tillwise-")
