"""Input readers and output folders shared across query modules."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.outputs import OutputPaths
from tillwise.sources.dataset import read_table
from tillwise.workspace import create_scratch_folder


def read_feed(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the dataset's raw order feed."""
    return read_table(spark, dataset, "order_feed")


def read_filters(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the dataset's saved dashboard filters."""
    return read_table(spark, dataset, "report_filters")


def temporary_outputs(spark: SparkSession) -> OutputPaths:
    """Create an output folder on shared storage, scoped to the application's lifetime."""
    return OutputPaths(spark, create_scratch_folder(spark, "outputs"))
