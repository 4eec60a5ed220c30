"""Read a corpus: a directory with one Parquet file or directory, ``<name>.parquet``, per table."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.dataset import table_path


def read_corpus_table(
    spark: SparkSession, corpus_path: str, table_name: str
) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``pages``, including any extra columns."""
    return spark.read.parquet(table_path(corpus_path, table_name))
