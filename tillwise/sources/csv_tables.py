"""Lossless reading and writing of CSV files with a header row."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.functions.dates import ISO_DATE_FORMAT
from tillwise.sources.fixed_folders import FixedPathOutput

# Escape quotes by doubling, preserve surrounding whitespace, and end records only on a line feed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "dateFormat": ISO_DATE_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so cap the file size to limit what a single task reads.
_ROWS_PER_FILE = 2_000_000


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read trusted CSV files, failing if a header or value does not match the schema.

    An unquoted empty field is null and a quoted one is an empty string. Spark distinguishes them
    only if ``nullValue`` is non-empty, so it is set to a sentinel that cannot occur in the data.
    """
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(
            path,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            nullValue=uuid.uuid4().hex,
        )
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Append a DataFrame to a folder as CSV files with headers. File names sort in row order."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).mode(
        "append"
    ).csv(folder)


@dataclass(frozen=True)
class CsvTable(FixedPathOutput):
    """A table stored as a folder of CSV files with headers, readable by any CSV reader."""

    schema: StructType

    def replace(self, df: DataFrame) -> str:
        """Overwrite the table with the DataFrame and return the output path."""
        with self.publish() as staging_path:
            write_csv(df.to(self.schema), staging_path)
        return self.path

    def read(self) -> DataFrame:
        """Read the last completed write. The DataFrame is valid until the next write."""
        return read_csv(self.spark, self.current(), self.schema)


def save_csv(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the CSV table in a folder with the DataFrame and read it back."""
    table = CsvTable(df.sparkSession, folder, df.schema)
    table.replace(df)
    return table.read()
