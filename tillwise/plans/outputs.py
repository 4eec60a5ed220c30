"""Locations of job outputs within an output folder."""

import posixpath
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from tillwise import schemas
from tillwise.sources.csv_tables import CsvTable
from tillwise.sources.written_store import open_store
from tillwise.store import Store


@dataclass(frozen=True)
class OutputPaths:
    """An output folder, with a property for each output shared by multiple jobs."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return posixpath.join(self.folder, name)

    @property
    def store_folder(self) -> str:
        """The path of the persisted store."""
        return self.path("store")

    def open_store(self, start: date | None = None, end: date | None = None) -> Store:
        """Open the latest version of the store, optionally filtering orders to a date range."""
        return open_store(self.spark, self.store_folder, start, end)

    @property
    def forecast(self) -> CsvTable:
        """The table of total monthly revenue and its forecast."""
        return CsvTable(
            self.spark, self.path("revenue_forecast"), schemas.REVENUE_FORECAST
        )

    @property
    def segments(self) -> CsvTable:
        """The table of segmented customers and their metrics."""
        return CsvTable(
            self.spark, self.path("customer_segments"), schemas.CUSTOMER_SEGMENTS
        )
