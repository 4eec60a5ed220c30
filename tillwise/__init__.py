"""Retail order analytics on Spark: ingestion, reporting, customer segmentation and forecasting."""

__version__ = "0.1.0"
