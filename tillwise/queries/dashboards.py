"""Dashboard and BI report queries, for a single selection or for every saved filter."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.functions.dates import format_iso_date
from tillwise.operators import dashboard, filters, forecasts, sales
from tillwise.operators.activity import MonthlyActivity
from tillwise.operators.frames import union_all
from tillwise.plans import publish
from tillwise.queries.inputs import read_filters, temporary_outputs
from tillwise.sources.dataset import read_store


def filter_domains(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the dashboard's filter options: date range, regions and categories."""
    return filters.get_filter_options(sales.sales_wide(read_store(spark, dataset)))


def filter_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Filter sales lines to home and garden goods in three regions over 21 months."""
    return filters.filter_sales(
        sales.sales_wide(read_store(spark, dataset)),
        start=date(2024, 2, 29),
        end=date(2025, 11, 30),
        regions=["Norvale", "Estmere", "Isles & Capes"],
        categories=["Kitchenware", "Garden", "Décor"],
    )


def dashboard_panels(spark: SparkSession, dataset: str) -> DataFrame:
    """The KPI, trend, region, category and top-product panels of every saved filter."""
    return publish.dashboard_panels(
        read_store(spark, dataset), read_filters(spark, dataset)
    )


def filtered_kpis(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the four KPIs for each saved filter, as numbers and as display text."""
    return dashboard.filtered_kpis(
        read_store(spark, dataset), read_filters(spark, dataset)
    )


def monthly_trend(spark: SparkSession, dataset: str) -> DataFrame:
    """Return monthly revenue for each saved filter, filling missing months with zero."""
    return dashboard.filtered_trend(
        read_store(spark, dataset), read_filters(spark, dataset)
    )


def filtered_revenue_shares(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank regions and categories by revenue for each saved filter, with their revenue share."""
    store = read_store(spark, dataset)
    return dashboard.filtered_revenue_shares(store, read_filters(spark, dataset))


def filtered_top_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten products by revenue for each saved filter, with their category."""
    return dashboard.filtered_top_products(
        read_store(spark, dataset), read_filters(spark, dataset)
    )


def bi_report_refresh(spark: SparkSession, dataset: str) -> DataFrame:
    """Refresh the BI report and return all values on its four pages for each saved filter."""
    store = read_store(spark, dataset)
    return publish.refresh_bi_report(
        store, read_filters(spark, dataset), temporary_outputs(spark)
    )


def export_bi_extracts(spark: SparkSession, dataset: str) -> DataFrame:
    """Save the default forecast and segments, publish their extracts and read both back."""
    activity = MonthlyActivity.of(read_store(spark, dataset))
    outputs = temporary_outputs(spark)
    forecast = forecasts.forecast_with_default_weights(activity.revenue())
    publish.save_results(forecast, activity.buyers().assign(), outputs)
    publish.export_bi_extracts(outputs)

    extracts = publish.get_bi_extracts(outputs)
    forecast_extract = extracts["forecast"].read()
    segment_extract = extracts["segments"].read()
    forecast_rows = forecast_extract.select(
        lit("forecast").alias("extract_name"),
        format_iso_date("month").alias("row_key"),
        col("revenue").cast("double").alias("amount"),
        col("type").alias("label"),
    )
    segment_rows = segment_extract.select(
        lit("segments").alias("extract_name"),
        col("customer_id").alias("row_key"),
        col("monetary").cast("double").alias("amount"),
        col("segment").alias("label"),
        "recency_days",
        "frequency",
    )
    return union_all([forecast_rows, segment_rows])
