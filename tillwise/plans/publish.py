"""Jobs that publish data for the dashboard and the BI tool."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillwise.operators import bi_pages, dashboard, measures, sales, sketches
from tillwise.operators.activity import MonthlyActivity
from tillwise.operators.filtered_sales import CELL_KEYS
from tillwise.operators.filters import find_unmatched_filters
from tillwise.operators.frames import union_all
from tillwise.operators.timeline import build_order_calendar
from tillwise.plans.build import refit_models
from tillwise.plans.forecast import ForecastReport
from tillwise.plans.merge import apply_feed
from tillwise.plans.outputs import OutputPaths
from tillwise.plans.reporting import logger, report_row_counts, warn_if_not_empty
from tillwise.plans.segment import SegmentReport
from tillwise.session import run_concurrently
from tillwise.sources.csv_tables import CsvTable
from tillwise.sources.fixed_folders import publish_parquet
from tillwise.sources.tables import save_table
from tillwise.sources.written_store import open_store
from tillwise.store import Store
from tillwise.workspace import stage


@dataclass(frozen=True)
class Published:
    """A published table's path, stable across runs for downstream tools, and its row count."""

    path: str
    rows: int


@dataclass(frozen=True)
class RefreshReport:
    """The result of `refresh_outputs`: model fits or skip reasons, and the published extracts."""

    forecast: ForecastReport
    segments: SegmentReport
    extracts: dict[str, Published]


def save_results(
    forecast: DataFrame, segments: DataFrame, outputs: OutputPaths
) -> None:
    """Overwrite the forecast and customer segment outputs with the given DataFrames."""
    run_concurrently(
        outputs.spark,
        partial(outputs.forecast.replace, forecast),
        partial(outputs.segments.replace, segments),
    )


def get_bi_extracts(outputs: OutputPaths) -> dict[str, CsvTable]:
    """Return the two CSV extracts that a BI tool imports, keyed by name."""
    return {
        name: CsvTable(outputs.spark, _bi_path(outputs, name), table.schema)
        for name, table in _get_result_tables(outputs).items()
    }


def export_bi_extracts(outputs: OutputPaths) -> dict[str, Published]:
    """Publish the saved forecast and segments, overwriting the previous extracts.

    Raises `MissingDataError` before modifying any extract if either result is missing.
    """
    results = {
        name: table.read() for name, table in _get_result_tables(outputs).items()
    }
    extracts = get_bi_extracts(outputs)
    writes = [partial(extracts[name].replace, df) for name, df in results.items()]
    run_concurrently(outputs.spark, *writes)
    return _report_published_tables(
        {name: extract.read() for name, extract in extracts.items()}, outputs
    )


def publish_store_tables(
    store_folder: str, outputs: OutputPaths
) -> dict[str, Published]:
    """Publish the current snapshot of a persisted store as four folders of plain Parquet files.

    Raises `MissingDataError` before modifying any of them if a table is missing.
    """
    return _publish_tables(open_store(outputs.spark, store_folder), outputs)


def refresh_outputs(
    store_folder: str, feed: DataFrame, outputs: OutputPaths
) -> RefreshReport:
    """Run the recurring refresh: merge the feed, refit both models and overwrite their extracts.

    Every step is idempotent, so an interrupted run can be completed by rerunning it.
    """
    apply_feed(feed, outputs, store_folder)
    return refit_and_export(open_store(outputs.spark, store_folder), outputs)


def refit_and_export(store: Store, outputs: OutputPaths) -> RefreshReport:
    """Fit and save the forecast and segments for a store, and publish their extracts."""
    model_reports = refit_models(MonthlyActivity.of(store), outputs)
    return RefreshReport(*model_reports, export_bi_extracts(outputs))


def dashboard_panels(store: Store, filters: DataFrame) -> DataFrame:
    """Build the sales panels for each saved filter, and warn about filters that match no lines."""
    summary = dashboard.summarize_filters(store, filters)
    warn_if_not_empty(
        find_unmatched_filters(summary.kpis, filters), "Filters that match no line"
    )
    return dashboard.panels(summary)


def save_daily_summaries(store: Store, outputs: OutputPaths) -> DataFrame:
    """Save the compact daily summaries used to estimate the KPI cards for any filter."""
    summaries = sketches.daily_summaries(sales.sales_wide(store))
    return save_table(summaries, outputs.path("daily_summaries"))


def refresh_bi_report(
    store: Store, filters: DataFrame, outputs: OutputPaths
) -> DataFrame:
    """Refresh all datasets in the BI report, and return the saved pages.

    Refits the forecast and segments and publishes their extracts. Also publishes the store's four
    tables, the date dimension and daily sales as plain Parquet. Items are joined to orders once,
    and all totals reuse that join.
    """
    spark = store.spark

    def publish_table(name: str, df: DataFrame) -> DataFrame:
        return publish_parquet(df, _bi_path(outputs, name))

    lines = stage(
        sales.get_all_dated_lines(store).drop("order_item_id", "discount_pct")
    )
    lines_with_dimensions = lines.dropna(subset=list(dashboard.DIMENSIONS))
    summary, daily_sales, *_ = run_concurrently(
        spark,
        lambda: dashboard.summarize_lines(lines_with_dimensions, store, filters),
        lambda: publish_table(
            "daily_sales", sales.sum_by(lines_with_dimensions, CELL_KEYS)
        ),
        lambda: publish_table("dates", build_order_calendar(store.orders)),
        lambda: _publish_tables(store, outputs),
        lambda: refit_models(
            MonthlyActivity.of_orders(store, measures.aggregate_by_order(lines)),
            outputs,
        ),
    )
    pages = [
        bi_pages.build_overview_page(summary, daily_sales, filters),
        bi_pages.build_products_page(summary, daily_sales, filters),
        bi_pages.build_forecast_page(outputs.forecast.read(), filters),
        bi_pages.build_segments_page(outputs.segments.read(), store.customers, filters),
    ]
    saved, _ = run_concurrently(
        spark,
        lambda: publish_table("pages", union_all(pages)),
        lambda: export_bi_extracts(outputs),
    )
    return saved


def _publish_tables(store: Store, outputs: OutputPaths) -> dict[str, Published]:
    tables = store.tables()
    writes = [
        partial(publish_parquet, tables[name], _bi_path(outputs, name))
        for name in tables
    ]
    return _report_published_tables(
        dict(zip(tables, run_concurrently(store.spark, *writes))), outputs
    )


def _report_published_tables(
    tables: dict[str, DataFrame], outputs: OutputPaths
) -> dict[str, Published]:
    row_counts = report_row_counts(tables)
    published = {
        name: Published(_bi_path(outputs, name), row_counts[name]) for name in tables
    }
    for name, table in published.items():
        logger.info("Published %s in %s", name, table.path)
    return published


def _bi_path(outputs: OutputPaths, name: str) -> str:
    return outputs.path(f"bi/{name}")


def _get_result_tables(outputs: OutputPaths) -> dict[str, CsvTable]:
    return {"forecast": outputs.forecast, "segments": outputs.segments}
