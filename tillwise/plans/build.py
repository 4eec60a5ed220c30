"""A restartable job that loads the store, forecasts revenue and segments customers."""

from dataclasses import dataclass

from tillwise.operators.activity import MonthlyActivity
from tillwise.plans.forecast import ForecastReport, save_forecast
from tillwise.plans.load import load_store
from tillwise.plans.outputs import OutputPaths
from tillwise.plans.reporting import logger, report_row_counts
from tillwise.plans.segment import SegmentReport, save_segments
from tillwise.session import run_concurrently
from tillwise.sources.versions import VersionHistory
from tillwise.sources.written_store import is_store_complete


@dataclass(frozen=True)
class BuildReport:
    """Whether the outputs were rebuilt, and the row count of each output."""

    rebuilt: bool
    row_counts: dict[str, int]


def build_outputs(
    source: str, outputs: OutputPaths, force: bool = False
) -> BuildReport:
    """Rebuild all outputs if any is missing or incomplete; otherwise write nothing.

    Args:
        source: A CSV file, a folder of CSV files, or a Parquet archive of their lines.
        force: Rebuild even if all outputs are complete, e.g. after new exports arrive.
    """
    needs_rebuild = force or not is_complete(outputs)
    if needs_rebuild:
        with _get_build_versions(outputs).publish():
            load_store(source, outputs)
            refit_models(MonthlyActivity.of(outputs.open_store()), outputs)
    else:
        logger.info("All outputs in %s are complete", outputs.folder)
    output_tables = {
        **outputs.open_store().tables(),
        "revenue_forecast": outputs.forecast.read(),
        "customer_segments": outputs.segments.read(),
    }
    return BuildReport(needs_rebuild, report_row_counts(output_tables))


def refit_models(
    activity: MonthlyActivity, outputs: OutputPaths
) -> tuple[ForecastReport, SegmentReport]:
    """Fit and save the revenue forecast and customer segments from a single pass over the data."""
    forecast, segments = run_concurrently(
        outputs.spark,
        lambda: save_forecast(activity.revenue(), outputs),
        lambda: save_segments(activity.buyers(), outputs),
    )
    return forecast, segments


def is_complete(outputs: OutputPaths) -> bool:
    """Return whether every output, and the build as a whole, is complete.

    An interruption between steps can leave a new store with a stale forecast, each individually
    complete. Only the build's own commit marker shows that they are consistent.
    """
    components = (_get_build_versions(outputs), outputs.forecast, outputs.segments)
    all_finished = all(component.is_finished() for component in components)
    return all_finished and is_store_complete(outputs.spark, outputs.store_folder)


def _get_build_versions(outputs: OutputPaths) -> VersionHistory:
    return VersionHistory(outputs.spark, outputs.path("builds"))
