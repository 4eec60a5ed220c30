"""Tests for the restartable build of the store, forecast and segments."""

from tests.support.failures import get_file_mtimes, stopped_before_publishing
from tests.support.tiny_shop import LINES
from tillwise.operators.activity import MonthlyActivity
from tillwise.plans import build, load


def test_build_runs_only_when_incomplete_or_forced(outputs, export):
    source_dir = export(LINES)
    first_report = build.build_outputs(source_dir, outputs)
    assert first_report.rebuilt and first_report.row_counts == {
        "customers": 4,
        "products": 4,
        "orders": 6,
        "order_items": 8,
        "revenue_forecast": 0,
        "customer_segments": 4,
    }

    mtimes_before = get_file_mtimes(outputs.folder)
    assert build.build_outputs(source_dir, outputs) == build.BuildReport(
        False, first_report.row_counts
    )
    assert get_file_mtimes(outputs.folder) == mtimes_before

    with stopped_before_publishing("customer_segments"):
        build.build_outputs(source_dir, outputs, force=True)
    assert build.build_outputs(source_dir, outputs) == first_report


def test_outputs_written_outside_a_build_are_incomplete(outputs, tiny_store):
    load.import_store(tiny_store, outputs)
    build.refit_models(MonthlyActivity.of(tiny_store), outputs)
    assert not build.is_complete(outputs)
