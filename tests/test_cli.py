"""CLI tests, run in-process against a shared output folder."""

from pathlib import Path

import pytest

from tests.support import tiny_shop
from tests.support.compare import texts
from tillwise import cli
from tillwise.plans.outputs import OutputPaths
from tillwise.queries.catalog import named_queries
from tillwise.sources.fixed_folders import FixedPathOutput
from tillwise.sources.tables import load_table
from tillwise.sources.versions import VersionHistory
from tillwise.sources.written_store import write_store


@pytest.fixture(scope="module")
def shop(spark, awkward, tmp_path_factory) -> OutputPaths:
    """Build an output folder with a store, a forecast, segments and a segment model."""
    outputs = OutputPaths(spark, str(tmp_path_factory.mktemp("shop")))
    for command in (
        ["import", "--dataset", awkward],
        ["forecast"],
        ["segment"],
        ["train"],
    ):
        assert cli.main([*command, "--output", outputs.folder]) == 0
    return outputs


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("score", "customer_segments"),
        ("win-back", "win_back_list"),
        ("forecast-products", "product_forecasts"),
        ("export-bi", "bi/segments"),
        ("publish-store", "bi/order_items"),
        ("export-sales --feed {feed}", "sales_export"),
        ("report regions --save {shop}/regions", "regions"),
        ("dashboard --filters {filters} --save {shop}/panels", "panels"),
        ("refresh-bi --filters {filters}", "bi/pages"),
        ("stream rfm --feed {feed}", "live/rfm/table"),
        ("stream-exports --exports {exports}", "live/exports/ledger"),
        ("stream-trend --feed {feed} --filters {filters}", "live/trend/table"),
        ("stream-segments --feed {feed}", "live/segments/table"),
    ],
)
def test_command_writes_output(spark, awkward, shop, command, written):
    tables = {
        "feed": "order_feed",
        "filters": "report_filters",
        "exports": "export_lines",
    }
    paths = {name: f"{awkward}/{table}.parquet" for name, table in tables.items()}
    argv = [arg.format(shop=shop.folder, **paths) for arg in command.split()]
    assert cli.main([*argv, "--output", shop.folder]) == 0
    assert any(
        output_cls(spark, shop.path(written)).is_finished()
        for output_cls in (VersionHistory, FixedPathOutput)
    )


def test_merge_saves_totals_and_rescoring_supersedes_old_version(awkward, shop, capsys):
    feed_path = f"{awkward}/order_feed.parquet"
    commands = [
        ["merge", "--feed", feed_path],
        ["totals", "months"],
        ["score"],
        ["compact"],
    ]
    for command in [*commands, ["superseded"]]:
        assert cli.main([*command, "--output", shop.folder]) == 0
    stdout = capsys.readouterr().out
    assert "2026-01-01" in stdout and "customer_segments/v00000001" in stdout
    assert "order_items/v00000001" in stdout


def test_training_on_insufficient_data_fails_and_invalidates_model(
    spark, outputs, tiny_store
):
    for store, exit_code in (
        (tiny_store, 0),
        (tiny_shop.store(spark, tiny_shop.LINES[:-1]), 1),
    ):
        write_store(store, outputs.store_folder)
        for command in ("train", "score"):
            assert cli.main([command, "--output", outputs.folder]) == exit_code


def test_store_built_from_csv_is_queryable_but_forecast_rejects_gaps(
    outputs, tmp_path, capsys, caplog
):
    csv_path = tmp_path / "sales.csv"
    csv_path.write_text(tiny_shop.csv_text())
    assert (
        cli.main(["build", "--exports", str(csv_path), "--output", outputs.folder]) == 0
    )
    query = "SELECT sum(net_amount) FROM order_items"
    assert cli.main(["sql", query, "--output", outputs.folder]) == 0
    assert "297.64" in capsys.readouterr().out

    assert cli.main(["forecast", "--output", outputs.folder]) == 1
    assert "no sales in 1 of its inner months" in caplog.messages[-1]


def test_named_query_saves_all_rows_regardless_of_show_limit(spark, awkward, tmp_path):
    options = ["--dataset", awkward, "--save", str(tmp_path), "--show", "1"]
    assert cli.main(["query", "table_counts", *options]) == 0
    table_names_df = load_table(spark, str(tmp_path)).select("table_name")
    assert texts(table_names_df) == ["customers", "order_items", "orders", "products"]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("load --exports {missing} --output {missing}", "Nothing found at"),
        ("report kpis --output {missing}", "No finished output in"),
        ("check --strict --feed {awkward}/order_feed.parquet", "Broken rules"),
    ],
)
def test_data_error_logs_message_and_exits_nonzero(
    outputs, awkward, caplog, command, message
):
    argv = [
        arg.format(missing=outputs.folder, awkward=awkward) for arg in command.split()
    ]
    assert cli.main(argv) == 1
    assert caplog.messages[-1].startswith(message)


@pytest.mark.parametrize("option", ["--horizon=0", "--through=soon", "--conf=fast"])
def test_invalid_option_exits_with_usage(capsys, option):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["forecast", "--output", "unused", option])
    assert "usage: tillwise forecast" in capsys.readouterr().err


def test_all_named_queries_are_documented():
    docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [name for name in named_queries() if f"`{name}`" not in docs] == []
