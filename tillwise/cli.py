"""Load retail orders, report on them, segment customers and forecast revenue with Spark."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise import schemas
from tillwise.errors import NotEnoughDataError, TillwiseError
from tillwise.operators import cube, holt_winters, kmeans, quality, reports, rfm
from tillwise.operators.filters import Selection
from tillwise.plans import (
    ask,
    build,
    forecast,
    load,
    merge,
    publish,
    refresh,
    retention,
    segment,
)
from tillwise.plans.outputs import OutputPaths
from tillwise.plans.reporting import logger
from tillwise.queries.catalog import named_queries
from tillwise.session import build_session
from tillwise.sources import files
from tillwise.sources.dataset import read_store
from tillwise.sources.tables import save_table
from tillwise.sources.written_store import StoreTables
from tillwise.streaming import enriched_tables, landing, live_tables
from tillwise.streaming.job import StreamJob
from tillwise.streaming.sources import read_export_stream, read_feed_stream

REPORTS = {
    "kpis": reports.headline_kpis,
    "regions": reports.revenue_by_region,
    "categories": reports.revenue_by_category,
    "growth": reports.mom_growth,
    "top-products": reports.top_products,
    "rfm": rfm.rfm_report,
    "discounts": reports.discount_by_category,
    "matrix": reports.category_product_matrix,
    "cube": cube.measure_cube,
    "orphans": quality.orphan_rows,
}

FEED_STREAMS = {
    "lines": landing.land_lines,
    "orders": live_tables.order_totals,
    "daily-kpis": live_tables.daily_kpis,
    "sliding-revenue": live_tables.sliding_revenue,
    "top-products": live_tables.top_products,
    "rfm": live_tables.customer_rfm,
}

SAVED_TOTALS = {"months": refresh.MONTHLY_TOTALS, "customers": refresh.CUSTOMER_TOTALS}


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"expected a whole number above zero, not {text}")
    return int(text)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected key=value, not {text}")
    return key, value


_ARGUMENTS = {
    "totals": {"choices": SAVED_TOTALS},
    "report": {"choices": REPORTS},
    "table": {"choices": FEED_STREAMS},
    "query": {
        "choices": named_queries(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "text": {
        "help": "a Spark SQL query over customers, products, orders and order_items"
    },
    "--exports": {
        "required": True,
        "help": "a CSV file, a folder of them, or a .parquet archive",
    },
    "--feed": {"required": True, "help": "a Parquet file or folder of feed lines"},
    "--filters": {
        "required": True,
        "help": "a Parquet table of saved dashboard filters",
    },
    "--dataset": {
        "required": True,
        "help": "a folder with one <name>.parquet per table",
    },
    "--output": {
        "required": True,
        "help": "the folder that holds the store and all results",
    },
    "--store": {"help": "a written store (default: the one in the output folder)"},
    "--strict": {"action": "store_true", "help": "stop at any line that breaks a rule"},
    "--force": {
        "action": "store_true",
        "help": "rebuild even if everything is complete",
    },
    "--fill-gaps": {
        "action": "store_true",
        "help": "count a month without sales as zero",
    },
    "--horizon": {
        "type": _parse_positive_int,
        "default": holt_winters.HORIZON,
        "help": "months to forecast",
    },
    "--through": {
        "type": date.fromisoformat,
        "help": "the last order date to use, as yyyy-mm-dd",
    },
    "--seed": {
        "type": int,
        "default": kmeans.SEED,
        "help": "seed of the k-means starts",
    },
    "--every": {
        "help": "keep running and look for new data this often, such as '1 minute'"
    },
    "--save": {"help": "write the whole result as a table in this folder"},
    "--show": {
        "type": int,
        "default": 40,
        "help": "rows to print (default: %(default)s)",
    },
    "--conf": {
        "type": _parse_setting,
        "action": "append",
        "help": "a Spark setting, as key=value",
    },
}
_RESULT_OPTIONS = ("--save", "--show")

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code. On a `TillwiseError`, log it and return 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(build_session("tillwise", dict(args.conf or [])), args)
    except TillwiseError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--conf"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_register_command("build", "--exports", "--output", "--force")
def _build(spark: SparkSession, args: Namespace) -> None:
    """Run the load, forecast and segmentation steps, unless all outputs are already complete."""
    build.build_outputs(args.exports, OutputPaths(spark, args.output), args.force)


@_register_command("load", "--exports", "--output", "--strict")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the store with data from CSV exports."""
    load.load_store(args.exports, OutputPaths(spark, args.output), args.strict)


@_register_command("import", "--dataset", "--output")
def _import(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the store with the four tables of a dataset."""
    store = read_store(spark, files.require_path(spark, args.dataset))
    load.import_store(store, OutputPaths(spark, args.output))


@_register_command("check", "--feed", "--strict", *_RESULT_OPTIONS)
def _check_constraints(spark: SparkSession, args: Namespace) -> None:
    """Validate feed lines against the store's constraints and count violations."""
    _output_result(
        load.validate_lines(_read(spark, args.feed, schemas.ORDER_FEED), args.strict),
        args,
    )


@_register_command("merge", "--feed", "--output")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert new and corrected orders into the store and update its summary tables."""
    merge.apply_feed(
        _read(spark, args.feed, schemas.ORDER_FEED), OutputPaths(spark, args.output)
    )


@_register_command("refresh", "--feed", "--output", "--store")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge the feed, refit the forecast and segment models, and replace the BI extracts."""
    outputs = OutputPaths(spark, args.output)
    feed_df = _read(spark, args.feed, schemas.ORDER_FEED)
    publish.refresh_outputs(args.store or outputs.store_folder, feed_df, outputs)


@_register_command("compact", "--output")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact all merged changes into the store's tables to speed up reads."""
    StoreTables.current(spark, OutputPaths(spark, args.output).store_folder).compact()


@_register_command("totals", "totals", "--output", *_RESULT_OPTIONS)
def _show_totals(spark: SparkSession, args: Namespace) -> None:
    """Show one of the summary tables updated on each merge."""
    _output_result(
        merge.read_summary(OutputPaths(spark, args.output), SAVED_TOTALS[args.totals]),
        args,
    )


@_register_command("export-sales", "--feed", "--output")
def _export_sales(spark: SparkSession, args: Namespace) -> None:
    """Write feed lines as CSV in date order."""
    load.export_sales(
        _read(spark, args.feed, schemas.ORDER_FEED), OutputPaths(spark, args.output)
    )


@_register_command("forecast", "--output", "--horizon", "--fill-gaps", "--through")
def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the forecast of total monthly revenue."""
    outputs = OutputPaths(spark, args.output)
    store = outputs.open_store(end=args.through)
    report = forecast.forecast_revenue(store, outputs, args.horizon, args.fill_gaps)
    if report.refusal:
        raise NotEnoughDataError(report.refusal)


@_register_command("forecast-products", "--output")
def _forecast_products(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a forecast for every product with enough sales history."""
    outputs = OutputPaths(spark, args.output)
    forecast.forecast_products(outputs.open_store(), outputs)


@_register_command("segment", "--output", "--seed")
def _segment(spark: SparkSession, args: Namespace) -> None:
    """Cluster customers with purchases and save their segments."""
    outputs = OutputPaths(spark, args.output)
    report = segment.segment_customers(outputs.open_store(), outputs, args.seed)
    if report.refusal:
        raise NotEnoughDataError(report.refusal)


@_register_command("train", "--output", "--seed", *_RESULT_OPTIONS)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the segment model, and show the result of each k-means restart."""
    outputs = OutputPaths(spark, args.output)
    restarts_df = segment.train_model(outputs.open_store(), outputs, args.seed)
    if restarts_df.isEmpty():
        raise NotEnoughDataError(
            "Too few customers differ for a segment model to be fitted"
        )
    _output_result(restarts_df, args)


@_register_command("score", "--output")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score customers with the saved model and save their segments, without retraining."""
    outputs = OutputPaths(spark, args.output)
    folder = outputs.segments.replace(
        segment.score_customers(outputs.open_store(), outputs)
    )
    logger.info("Wrote the segments to %s", folder)


@_register_command("win-back", "--output")
def _export_win_back(spark: SparkSession, args: Namespace) -> None:
    """Write the mailing list of contactable customers in the At Risk segment."""
    outputs = OutputPaths(spark, args.output)
    segment.write_win_back_list(outputs.open_store(), outputs.segments.read(), outputs)


@_register_command("export-bi", "--output")
def _export_bi(spark: SparkSession, args: Namespace) -> None:
    """Publish the saved forecast and segments as CSV extracts."""
    publish.export_bi_extracts(OutputPaths(spark, args.output))


@_register_command("publish-store", "--output", "--store")
def _publish_store(spark: SparkSession, args: Namespace) -> None:
    """Publish the store's four tables as plain Parquet files for a BI tool."""
    outputs = OutputPaths(spark, args.output)
    publish.publish_store_tables(args.store or outputs.store_folder, outputs)


@_register_command("refresh-bi", "--filters", "--output")
def _refresh_bi(spark: SparkSession, args: Namespace) -> None:
    """Refresh the BI report's models, tables and pages."""
    outputs = OutputPaths(spark, args.output)
    filters_df = _read(spark, args.filters, schemas.REPORT_FILTERS)
    publish.refresh_bi_report(outputs.open_store(), filters_df, outputs)


@_register_command("dashboard", "--filters", "--output", *_RESULT_OPTIONS)
def _build_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute the dashboard's sales panels for every saved filter."""
    filters_df = _read(spark, args.filters, schemas.REPORT_FILTERS)
    date_range = Selection.covering(filters_df)
    store = OutputPaths(spark, args.output).open_store(date_range.start, date_range.end)
    _output_result(publish.dashboard_panels(store, filters_df), args)


@_register_command("report", "report", "--output", *_RESULT_OPTIONS)
def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a standard report on the store."""
    _output_result(
        REPORTS[args.report](OutputPaths(spark, args.output).open_store()), args
    )


@_register_command("sql", "text", "--output", *_RESULT_OPTIONS)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run an ad hoc SQL query against the store."""
    _output_result(
        ask.query_store(spark, OutputPaths(spark, args.output).store_folder, args.text),
        args,
    )


@_register_command("query", "query", "--dataset", *_RESULT_OPTIONS)
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a dataset."""
    _output_result(
        named_queries()[args.query](spark, files.require_path(spark, args.dataset)),
        args,
    )


@_register_command("stream", "table", "--feed", "--output", "--every")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the feed stream."""
    folder = OutputPaths(spark, args.output).path(f"live/{args.table}")
    _run_streaming_job(
        FEED_STREAMS[args.table](read_feed_stream(spark, args.feed), folder), args
    )


@_register_command("stream-exports", "--exports", "--output", "--every")
def _stream_exports(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV exports as they arrive and record them in the ledger table."""
    folder = OutputPaths(spark, args.output).path("live/exports")
    _run_streaming_job(
        landing.build_load_exports_job(read_export_stream(spark, args.exports), folder),
        args,
    )


@_register_command("stream-trend", "--feed", "--filters", "--output", "--every")
def _stream_trend(spark: SparkSession, args: Namespace) -> None:
    """Update monthly revenue for each saved filter from the feed stream."""
    outputs = OutputPaths(spark, args.output)
    filters_df = _read(spark, args.filters, schemas.REPORT_FILTERS)
    job = enriched_tables.build_filtered_trend_job(
        read_feed_stream(spark, args.feed),
        outputs.open_store(),
        filters_df,
        outputs.path("live/trend"),
    )
    _run_streaming_job(job, args)


@_register_command("stream-segments", "--feed", "--output", "--every")
def _stream_segments(spark: SparkSession, args: Namespace) -> None:
    """Update buyers and revenue for each saved segment from the feed stream."""
    outputs = OutputPaths(spark, args.output)
    job = enriched_tables.build_segment_sales_job(
        read_feed_stream(spark, args.feed),
        outputs.segments.read(),
        outputs.path("live/segments"),
    )
    _run_streaming_job(job, args)


@_register_command("superseded", "--output")
def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List superseded versions that can be deleted once they have no active readers."""
    for folder in retention.list_superseded_folders(OutputPaths(spark, args.output)):
        print(folder)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(files.require_path(spark, path))


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.save:
        result_df = save_table(result_df, args.save)
    result_df.show(args.show, truncate=False)


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    job.start(args.every).awaitTermination()
    logger.info("The tables in %s are up to date", job.folder)
