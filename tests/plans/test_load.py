"""Tests for the full load, the CSV export and SQL queries over the persisted store."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from tests.support import tiny_shop
from tests.support.compare import assert_same_rows, sorted_tuples, texts
from tests.support.datasets import settings
from tests.support.failures import get_file_mtimes, stopped_before_publishing
from tests.support.tiny_shop import LINES
from tillwise.errors import ConstraintError, MalformedLinesError, MissingDataError
from tillwise.operators import reports
from tillwise.plans import ask, load
from tillwise.schemas import ORDER_FIELDS
from tillwise.sources.dataset import read_table
from tillwise.sources.tables import load_table
from tillwise.sources.versions import VersionHistory
from tillwise.sources.written_store import StoreTables

# A deliberately truncated CSV line.
TRUNCATED_LINE = "O9,2024-05-01,C1"


def test_load_writes_all_tables_and_quarantines_malformed_lines(
    spark, outputs, export, tiny_store
):
    report = load.load_store(
        export([*LINES[:2], TRUNCATED_LINE, "", *LINES[2:]]), outputs
    )

    expected_counts = {"customers": 4, "products": 4, "orders": 6, "order_items": 8}
    assert report == load.LoadReport(expected_counts, rejected_lines=1)
    for name, df in outputs.open_store().tables().items():
        assert_same_rows(df, tiny_store.tables()[name])
    quarantine_df = load_table(spark, outputs.path("rejected_lines"))
    assert sorted_tuples(quarantine_df) == [(4, "sales.csv", "shape", TRUNCATED_LINE)]


def test_reload_replaces_store_only_on_completion(outputs, export):
    load.load_store(export(LINES), outputs)
    with stopped_before_publishing("order_items"):
        load.load_store(export(LINES[:1]), outputs)
    assert texts(reports.headline_kpis(outputs.open_store())) == ["297.64 6 49.61 4"]

    assert set(load.load_store(export(LINES[:1]), outputs).row_counts.values()) == {1}


def test_strict_load_fails_before_writing_output(outputs, export):
    with pytest.raises(
        MalformedLinesError, match=r"1\. The first is line 10 .* sales.csv \(shape"
    ):
        load.load_store(export([*LINES, TRUNCATED_LINE]), outputs, strict=True)
    assert not Path(outputs.folder).exists()


def test_headerless_file_loads_with_warning(outputs, export, caplog):
    folder = export(LINES[:4])
    Path(folder, "sales2.csv").write_text("\n".join(LINES[4:]))
    assert load.load_store(folder, outputs).row_counts["order_items"] == 8
    assert "Files with an unexpected header (1): ('sales2.csv',)" in caplog.text


def csv_with_columns(columns: list[str], lines: list[str]) -> str:
    """Render the lines as CSV with the given columns, filling unknown columns with a quoted note."""
    records = [dict(zip(ORDER_FIELDS, line.split(","))) for line in lines]
    rows = [
        [record.get(column, '"a ""note"", made up"') for column in columns]
        for record in records
    ]
    return "".join(",".join(row) + "\n" for row in [columns, *rows])


def test_columns_are_mapped_by_each_file_header(
    spark, outputs, export, tiny_store, caplog
):
    folder = Path(export(LINES[:1]))
    swapped_cols = [*ORDER_FIELDS[:9], "net_amount", "discount_amount", "gross_amount"]
    legacy_cols = [
        "note",
        *(name for name in reversed(ORDER_FIELDS) if "discount" not in name),
        "note",
    ]
    repeated_header_csv = csv_with_columns(swapped_cols, LINES[1:4]) + csv_with_columns(
        swapped_cols, LINES[4:7]
    )
    (folder / "sales2.csv").write_text(repeated_header_csv)
    missing_price_line = csv_with_columns(
        legacy_cols, [LINES[7].replace("7.50", "", 1)]
    ).splitlines()[1]
    (folder / "sales3.csv").write_text(
        f"{csv_with_columns(legacy_cols, LINES[7:])}{TRUNCATED_LINE}\n{missing_price_line}"
    )
    (folder / "sales4.csv").write_text(
        csv_with_columns([*ORDER_FIELDS, "region"], LINES[:1])
    )
    (folder / "sales5.csv").write_text(csv_with_columns(list(ORDER_FIELDS[:-1]), []))
    load.load_store(str(folder), outputs)

    for name, df in outputs.open_store().tables().items():
        assert_same_rows(df, tiny_store.tables()[name])
    rejected = [
        row[1:]
        for row in sorted_tuples(load_table(spark, outputs.path("rejected_lines")))
    ]
    assert rejected[:2] == [
        ("sales3.csv", "shape", TRUNCATED_LINE),
        ("sales3.csv", "missing", missing_price_line),
    ]
    assert [row[:2] for row in rejected[2:]] == [("sales4.csv", "header")]
    assert "Files with an unexpected header (4)" in caplog.text
    assert "('sales4.csv', 'repeats region')" in caplog.text
    assert "('sales5.csv', 'lacks net_amount')" in caplog.text


@pytest.mark.parametrize(
    ("name", "text", "message"),
    [
        ("deeper/sales.csv", tiny_shop.csv_text(), "No readable CSV file"),
        ("empty.csv", "", "No readable CSV file"),
        ("other.csv", "name,size\nx,1\n", "other.csv lacks order_id"),
    ],
    ids=["subfolder", "empty", "refused"],
)
def test_load_without_readable_files_preserves_store(
    outputs, tiny_store, tmp_path, name, text, message
):
    load.import_store(tiny_store, outputs)
    file = tmp_path / "exports" / name
    file.parent.mkdir(parents=True)
    file.write_text(text)
    with pytest.raises(MissingDataError, match=message):
        load.load_store(str(tmp_path / "exports"), outputs)
    assert outputs.open_store().order_items.count() == 8


def test_strict_read_raises_and_logs_unexpected_headers(spark, awkward, caplog):
    with pytest.raises(MalformedLinesError):
        load.read_sales(read_table(spark, awkward, "export_lines"), strict=True)
    assert "Files with an unexpected header (3)" in caplog.text


def test_strict_validation_reports_violated_constraints(spark, awkward):
    with pytest.raises(
        ConstraintError, match="not_null on customers.region.*unique on orders"
    ):
        load.validate_lines(read_table(spark, awkward, "order_feed"), strict=True)


def test_import_with_constraint_violations_preserves_store(outputs, tiny_store):
    load.import_store(tiny_store, outputs)
    store_with_duplicates = replace(
        tiny_store, orders=tiny_store.orders.union(tiny_store.orders)
    )
    with pytest.raises(ConstraintError, match=r"unique on orders.order_id \(6\)"):
        load.import_store(store_with_duplicates, outputs)
    assert outputs.open_store().orders.count() == 6


@pytest.mark.parametrize("most_files", [load.MAX_EXPORT_PARTITIONS, 3])
def test_export_is_sorted_by_date_with_nulls_last(
    spark, outputs, awkward, monkeypatch, most_files
):
    monkeypatch.setattr(load, "MAX_EXPORT_PARTITIONS", most_files)
    feed_df = read_table(spark, awkward, "order_feed")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        profile = load.export_sales(feed_df, outputs)

    files = sorted(Path(outputs.path("sales_export")).glob("*.csv"))
    order_dates = []
    for file in files:
        with file.open(newline="") as csv_file:
            order_dates += [
                record["order_date"] or "undated" for record in csv.DictReader(csv_file)
            ]
    assert (
        1 < len(files) <= most_files
        and len(order_dates) == profile.n_rows == feed_df.count()
    )
    assert order_dates == sorted(order_dates) and order_dates[-1] == "undated"


def test_export_can_be_reloaded(spark, outputs, tiny_store):
    load.export_sales(tiny_shop.flat_lines(spark, LINES[:1]), outputs)
    load.export_sales(tiny_shop.flat_lines(spark), outputs)
    load.load_store(outputs.path("sales_export"), outputs, strict=True)
    assert_same_rows(
        reports.top_products(outputs.open_store()), reports.top_products(tiny_store)
    )


class TestQueryStore:
    @pytest.fixture
    def answer(self, spark, outputs, tiny_store):
        load.import_store(tiny_store, outputs)
        return lambda query: texts(
            ask.query_store(spark, outputs.store_folder, query), True
        )

    def test_runs_arbitrary_query_and_preserves_row_order(self, answer):
        query = """
            WITH busy AS (SELECT customer_id FROM orders GROUP BY ALL HAVING count(*) > 1)
            SELECT region, '{orders}' FROM busy JOIN customers USING (customer_id) -- a comment
            ORDER BY region DESC;
        """
        assert answer(query) == ["West {orders}", "East {orders}"]

    def test_allows_comments_after_trailing_semicolon(self, answer):
        assert answer("SELECT count(*) FROM orders; -- how many") == ["6"]
        query = "SELECT '; --', r'\\' AS `;` /* it's; */;\n/* a /* b */ c */ ;"
        assert answer(query) == ["; -- \\"]

    def test_ignores_and_preserves_existing_temp_views(self, spark, answer):
        spark.range(1).createTempView("orders")
        try:
            assert answer("SELECT count(*) FROM orders") == ["6"]
            assert spark.table("orders").count() == 1
        finally:
            spark.catalog.dropTempView("orders")

    def test_query_cannot_modify_store(self, outputs, answer):
        mtimes_before = get_file_mtimes(outputs.folder)
        with pytest.raises(ParseException):
            answer("INSERT INTO products SELECT * FROM products")
        assert get_file_mtimes(outputs.folder) == mtimes_before

    def test_error_names_missing_store_or_table(self, spark, outputs, tiny_store):
        with pytest.raises(MissingDataError, match="outputs/store"):
            ask.query_store(spark, outputs.store_folder, "SELECT 1")
        with VersionHistory(spark, outputs.store_folder).publish() as path:
            StoreTables.at(spark, path).customers.replace(tiny_store.customers)
        with pytest.raises(MissingDataError, match="products"):
            ask.query_store(spark, outputs.store_folder, "SELECT 1")
