"""Tests for CSV result and export file I/O, using synthetic edge-case strings."""

import csv
import gzip
from itertools import product
from pathlib import Path

import pytest

from tests.support.awkward_shop import EDGE_CASE_TEXTS
from tests.support.compare import assert_same_rows, sorted_tuples
from tests.support.datasets import create_df, settings
from tests.support.failures import read_csv_records, stopped_before_publishing
from tillwise.errors import MissingDataError
from tillwise.schemas import TEXT, schema
from tillwise.sources import files
from tillwise.sources.csv_tables import CsvTable, read_csv, save_csv
from tillwise.sources.exports import read_export_lines

SPECIAL_CHARACTERS = ',"\\\n\r \t#a\0é\ufeff'


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    combos = [
        "".join(chars)
        for n in range(4)
        for chars in product(SPECIAL_CHARACTERS, repeat=n)
    ]
    values = [None, *EDGE_CASE_TEXTS, *combos, "x" * 100_000]
    df = create_df(
        spark, "a string, b string, c string", [(value,) * 3 for value in values]
    )
    assert_same_rows(save_csv(df, str(tmp_path / "texts")), df)


def test_writes_standard_csv_with_header(spark, tmp_path):
    df = create_df(spark, "name string, size int", [('a "b", \\', 1)])
    output_dir = CsvTable(spark, str(tmp_path / "sizes"), df.schema).replace(df)
    (file,) = Path(output_dir).glob("*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        ["name", "size"],
        ['a "b", \\', "1"],
    ]


class TestFixedFolder:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = CsvTable(spark, str(tmp_path / "ids"), spark.range(0).schema)
        table.replace(spark.range(1))
        return table

    def test_replace_overwrites_data_at_same_path(self, spark, table):
        assert table.replace(spark.range(5, 7)) == table.path
        assert (
            read_csv_records(table.path) == [{"id": "5"}, {"id": "6"}]
            and table.is_finished()
        )

    def test_interrupted_write_preserves_existing_files(self, spark, table):
        with stopped_before_publishing("ids"):
            table.replace(spark.range(5, 7))
        assert read_csv_records(table.path) == [{"id": "0"}] and not table.is_finished()

    @pytest.mark.parametrize(
        ("failing", "left"), [("incoming", 0), (("incoming", "replaced"), 5)]
    )
    def test_failure_between_renames_causes_no_data_loss(
        self, spark, table, failing, left
    ):
        def failing_move(session, source, target, original_move=files.move):
            if source.endswith(failing):
                raise OSError("stopped by the test")
            original_move(session, source, target)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
            patch.setattr(files, "move", failing_move)
            table.replace(spark.range(5, 6))
        assert sorted_tuples(table.read()) == [(left,)] and not table.is_finished()
        table.replace(spark.range(8, 9))
        assert read_csv_records(table.path) == [{"id": "8"}]


def test_read_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), schema(a=TEXT, b=TEXT)).collect()


def test_export_lines_are_numbered_sequentially_across_files_and_splits(
    spark, tmp_path
):
    contents = {
        "a 100%+.csv": [f"first {n}" for n in range(900)],
        "b.csv": ["second", "", "third"],
        "c.csv.gz": ["packed"],
    }
    (tmp_path / "a 100%+.csv").write_text("\n".join(contents["a 100%+.csv"]))
    (tmp_path / "b.csv").write_text(
        "\r\n".join(contents["b.csv"]), encoding="utf-8-sig"
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"packed\n"))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = sorted_tuples(read_export_lines(spark, str(tmp_path)))
    expected_lines = [
        (name, text) for name, lines in contents.items() for text in lines
    ]
    assert actual == [(number, *line) for number, line in enumerate(expected_lines, 1)]


def test_missing_exports_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingDataError, match="nowhere"):
        read_export_lines(spark, str(tmp_path / "nowhere"))
