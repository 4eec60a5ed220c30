"""Tests for table replace, upsert and append, including recovery from interrupted writes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support.compare import texts
from tests.support.failures import get_file_mtimes, stopped_before_publishing
from tillwise.errors import MissingDataError
from tillwise.operators.frames import create_local_df
from tillwise.schemas import LONG, TEXT, schema
from tillwise.sources import files
from tillwise.sources.tables import AppendTable, Table

SCHEMA = schema(key=TEXT, value=LONG)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from strings like ``a1`` (key letter and value)."""
    return lambda *pairs: create_local_df(
        spark, [(pair[0], int(pair[1:])) for pair in pairs], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "stock"), SCHEMA, key=("key",), merge_every=3)


def test_unwritten_table_is_reported_as_missing(table):
    assert not table.exists() and table.read_or_empty().isEmpty()
    with pytest.raises(MissingDataError, match="stock"):
        table.read()


def test_replace_accepts_dataframe_derived_from_same_table(table, rows):
    table.replace(rows("a1", "b2"))
    original_df = table.read()
    table.replace(original_df.filter("value > 1"))
    assert (texts(original_df), texts(table.read())) == (["a 1", "b 2"], ["b 2"])


def test_table_path_supports_special_characters(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "Décor, 100% + more"), SCHEMA, key=("key",))
    table.upsert(rows("a1"))
    table.upsert(rows("b2"))
    assert texts(table.read()) == ["a 1", "b 2"]


def test_replace_preserves_existing_files_in_table_directory(table, rows):
    table.replace(rows("a1"))
    Path(table.folder, "notes.txt").write_text("keep me")
    original_mtimes = get_file_mtimes(table.folder)
    table.replace(rows("b2"))
    assert original_mtimes.items() < get_file_mtimes(table.folder).items()


def test_interrupted_write_leaves_table_unchanged_and_next_write_succeeds(table, rows):
    table.replace(rows("a1"))
    with stopped_before_publishing("stock"):
        table.upsert(rows("a2", "b2"))
    assert texts(table.read()) == ["a 1"] and not table.versions.is_finished()

    table.upsert(rows("c3"))
    assert texts(table.read()) == ["a 1", "c 3"] and table.versions.is_finished()


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(table, rows):
    steps = [
        (["a1", "a2", "b1", "z0"], ["a 1", "a 2", "b 1"]),
        (["a3", "c1", "c1"], ["a 3", "b 1", "c 1", "c 1"]),
        (["a0", "b0"], ["c 1", "c 1"]),
        (["a4"], ["a 4", "c 1", "c 1"]),
        ([], ["a 4", "c 1", "c 1"]),
        (["c2"], ["a 4", "c 2"]),
    ]
    for changes, expected in steps:
        table.upsert(rows(*changes), remove_if=col("value") == 0)
        assert texts(table.read()) == expected
    table.compact()
    assert texts(table.read()) == expected and len(table.versions.live()) == 1


def test_small_and_empty_upserts_do_not_rewrite_base_version(spark, table, rows):
    table.replace(
        spark.range(1_000).select(col("id").cast("string"), "id").toDF(*SCHEMA.names)
    )
    (original_base,) = table.versions.live()
    for n in range(25):
        table.upsert(rows(f"{'abcde'[n % 5]}{n}"))
        started_before = table.versions.started()
        table.upsert(rows())
        assert table.versions.started() == started_before

    *change_sets, current_base = table.versions.live()
    assert current_base == original_base and len(change_sets) == 5
    assert spark.read.schema(SCHEMA).parquet(f"{table.folder}/*").count() < 1_100
    assert texts(table.read())[-6:] == [
        "999 999",
        "a 20",
        "b 21",
        "c 22",
        "d 23",
        "e 24",
    ]


def test_upsert_is_idempotent_per_batch_even_after_compaction(table, rows):
    for batch_id in range(5):
        table.upsert(rows(f"a{batch_id}"), batch_id=batch_id)
        table.upsert(rows("a99"), batch_id=batch_id)
        assert texts(table.read()) == [f"a {batch_id}"]
    table.compact()
    table.upsert(rows("a99"), batch_id=4)
    assert texts(table.read()) == ["a 4"]


def test_replayed_or_interrupted_batch_is_appended_exactly_once(spark, tmp_path, rows):
    log = AppendTable(spark, str(tmp_path / "log"), SCHEMA)
    log.append(rows("a1"), batch_id=0)
    with stopped_before_publishing("log"):
        log.append(rows("a1", "b2"), batch_id=1)
    for _ in range(2):
        log.append(rows("a1", "b2"), batch_id=1)
    assert texts(log.read()) == ["a 1", "a 1", "b 2"]


def test_append_table_read_avoids_per_batch_existence_checks(
    spark, tmp_path, rows, monkeypatch
):
    log = AppendTable(spark, str(tmp_path / "log"), SCHEMA, merge_every=4)
    for batch_id in range(17):
        for _ in range(2):
            log.append(rows(f"a{batch_id}"), batch_id)

    calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files, "exists", lambda *args: calls.append(args) or original_exists(*args)
    )
    assert (
        texts(log.read()) == [f"a {batch_id}" for batch_id in range(17)]
        and len(calls) == 2
    )
