"""Tests for identifying versions that are safe to delete."""

from pathlib import Path

from tests.support.failures import stopped_before_publishing
from tillwise.plans.retention import list_superseded_folders
from tillwise.sources.tables import AppendTable
from tillwise.sources.written_store import write_store


def test_lists_only_superseded_and_abandoned_versions(spark, outputs, tiny_store):
    assert list_superseded_folders(outputs) == []
    products_df = tiny_store.products
    write_store(tiny_store, outputs.store_folder)
    products_table = write_store(tiny_store, outputs.store_folder).products
    products_table.replace(products_df)
    with stopped_before_publishing("products"):
        products_table.upsert(products_df)
    products_table.upsert(products_df)
    products_table.versions.begin()

    log_table = AppendTable(spark, outputs.path("live/log"), products_df.schema)
    for batch_id in range(2):
        log_table.append(products_df, batch_id)
    Path(outputs.path("notes.txt")).write_text("not a result")

    assert [
        path.removeprefix(outputs.folder) for path in list_superseded_folders(outputs)
    ] == [
        "/store/v00000001",
        "/store/v00000002/products/v00000001",
        "/store/v00000002/products/v00000003-changes",
    ]
