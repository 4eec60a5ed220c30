"""Extract the visible text from web pages, preserving its layout."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.llm.batches import slice_batches
from tillwise.llm.documents import sanitize_text
from tillwise.llm.html_layout import render
from tillwise.llm.html_tree import parse_html

_BATCH_BYTES = 4 << 20


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Convert each page's ``html`` to one row of ``page_id``, ``url``, ``title`` and ``text``.

    All visible text is kept, including menus, buttons and footers. Blocks start new lines,
    paragraphs are separated by a blank line, list items are marked and indented, and table cells
    are aligned in columns. Scripts, comments and content hidden by attributes, inline styles or
    the page's own CSS are dropped. No scripts are executed and no resources are fetched.

    Pages are parsed in full, and malformed markup is repaired much as in browsers. A null or empty
    page gives an empty text and a null title. Duplicate rows and null ids each get an output row.
    There is no shuffle, and a task holds only one page's tree in memory at a time.
    Empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    sanitized_df = pages_df.select(
        col("page_id").cast("long"), "url", sanitize_text("html")
    )
    return sanitized_df.mapInArrow(
        _render_batches, "page_id long, url string, title string, text string"
    )


def _render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html", _BATCH_BYTES):
        titles, texts = [], []
        for root, title in map(parse_html, batch["html"].to_pylist()):
            titles.append(title)
            texts.append(render(root))
        batch_with_title = batch.drop_columns("html").append_column(
            "title", pa.array(titles, pa.string())
        )
        yield batch_with_title.append_column("text", pa.array(texts, pa.string()))
