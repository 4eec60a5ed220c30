"""Column expressions for documents, and helpers that apply an operator's decisions to full rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    md5,
    min_by,
    sha2,
    struct,
    to_json,
)

from tillwise.workspace import stage


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def text_bytes() -> Column:
    """Return the raw bytes of the text, treating null as empty."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def text_digest() -> Column:
    """Return the text's SHA-256, which distinguishes rows with a duplicate or null ``doc_id``."""
    return sha2(text_bytes(), 256).alias("text_sha256")


def select_kept_documents(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row for each document marked ``kept``. Otherwise like `replicate_documents`."""
    return _apply_decisions(docs_df, decisions_df, bool_or("kept").cast("long"), ())


def replicate_documents(
    docs_df: DataFrame, decisions_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Replicate each document, with all its columns, ``copies`` times.

    ``decisions_df`` has one row per row of ``docs_df``, keyed by ``doc_id``, ``text_sha256`` and
    the columns in ``extra_keys``. Rows with the same key are duplicates of one document: their
    ``copies`` are summed, and if the sum differs from their row count, a single representative
    row is replicated instead.
    """
    return _apply_decisions(docs_df, decisions_df, F.sum("copies"), extra_keys)


def _apply_decisions(
    docs_df: DataFrame,
    decisions_df: DataFrame,
    copies_agg: Column,
    extra_keys: Sequence[str],
) -> DataFrame:
    changes_df = stage(
        decisions_df.groupBy(
            struct("doc_id", "text_sha256", *extra_keys).alias("identity")
        )
        .agg(count("*").alias("repeats"), copies_agg.alias("copies"))
        .filter(col("repeats") != col("copies"))
    )
    # Decisions grow with the corpus, so they are never broadcast. They are much narrower than the
    # documents, so use them as the build side of a shuffle hash join to avoid sorting the texts.
    joined_df = docs_df.select(
        struct("doc_id", text_digest(), *extra_keys).alias("identity"),
        struct("*").alias("row"),
    ).join(changes_df.hint("shuffle_hash"), "identity", "left")

    selected_df = joined_df.filter(coalesce("repeats", lit(1)) == 1).select(
        "row", "copies"
    )
    needs_representative = (col("repeats") > 1) & (col("copies") > 0)
    if not changes_df.filter(needs_representative).isEmpty():
        representatives_df = (
            joined_df.filter(needs_representative)
            .groupBy("identity", "copies")
            .agg(min_by("row", md5(to_json("row"))).alias("row"))
        )
        selected_df = selected_df.unionByName(
            representatives_df.select("row", "copies")
        )
    replicas = array_repeat(lit(0), coalesce("copies", lit(1)).cast("int"))
    return selected_df.select("row", explode(replicas)).select("row.*")
