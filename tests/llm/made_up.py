"""Synthetic test documents: artificial languages and edge-case rows."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.datasets import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": "sk ør va ld hu gn ei ts bjø rn".split(),
    "south": "la ci ón be mo ía ro que za pi".split(),
    "east": "ко ва ли ст до ны пре жи ть му".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "no\xa0break and wide\x0bspaces\x1c here",
    "İstanbul ΣΑΣ 𝔘nicode 漢字 e\u0301 \0 \ufeff \ufffd 👩\u200d👩\u200d👧",
    "12 345 ... !!!",
]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = """
    score size key count copies row identity fingerprint first kept text_sha256 block bit start ids
    guess stake weight line host visit pattern title cell shard _salt _salts a.b c`d
""".split()


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate random punctuated text in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        + rng.choice(["", "", "", "", "", "", ",", "."])
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, plus conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [(*row, None, None)[:4] for row in rows])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with edge-case texts, a very long text, a duplicate row and ID, and null IDs."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 200_000)], first_id
        )
    )
    return [
        *rows,
        rows[3],
        (first_id, "the same id again"),
        (None, "one"),
        (None, "nameless text"),
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
