"""Ad hoc SQL queries over the persisted store."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.written_store import open_store

# Matches a comment, a semicolon, or (group 1) a quoted token or any other non-whitespace character.
_SQL_TOKEN_PATTERN = re.compile(
    r"""--[^\n]* | /\*(?:/\*.*?\*/|.)*?\*/ | ;
      | (\b[rR]'[^']*' | \b[rR]"[^"]*" | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*` | \S)""",
    re.DOTALL | re.VERBOSE,
)


def query_store(spark: SparkSession, store_folder: str, query: str) -> DataFrame:
    """Run a Spark SQL query over ``customers``, ``products``, ``orders`` and ``order_items``.

    The four tables are bound as CTEs, so session views with the same names are neither read nor
    modified. The query runs as a subquery, which makes it read-only. A trailing semicolon and
    trailing comments are allowed.
    """
    tables = open_store(spark, store_folder).tables()
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    end = max(
        (token.end() for token in _SQL_TOKEN_PATTERN.finditer(query) if token[1]),
        default=0,
    )
    escaped_query = query[:end].replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes}\n(\n{escaped_query}\n)", **tables)
