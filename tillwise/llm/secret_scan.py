"""Credential scanning with a trigram index, using only built-in DataFrame functions.

A rule's regular expression runs only on the documents that its trigram query selects. A rule
without required trigrams, such as a run of hex digits, scans every document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    col,
    concat,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tillwise.llm import trigrams
from tillwise.llm.documents import sanitize_text
from tillwise.operators.frames import make_struct
from tillwise.workspace import stage

_SPANS_TYPE = "array<struct<start:int,rule:int,end:int>>"
_PREFIX_SUM_BLOCK_SIZE = 256


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    The pattern must behave the same in Java and Python, and must not match the empty string.
    Leftmost non-overlapping matches are found first, then dropped if capture group ``group`` is
    shorter than ``min_length`` characters. A span covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Secrets identified by their context or character set.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Secrets in publicly documented formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` (``kind``, ``start``, ``end``) for each input row.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start,
    then by rule order, and spans from different rules may overlap. Texts are never truncated, and
    null or empty text has no spans. Duplicate rows and null ids are preserved. Empty input gives
    empty output. Other columns are ignored regardless of name.

    ``index`` is a precomputed `trigrams.postings` result for the same documents. If omitted, the
    posting lists that the rules need are built first.
    """
    queries = {
        f"rule_{i}": trigrams.build_trigram_query(rule.pattern)
        for i, rule in enumerate(rules)
    }
    selective_queries = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    if index is None:
        vocabulary = set().union(
            *(query.trigrams() for query in selective_queries.values())
        )
        index = trigrams.postings(docs, vocabulary)
    texts_df = docs.select(
        "doc_id", sanitize_text(), trigrams.doc_block_id(), trigrams.doc_bit()
    )
    flagged_df = texts_df.join(
        stage(trigrams.find_candidate_blocks(index, selective_queries)), "block", "left"
    )

    rule_spans = []
    for rule_index, (name, rule) in enumerate(zip(queries, rules)):
        spans = _find_rule_spans(col("text"), rule, rule_index)
        if name in selective_queries:
            spans = when(col(name).bitwiseAND(col("bit")) != 0, spans)
        rule_spans.append(spans)
    sorted_spans = sort_array(
        flatten(array_compact(array(*rule_spans).cast(f"array<{_SPANS_TYPE}>")))
    )
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")
    secrets = transform(
        sorted_spans,
        lambda span: make_struct(kind=kinds[span.rule], start=span.start, end=span.end),
    )
    return flagged_df.select("doc_id", secrets.alias("secrets"))


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the rule's spans, or null if its pattern does not match.

    Spark does not expose match offsets, so they are computed as prefix sums of the lengths of the
    matches and the gaps between them.
    """
    pattern = lit(rule.pattern)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        hits = arrays_zip(
            matches.alias("match"),
            regexp_extract_all(text, pattern, rule.group).alias("tested"),
            _blocked_prefix_sums(offset_deltas).alias("end"),
        ).cast("array<struct<match:string,tested:string,end:int>>")
        return transform(
            F.filter(hits, lambda hit: length(hit["tested"]) >= rule.min_length),
            lambda hit: struct(
                hit["end"] - length(hit["match"]), lit(rule_index), hit["end"]
            ),
        ).cast(_SPANS_TYPE)

    matches = regexp_extract_all(text, pattern, 0)
    return _evaluate_once(
        matches, lambda extracted: when(size(extracted) > 0, build_spans(extracted))
    )


def _blocked_prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array in blocks, since each append copies the array."""

    def sum_within_blocks(values: Column) -> Column:
        block_starts = sequence(lit(1), size(values), lit(_PREFIX_SUM_BLOCK_SIZE))
        return transform(
            block_starts,
            lambda start: _prefix_sums(F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE)),
        )

    def add_block_offsets(blocks: Column) -> Column:
        running_totals = _prefix_sums(transform(blocks, _last_element))
        return flatten(
            zip_with(
                blocks,
                running_totals,
                lambda sums, total: transform(
                    sums, lambda x: x + total - _last_element(sums)
                ),
            )
        )

    return _evaluate_once(_evaluate_once(numbers, sum_within_blocks), add_block_offsets)


def _prefix_sums(numbers: Column) -> Column:
    return aggregate(
        numbers,
        array().cast("array<int>"),
        lambda acc, x: concat(acc, array(zeroifnull(_last_element(acc)) + x)),
    )


def _last_element(values: Column) -> Column:
    return try_element_at(values, lit(-1))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
