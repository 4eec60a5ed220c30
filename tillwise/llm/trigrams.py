"""A trigram inverted index, with Boolean queries derived from regular expressions.

Every match of ``secret|token`` contains ``sec``, ``ecr``, ``cre`` and ``ret``, or ``tok``, ``oke``
and ``ken``, so documents containing neither set can be skipped (Cox, 2012). Trigrams are three
bytes of the lower-cased text. Posting lists are split into 64-bit bitmaps of consecutive ids, so a
trigram found in every document is not a hot key, and lists are intersected with bitwise operators.

Patterns are parsed with the private parser in Python's ``re``, which has no public equivalent.
"""

import operator
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.documents import sanitize_text

# Maximum number of exact strings that a part of a pattern is expanded into.
_MAX_EXACT_STRINGS = 16
_MAX_CLASS_MEMBERS = 8
_BLOCK_BITS = 6

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        nested = [term.trigrams() for term in self.terms if isinstance(term, Query)]
        return {term for term in self.terms if isinstance(term, str)}.union(*nested)

    def members(self, postings: Column) -> Column:
        """Return the bitmap of matching documents, given a block's trigram-to-bitmap map."""
        bitmaps = [
            (
                zeroifnull(postings[term])
                if isinstance(term, str)
                else term.members(postings)
            )
            for term in self.terms
        ]
        bitwise_op = "bitwiseAND" if self.needs_all else "bitwiseOR"
        return reduce(lambda left, right: getattr(left, bitwise_op)(right), bitmaps)


MATCH_ALL = Query(needs_all=True, terms=())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; `MATCH_ALL` if no trigram is required."""
    return _analyse_sequence(syntax.parse(pattern))[1]


def postings(docs: DataFrame, vocabulary: Collection[str] | None = None) -> DataFrame:
    """Build the full-text index: a ``members`` bitmap for each ``trigram`` and ``block`` of ids.

    Without a ``vocabulary`` every trigram is indexed, so that any later pattern can be looked up.
    """
    lowercased = docs.select(
        doc_block_id(), doc_bit(), lower(sanitize_text()).cast("binary").alias("bytes")
    )
    starts = sequence(lit(1), greatest(length("bytes") - 2, lit(1)))
    trigram = substring("bytes", col("start"), 3).cast("string")
    doc_trigrams = lowercased.withColumn("start", explode(starts)).withColumn(
        "trigram", trigram
    )
    if vocabulary is not None:
        doc_trigrams = doc_trigrams.filter(col("trigram").isin(sorted(vocabulary)))
    return doc_trigrams.groupBy("trigram", "block").agg(bit_or("bit").alias("members"))


def find_candidate_blocks(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``block`` that has candidates, with a bitmap column named after each query."""
    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    bitmap_by_trigram = map_from_entries(collect_list(struct("trigram", "members")))
    blocks = (
        index.filter(col("trigram").isin(sorted(query_trigrams)))
        .groupBy("block")
        .agg(bitmap_by_trigram.alias("postings"))
    )
    query_bitmaps = [
        query.members(col("postings")).alias(name) for name, query in queries.items()
    ]
    has_candidates = reduce(
        operator.or_, [col(name) != 0 for name in queries], lit(False)
    )
    return blocks.select("block", *query_bitmaps).filter(has_candidates)


def doc_block_id() -> Column:
    """Return the id of the posting list block that contains a document."""
    return shiftright(_place(), _BLOCK_BITS).alias("block")


def doc_bit() -> Column:
    """Return a document's bit mask within its block's bitmaps."""
    offset = _place().bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), offset).alias("bit")


def _place() -> Column:
    """Return a document's index position. Collisions merge trigrams, which only adds candidates."""
    return coalesce(col("doc_id").cast("long"), xxhash64("text"))


def _analyse_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the exact strings a sequence of items matches (None if not expanded) and its query."""
    exact_strings, is_exact, conjuncts = {""}, True, []
    for opcode, value in items:
        suffixes, query = _analyse_item(opcode, value)
        if (
            suffixes is not None
            and len(exact_strings) * len(suffixes) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in suffixes
            }
        else:
            conjuncts += [_build_strings_query(exact_strings), query]
            exact_strings, is_exact = suffixes or {""}, False
    return exact_strings if is_exact else None, _all_of(
        [*conjuncts, _build_strings_query(exact_strings)]
    )


def _analyse_item(opcode: object, value: object) -> tuple[set[str] | None, Query]:
    if opcode is syntax.LITERAL:
        return _expand_char_class([(opcode, value)]), MATCH_ALL
    if opcode is syntax.IN:
        return _expand_char_class(value), MATCH_ALL
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode is syntax.BRANCH:
        exact_strings, queries = zip(*map(_analyse_sequence, value[1]))
        return None if None in exact_strings else set().union(*exact_strings), _any_of(
            queries
        )
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = value
        exact_strings, query = _analyse_sequence(body)
        if (min_repeats, max_repeats) == (0, 1) and exact_strings is not None:
            return exact_strings | {""}, MATCH_ALL
        return None, query if min_repeats else MATCH_ALL
    return None, MATCH_ALL


def _expand_char_class(items: list[tuple]) -> set[str] | None:
    """Expand a small class of ASCII literals to its lower-cased characters, or return None.

    Regex engines and ``lower`` case-fold non-ASCII characters differently.
    """
    all_ascii_literals = all(
        opcode is syntax.LITERAL and chr(code).isascii() for opcode, code in items
    )
    if not all_ascii_literals or len(items) > _MAX_CLASS_MEMBERS:
        return None
    return {chr(code).lower() for _, code in items}


def _build_strings_query(exact_strings: set[str]) -> Query:
    minimal_strings = [
        candidate
        for candidate in sorted(exact_strings)
        if not any(other != candidate and other in candidate for other in exact_strings)
    ]
    return _any_of(
        [
            _all_of(text[i : i + 3] for i in range(len(text) - 2))
            for text in minimal_strings
        ]
    )


def _all_of(terms: Iterable[Query | str]) -> Query:
    return _combine(True, [term for term in terms if term != MATCH_ALL])


def _any_of(queries: Collection[Query]) -> Query:
    return MATCH_ALL if MATCH_ALL in queries else _combine(False, queries)


def _combine(needs_all: bool, terms: Iterable[Query | str]) -> Query:
    distinct = tuple(dict.fromkeys(terms))
    is_single_query = len(distinct) == 1 and isinstance(distinct[0], Query)
    return distinct[0] if is_single_query else Query(needs_all, distinct)
