"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Each source's documents are assigned consecutive intervals with lengths equal to their expected
copy counts. After a random offset per source, a document gets one copy for every integer in its
interval, which rounds the expected count up or down without bias. Because documents are sorted by
size, a source's sampled word count differs from its target by less than its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillwise.functions.draws import deterministic_uniform
from tillwise.llm.documents import replicate_documents, text_digest, sanitize_text
from tillwise.llm.skew import salted_join
from tillwise.operators.ranking import number_rows, running_total
from tillwise.workspace import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Interval lengths are fixed-point integers (ticks), so their sums do not depend on partitioning.
_TICKS_PER_COPY = 10**12


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute the copy count for each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (per source), ``taken``
    (words across all copies), ``copies`` and ``source``. See `compute_source_targets` for the
    parameters.

    Null text counts as zero words, and long text is not truncated. A null source is treated as its
    own source. Duplicate rows and null ids are sampled like any other row; documents of equal size
    are ordered pseudo-randomly by id. Empty input gives empty output, and results are deterministic.
    Other columns are ignored regardless of their names.
    """
    plan = _assign_copy_counts(
        docs.select("doc_id", "source", _word_count()),
        weights,
        budget,
        max_epochs,
        seed,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Replicate each document by its `plan_mix` copy count, preserving all columns."""
    doc_sizes = docs.select("doc_id", "source", _word_count(), text_digest())
    return replicate_documents(
        docs,
        _assign_copy_counts(doc_sizes, weights, budget, max_epochs, seed),
        ["source"],
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    numbered_sources = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = get(
        lit(list(weight_cycle)), ((col("place") - 1) % len(weight_cycle)).cast("int")
    )
    return numbered_sources.select("source", weight.alias("weight"))


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` word count to each row of ``sources`` (``source``, ``source_size``).

    Allocates ``budget`` times the total word count in proportion to ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed. Weights are summed per source; a source without a positive weight gets zero.
    """
    source_weights = weights.groupBy(col("source").alias("weighed")).agg(
        F.sum("weight").alias("weight")
    )
    weighted_sources = stage(
        sources.join(
            source_weights, col("source").eqNullSafe(col("weighed")), "left"
        ).select(
            *sources.columns,
            greatest(col("weight").cast("double"), lit(0.0)).alias("weight")
        )
    )
    max_words = col("source_size") * float(max_epochs)
    words_per_weight = _solve_words_per_weight(weighted_sources, budget, max_words)
    target = least(col("weight") * words_per_weight, max_words)
    return weighted_sources.select(*sources.columns, target.alias("target"))


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_words: Column
) -> float:
    """Solve for words per unit weight by water-filling, moving the excess to uncapped sources."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget
            - zeroifnull(F.sum(when(is_capped, max_words))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight
        prev_num_capped = num_capped


def _word_count() -> Column:
    return regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long").alias("size")


def _copies_to_ticks(copies: Column) -> Column:
    return floor(copies * _TICKS_PER_COPY).cast("decimal(18,0)")


def _assign_copy_counts(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to each row.

    Prefix sums are computed globally over range partitions, then each source's start is subtracted,
    so a large source is spread over many tasks. The join key is wrapped in a struct to be null-safe.
    """
    join_key = struct("source").alias("line")
    doc_sizes = stage(doc_sizes)
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    source_rates = compute_source_targets(
        sources, weights, budget, max_epochs
    ).withColumn("ticks", _copies_to_ticks(sampling_rate))
    source_ticks = col("ticks") * col("documents")
    source_intervals = running_total(source_rates, ["source"], source_ticks).select(
        join_key,
        "source_size",
        "target",
        "ticks",
        (col("running_total") - source_ticks).alias("start"),
    )

    sort_keys = [
        "source",
        "size",
        deterministic_uniform("doc_id", seed, "mix-order"),
        *doc_sizes.columns,
    ]
    doc_intervals = running_total(
        salted_join(doc_sizes.select("*", join_key), source_intervals, ["line"]),
        sort_keys,
        "ticks",
    )
    offset = _copies_to_ticks(deterministic_uniform("source", seed, "mix-offset"))
    end = col("running_total") - col("start") + offset
    return doc_intervals.withColumn(
        "copies", _ticks_to_copies(end) - _ticks_to_copies(end - col("ticks"))
    )


def _ticks_to_copies(ticks: Column) -> Column:
    return call_function("div", ticks, lit(_TICKS_PER_COPY))
