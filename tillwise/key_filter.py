"""Prefilter a large table against a large set of keys without shuffling the table.

The keys are summarised in a split-block Bloom filter (Putze et al., 2007): a key's hash selects a
block and sets one bit in each of the block's words. Unlike the keys, the filter has a bounded size
and can always be broadcast. It has no false negatives, and an exact check removes false positives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)

# Caps the broadcast at about 30 MB. The false positive rate rises beyond ten million keys.
MAX_BLOCKS = 350_000

# Up to this many keys, joins skip the Bloom filter because Spark broadcasts the keys automatically.
FEW_KEYS = 5_000

_KEYS_PER_BLOCK = 32

# For each word of a block, the SQL expression for the bit that a hash sets in it.
_BITS = {
    f"_word{n}": f"shiftleft(1L, int(shiftright(_hash, {58 - 6 * n}) & 63))"
    for n in range(8)
}


def mark_candidates(df: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    """Add a boolean column that is true for every row matching a key, plus some false positives.

    The columns of ``keys_df`` must exist in ``df`` with the same types; matching is null-safe.
    ``keys_df`` is read twice, so it should be staged.
    """
    return _probe_bloom_filter(df, keys_df, keys_df.count(), name)


def narrow(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter to the rows matching a key, plus some false positives, ahead of an exact join.

    If the result is the left side of that join, use an inner join: Spark would push a semi-join
    below the filter. See `mark_candidates` for the arguments.
    """
    n_keys = keys_df.count()
    if n_keys <= FEW_KEYS:
        return df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
    return (
        _probe_bloom_filter(df, keys_df, n_keys, "_candidate")
        .filter("_candidate")
        .select(df.columns)
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match none of the keys. Only candidate matches are shuffled.

    Takes the same DataFrames as `mark_candidates`, but reads both more than once.
    """
    # Spark can split skewed partitions only on the left side of these joins, so deduplicate the keys.
    n_keys = keys_df.count()
    distinct_keys_df = keys_df.distinct()
    if n_keys <= FEW_KEYS:
        return df.join(distinct_keys_df, keys_df.columns, "left_anti").select(
            df.columns
        )
    flagged_df = _probe_bloom_filter(df, keys_df, n_keys, "_candidate")
    # Spark would push an anti-join below the filter, but leaves an outer join in place.
    lookup_df = distinct_keys_df.withColumn("_found", lit(True))
    joined_df = flagged_df.filter("_candidate").join(lookup_df, keys_df.columns, "left")
    false_positives_df = joined_df.filter(isnull("_found")).select(df.columns)
    return (
        flagged_df.filter(~col("_candidate"))
        .select(df.columns)
        .unionByName(false_positives_df)
    )


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, n_keys: int, name: str
) -> DataFrame:
    key_hash = xxhash64(*keys_df.columns).alias("_hash")
    block = pmod("_hash", lit(min(MAX_BLOCKS, 1 + n_keys // _KEYS_PER_BLOCK))).alias(
        "_block"
    )
    words = [expr(f"bit_or({bit}) AS {word}") for word, bit in _BITS.items()]
    blocks_df = keys_df.select(key_hash).groupBy(block).agg(*words)
    probed_df = (
        df.select("*", key_hash)
        .select("*", block)
        .join(broadcast(blocks_df), "_block", "left")
    )
    all_bits_set = expr(
        " AND ".join(f"({word} & {bit}) != 0" for word, bit in _BITS.items())
    )
    return probed_df.select(*df.columns, coalesce(all_bits_set, lit(False)).alias(name))
