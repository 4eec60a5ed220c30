"""A salted join that keeps tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwise.session import get_shuffle_partitions

# Caps the size of the hot key broadcast. Any key excluded by this limit accounts for less than
# 0.01% of the rows.
MAX_HOT_KEYS = 10_000

_ROWS_PER_SALT = 128


def find_hot_keys(counts_df: DataFrame, rows_per_salt: int) -> DataFrame:
    """Return the most frequent keys and their salt counts (``_salts``), with a broadcast hint.

    ``counts_df`` has the key columns and a ``count`` column.
    """
    key_columns = [name for name in counts_df.columns if name != "count"]
    hot_keys_df = (
        counts_df.filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), *key_columns)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = ceil(col("count") / rows_per_salt)
    return broadcast(hot_keys_df.select(*key_columns, num_salts.alias("_salts")))


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join a skewed DataFrame to a lookup table with few rows per join key.

    Rows with a hot key are salted by a hash of all their columns to spread them across tasks, and
    the matching lookup rows are replicated for each salt. ``skewed_df`` is read twice, so it should
    be staged.
    """
    hot_keys_df = find_hot_keys(skewed_df.groupBy(*on).count(), _ROWS_PER_SALT)
    max_salts = lit(4 * get_shuffle_partitions(skewed_df.sparkSession))
    num_salts = least(coalesce("_salts", lit(1)), max_salts)
    salted_df = skewed_df.join(hot_keys_df, list(on), "left").select(
        *skewed_df.columns, pmod(xxhash64(*skewed_df.columns), num_salts).alias("_salt")
    )
    replicated_df = lookup_df.join(hot_keys_df, list(on), "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
