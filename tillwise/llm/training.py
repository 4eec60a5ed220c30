"""Fold assignment and sampling of classifier training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, map_from_arrays

from tillwise.functions.draws import deterministic_uniform

MAX_CLASSES = 1_000


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    The result is false for a null id.
    """
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return remainder.eqNullSafe(fold)


def balanced_sample(
    df: DataFrame, label_col: str, key: Column, size: int, seed: int
) -> DataFrame:
    """Sample at most ``size`` rows in random order, balanced across the values of ``label_col``.

    A class smaller than its quota keeps all its rows. The random draw depends only on ``key`` and
    ``seed``. Raises `ValueError` if the label has more than `MAX_CLASSES` distinct values.
    """
    class_counts = df.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    if not class_counts:
        return df
    fractions = map_from_arrays(
        lit([value for value, _ in class_counts]),
        lit([size / len(class_counts) / count for _, count in class_counts]),
    )
    sampled = df.filter(
        deterministic_uniform(key, seed, "examples") < fractions[col(label_col)]
    )
    return sampled.orderBy(
        deterministic_uniform(key, seed, "example-order"), *df.columns
    ).limit(size)
