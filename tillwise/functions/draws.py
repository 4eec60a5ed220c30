"""Deterministic random numbers derived from a seed and a row's key.

``rand(seed)`` depends on partitioning and row order, so a retried task could produce different
values. Hashing the key gives the same values on every run and every cluster.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tillwise.functions.columns import ColumnOrName

_DOUBLE_BITS = 53


def deterministic_uniform(key: ColumnOrName, seed: int, namespace: str) -> Column:
    """Return a uniform double in [0, 1) for each key. Values are independent across namespaces."""
    key_hash = xxhash64(lit(f"{namespace}:{seed}"), key)
    return shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)
