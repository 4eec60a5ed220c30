"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Each fingerprint is split into segments, and each segment is the key of a hash table. Two
fingerprints within the maximum distance nearly match in at least one segment, so it is enough to
enumerate a small Hamming ball around each segment, look up the candidates and verify their full
Hamming distance (Norouzi, Punjani and Fleet, 2012). The search has no false negatives.

Fingerprints are deduplicated before the search. Distances are verified inside the join, so false
positives are dropped early. Skewed buckets are split into bounded blocks and their probes are
salted across tasks. Each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    format_string,
    inline,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillwise.llm.batches import slice_batches
from tillwise.llm.components import (
    EDGE_SCHEMA,
    find_component_roots,
    reduce_partition_edges,
)
from tillwise.llm.documents import select_kept_documents, text_bytes, text_digest
from tillwise.llm.skew import salted_join
from tillwise.workspace import stage

_BITS = 64
_HASH_SEED = 42
_BATCH_BYTES = 4 << 20
_SHINGLE_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    num_segments: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Words are split on ASCII whitespace, and only A-Z are lower-cased. A text shorter than a
    shingle counts as one shingle. Null or blank text has fingerprint zero and is matched like any
    other. A bit set in exactly half of the shingle hashes is zero. Texts are never truncated.

    ``component_id`` is the smallest ``doc_id`` in the connected component. Rows with a null id are
    matched too, but ``component_id`` is null only if every id in the component is null. Duplicate
    rows are preserved. Empty input gives empty output. Other columns are ignored regardless of
    name. See `build_hamming_edges` for ``num_segments``.
    """
    texts_df = docs.select("doc_id", text_bytes())
    components_df = _assign_components(
        texts_df, col("doc_id"), shingle_words, max_distance, num_segments
    )
    return components_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    num_segments: int = 3,
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest ``doc_id``.

    All columns are preserved. Null ids sort last, and ties are broken by the smallest text digest.
    """
    texts_df = docs.select("doc_id", text_digest(), text_bytes())
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "text_sha256")
    components_df = _assign_components(
        texts_df, sort_key, shingle_words, max_distance, num_segments
    )
    return select_kept_documents(
        docs, components_df.withColumn("kept", sort_key == col("first"))
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the text's shingle hashes."""
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    hashes = hash_shingles(text, shingle_words)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def hash_shingles(text: bytes, shingle_words: int) -> Iterator[int]:
    """Return the unsigned XXH64 hash of each space-joined shingle of ``shingle_words`` words."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))


def build_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_segments: int = 3,
    block_size: int = 512,
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.

    ``num_segments`` and ``block_size`` only affect performance. For n fingerprints, segments should
    be about log2(n) bits wide: use three for up to a few billion fingerprints and two beyond that.
    """
    if not 2 <= num_segments <= _BITS or max_distance < 0:
        raise ValueError(
            "A search needs 2 to 64 segments and a distance that is not negative"
        )
    buckets_df = _assign_buckets(fingerprints_df, max_distance, num_segments)
    candidates_df = salted_join(
        _generate_probes(buckets_df),
        _build_bucket_blocks(buckets_df.drop("flips"), block_size),
        ["bucket"],
    )

    def is_within_distance(entry: Column) -> Column:
        return bit_count(entry.bitwiseXOR(col("probe"))).between(1, max_distance)

    matches_df = candidates_df.filter(exists("entries", is_within_distance)).select(
        "probe", "entries"
    )
    return matches_df.mapInArrow(
        partial(_build_edge_batches, max_distance), EDGE_SCHEMA
    )


def _assign_components(
    texts_df: DataFrame,
    sort_key: Column,
    shingle_words: int,
    max_distance: int,
    num_segments: int,
) -> DataFrame:
    """Replace ``text`` with ``fingerprint`` and add ``first``, the component's minimum sort key."""
    schema = (
        texts_df.drop("text").withColumn("fingerprint", lit(None).cast("long")).schema
    )
    fingerprints_df = stage(
        texts_df.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)
    )
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots_df = find_component_roots(
        build_hamming_edges(distinct_df, max_distance, num_segments)
    )
    with_roots_df = stage(
        distinct_df.join(roots_df, col("fingerprint") == col("node"), "left").select(
            "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
        )
    )
    min_keys_df = with_roots_df.groupBy("root").agg(F.min("first").alias("first"))
    component_lookup_df = salted_join(
        with_roots_df.drop("first"), min_keys_df, ["root"]
    ).drop("root")
    return salted_join(fingerprints_df, component_lookup_df, ["fingerprint"])


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _BATCH_BYTES):
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _assign_buckets(
    fingerprints_df: DataFrame, max_distance: int, num_segments: int
) -> DataFrame:
    """Return each fingerprint's ``bucket`` and Hamming ball masks (``flips``) per hash table.

    By the pigeonhole principle, no match is missed: if every segment differed by more than its
    radius, the total distance would exceed ``max_distance``.
    """
    bucket_structs = []
    for table_index in range(min(num_segments, max_distance + 1)):
        shift = table_index * _BITS // num_segments
        width = (table_index + 1) * _BITS // num_segments - shift
        segment = shiftrightunsigned("fingerprint", shift).bitwiseAND(2**width - 1)
        masks = _hamming_ball_masks(
            width, radius=(max_distance - table_index) // num_segments
        )
        bucket_structs.append(
            struct(
                (segment + (table_index << 32)).alias("bucket"), masks.alias("flips")
            )
        )
    return fingerprints_df.select("fingerprint", inline(array(*bucket_structs)))


def _generate_probes(buckets_df: DataFrame) -> DataFrame:
    """Generate the buckets to probe. Pairs are symmetric, so higher buckets are skipped."""
    target_bucket = col("bucket").bitwiseXOR(col("flip"))
    return (
        buckets_df.withColumn("flip", explode("flips"))
        .filter(target_bucket <= col("bucket"))
        .select(target_bucket.alias("bucket"), col("fingerprint").alias("probe"))
    )


def _hamming_ball_masks(width: int, radius: int) -> Column:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bits = [1 << bit for bit in range(width)]
    masks = [
        sum(set_bits)
        for count in range(radius + 1)
        for set_bits in combinations(bits, count)
    ]
    return lit(np.array(masks, np.int64))


def _build_bucket_blocks(buckets_df: DataFrame, block_size: int) -> DataFrame:
    """Build the hash tables, splitting each bucket into rows of about ``block_size`` entries."""
    with_counts_df = salted_join(
        buckets_df, buckets_df.groupBy("bucket").count(), ["bucket"]
    )
    block = pmod(xxhash64("fingerprint"), ceil(col("count") / block_size)).alias(
        "block"
    )
    return with_counts_df.groupBy("bucket", block).agg(
        collect_list("fingerprint").alias("entries")
    )


def _build_edge_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches, "entries", _PAIR_BATCH_SIZE)
    return reduce_partition_edges(
        _find_close_pairs(batch, max_distance) for batch in slices
    )


def _find_close_pairs(batch: pa.RecordBatch, max_distance: int) -> np.ndarray:
    entries = batch["entries"].flatten().to_numpy()
    probes = np.repeat(
        batch["probe"].to_numpy(), batch["entries"].value_lengths().to_numpy()
    )
    is_within_distance = (
        np.bitwise_count((probes ^ entries).view(np.uint64)) <= max_distance
    )
    return np.stack([probes[is_within_distance], entries[is_within_distance]])
