"""Exact deduplication using an extendible hash index on shared storage.

A directory maps the leading bits of a text's hash key to a bucket. An overfull bucket is split in
two, and the directory doubles whenever a split needs one more bit (Fagin et al., 1979). One task
handles each bucket's key range: it chains the texts that share a key and compares their bytes, so
a hash collision never merges different texts.

Every row is indexed by its key and digest. A text with a unique key is never compared, so its
bytes are neither shuffled nor rewritten.

Duplicates are combined map-side before the shuffle. A hot key is moved from its bucket's main page
to overflow pages handled by other tasks, and only their partial aggregates are merged afterwards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    length,
    lit,
    pmod,
    sha2,
    shiftright,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.key_filter import mark_candidates
from tillwise.llm.batches import slice_batches
from tillwise.llm.documents import select_kept_documents, text_bytes, text_digest
from tillwise.llm.skew import find_hot_keys, salted_join
from tillwise.workspace import create_scratch_folder, stage

_KEY_BITS = 63
_ENTRY_BYTES = 128
_ID_BYTES = 8
_BATCH_BYTES = 4 << 20

# An overflow page holds about 2**10 rows. Adjacent ids share a page so they can be combined map-side.
_OVERFLOW_BITS = 10

_ENTRY_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "page": pa.int64(),
        "key": pa.int64(),
        "text": pa.binary(),
        "text_sha256": pa.string(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class TextIndex:
    """A persisted index: a hash directory, and pages listing each distinct text's digest and ids.

    The pages also store the ``text`` itself when several rows share its key.
    """

    spark: SparkSession
    folder: str

    def duplicates(self) -> DataFrame:
        """Return the deduplication decision for every indexed row; see `find_exact_duplicates`."""
        entries_df = self._pages().withColumns(
            {
                "keep_id": array_max("doc_ids"),
                "group_size": size("doc_ids").cast("long"),
            }
        )
        overflow_df = entries_df.where("overflow")
        totals_df = overflow_df.groupBy("key", "text").agg(
            F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
        merged_df = salted_join(
            overflow_df.drop("keep_id", "group_size"), totals_df, ["key", "text"]
        )
        groups_df = entries_df.where(~col("overflow")).unionByName(merged_df)
        is_kept = col("doc_id").eqNullSafe(col("keep_id"))
        return groups_df.withColumn("doc_id", explode("doc_ids")).select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )

    def copies_of(self, text: str) -> DataFrame:
        """Return the ``doc_id`` of each indexed row with this text, searching only its bucket."""
        directory_df = self.spark.read.parquet(f"{self.folder}/directory")
        key = _hash_key(lit(text), col("key_mask"))
        slot = call_function("shiftright", key, _KEY_BITS - col("depth"))
        key, bucket = directory_df.select(key, get("buckets", slot.cast("int"))).first()
        chain_df = self._pages().where((col("bucket") == bucket) & (col("key") == key))
        same_digest = col("text_sha256") == sha2(lit(text), 256)
        same_text = coalesce(col("text") == text.encode(), same_digest)
        return chain_df.where(same_text).select(explode("doc_ids").alias("doc_id"))

    def _pages(self) -> DataFrame:
        schema = from_arrow_schema(_ENTRY_SCHEMA).add("overflow", "boolean")
        return self.spark.read.schema(schema).parquet(f"{self.folder}/pages")


def find_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared byte for byte, regardless of length; null is treated as empty. The largest
    ``doc_id`` in each duplicate group is kept. Duplicate input rows are each counted and each get
    an output row with the same decision. A null id is kept only if its group has no non-null id.
    Empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    return build_index(docs_df).duplicates()


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping exactly one full row per text: that with the largest ``doc_id``."""
    return select_kept_documents(docs_df, find_exact_duplicates(docs_df))


def build_index(
    docs_df: DataFrame,
    folder: str | None = None,
    bucket_bytes: int = 8 << 20,
    max_depth: int = 22,
    key_bits: int = _KEY_BITS,
) -> TextIndex:
    """Index ``doc_id`` and ``text`` in a new folder, by default one deleted on application exit.

    The hash directory has at most ``2**max_depth`` slots; past that, buckets exceed ``bucket_bytes``.
    Fewer ``key_bits`` give longer collision chains. None of these three settings affects results.
    """
    spark = docs_df.sparkSession
    folder = folder or create_scratch_folder(spark, "text-index")
    key_mask = (2**key_bits - 1) << (_KEY_BITS - key_bits)
    key = _hash_key(text_bytes(), lit(key_mask)).alias("key")
    keyed_df = docs_df.select("doc_id", text_bytes(), text_digest(), key)
    key_stats_df = stage(
        keyed_df.groupBy("key").agg(
            count("*").alias("count"), F.max(length("text")).alias("size")
        )
    )
    buckets = grow_directory(
        _compute_range_sizes(key_stats_df, bucket_bytes, max_depth), bucket_bytes
    )

    hot_keys_df = find_hot_keys(key_stats_df.drop("size"), 2**_OVERFLOW_BITS)
    overflow_page = 1 + pmod(
        xxhash64(shiftright("doc_id", _OVERFLOW_BITS)), col("_salts")
    )
    candidate_text = when(col("shares_key"), col("text")).alias("text")
    pages_df = (
        mark_candidates(
            keyed_df, key_stats_df.where(col("count") > 1).select("key"), "shares_key"
        )
        .join(hot_keys_df, "key", "left")
        .select(
            zeroifnull(overflow_page).alias("page"),
            "key",
            candidate_text,
            "text_sha256",
            "doc_id",
        )
        .mapInArrow(partial(_assign_buckets, buckets), from_arrow_schema(_ENTRY_SCHEMA))
        .groupBy("bucket", "page")
        .applyInArrow(_build_page, from_arrow_schema(_ENTRY_SCHEMA))
        .withColumn("overflow", col("page") > 0)
    )
    pages_df.write.partitionBy("overflow").parquet(f"{folder}/pages")
    directory = {
        "depth": pa.array([_directory_depth(buckets)], pa.int32()),
        "key_mask": [key_mask],
        "buckets": [buckets],
    }
    spark.createDataFrame(pa.table(directory)).write.parquet(f"{folder}/directory")
    return TextIndex(spark, folder)


def grow_directory(range_sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Split buckets until none exceeds ``capacity``, and return the bucket of each directory slot.

    ``range_sizes`` holds the size in bytes of ``2**n`` equal key ranges, which are never split.
    The initial bucket is number 1, and bucket ``b`` splits into ``2b`` and ``2b + 1``.
    """
    local_depths = np.zeros(1, np.int32)
    while True:
        n_slots = len(local_depths)
        global_depth = _directory_depth(local_depths)
        buckets = np.arange(n_slots, 2 * n_slots, dtype=np.int32) >> (
            global_depth - local_depths
        )
        bucket_sizes = np.bincount(
            buckets, range_sizes.reshape(n_slots, -1).sum(axis=1)
        )[buckets]
        needs_split = (bucket_sizes > capacity) & (
            local_depths < _directory_depth(range_sizes)
        )
        if not needs_split.any():
            return buckets
        local_depths += needs_split
        if local_depths.max() > global_depth:
            local_depths = np.repeat(local_depths, 2)


def _hash_key(text: Column, mask: Column) -> Column:
    return xxhash64(text).bitwiseAND(mask)


def _directory_depth(slots: np.ndarray) -> int:
    return len(slots).bit_length() - 1


def _compute_range_sizes(
    key_stats_df: DataFrame, bucket_bytes: int, max_depth: int
) -> np.ndarray:
    """Estimate main page bytes per key range, using ranges about eight times finer than buckets."""
    entry_bytes = (
        col("size") + _ENTRY_BYTES + _ID_BYTES * least("count", lit(2**_OVERFLOW_BITS))
    )
    total_bytes = key_stats_df.agg(zeroifnull(F.sum(entry_bytes))).first()[0]
    depth = min(max_depth, (8 * total_bytes // bucket_bytes).bit_length())
    prefix = shiftright("key", _KEY_BITS - depth).alias("prefix")
    prefix_totals = (
        key_stats_df.groupBy(prefix).agg(F.sum(entry_bytes).alias("load")).toArrow()
    )
    range_sizes = np.zeros(2**depth)
    range_sizes[prefix_totals["prefix"].to_numpy()] = prefix_totals["load"].to_numpy()
    return range_sizes


def _assign_buckets(
    buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up each row's bucket in the directory, and merge duplicates within each batch."""
    for batch in slice_batches(batches, "text", _BATCH_BYTES):
        bucket_ids = buckets[
            batch["key"].to_numpy() >> (_KEY_BITS - _directory_depth(buckets))
        ]
        *fields, ids = (column.to_pylist() for column in batch.columns)
        yield _merge_duplicate_entries(
            zip(bucket_ids.tolist(), *fields, ([doc_id] for doc_id in ids))
        )


def _build_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one page. Entries are streamed, so only distinct texts are held in memory."""
    yield _merge_duplicate_entries(
        entry
        for batch in batches
        for entry in zip(*(column.to_pylist() for column in batch.columns))
    )


def _merge_duplicate_entries(entries: Iterable[tuple]) -> pa.RecordBatch:
    """Group entries into collision chains by key, and merge the ids of byte-identical texts."""
    chains: dict[tuple[int, int, int], list[tuple[bytes | None, str, list]]] = {}
    for bucket, page, key, text, digest, doc_ids in entries:
        chain = chains.setdefault((bucket, page, key), [])
        for existing_text, existing_digest, existing_ids in chain:
            if existing_digest == digest and existing_text == text:
                existing_ids.extend(doc_ids)
                break
        else:
            chain.append((text, digest, doc_ids))
    merged = [
        (*chain_key, *entry)
        for chain_key in sorted(chains)
        for entry in chains[chain_key]
    ]
    return pa.record_batch(list(zip(*merged)), schema=_ENTRY_SCHEMA)
