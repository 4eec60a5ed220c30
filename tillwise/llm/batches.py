"""Array and batching helpers that keep task memory usage independent of partition size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead, so that empty texts also count towards the batch size limit.
_ROW_BYTES = 64


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) ranges of total size at most ``limit``. An oversized item gets its own."""
    cumulative_sizes = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes, cumulative_sizes[start] + limit, "right"
                )
            )
            - 1,
        )
        yield start, stop
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that hold about ``limit`` bytes or list items of ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy() + _ROW_BYTES
        for start, stop in split_by_size(sizes, limit):
            yield batch.slice(start, stop - start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - offsets(lengths)[:-1], lengths) + np.arange(lengths.sum())


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_column(rows: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list column from one or more arrays of the same type."""
    row_offsets = offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(row_offsets, np.concatenate(rows))
