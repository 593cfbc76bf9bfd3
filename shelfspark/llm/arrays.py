"""NumPy and Arrow helpers for processing data within a single task."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Above this many entries in a column, dense multiplication is cheaper than sparse accumulation.
_SPARSE_COLUMN_ENTRIES = 16
_DENSE_COLUMN_BATCH_SIZE = 1024


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive row lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row offsets."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def runs(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_size: int, max_rows: int = 10_000
) -> Iterator[list[pa.Array]]:
    """Yield batch columns in slices, limiting the first column to ``max_size`` bytes or elements.

    A row that exceeds the limit is yielded intact in its own slice.
    """
    for batch in batches:
        first_column = batch.column(0)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(first_column.type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(first_column).fill_null(0).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_size, "right") - 1 - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, max_rows))
            yield batch.slice(start, num_rows).columns
            start += num_rows


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.cast(pa.large_binary()).combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into binary rows split at ``offsets``.

    Spark transfers binary values much faster than arrays.
    """
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Unpack a column produced by ``pack_binary`` into a flat array."""
    return get_bytes_and_offsets(column)[0].view(dtype)


def pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Return one row per non-empty bucket, with its ``bucket`` id and packed ``records``."""
    order = np.argsort(buckets, kind="stable")
    offsets = runs(buckets[order])
    bucket_ids = buckets[order[offsets[:-1]]].astype(np.int32)
    return pa.record_batch(
        {"bucket": bucket_ids, "records": pack_binary(records[order], offsets)}
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and row ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list column."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_dense_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert a list column to a matrix, truncating or zero-padding each row to ``width``.

    ``width`` defaults to the length of the longest row.
    """
    values, offsets = flatten(vectors)
    lengths = np.diff(offsets)
    width = lengths.max(initial=0) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    padded = np.zeros((len(lengths), width), values.dtype)
    value_indices = concat_ranges(offsets[:-1], np.minimum(lengths, width))
    padded[np.arange(width) < lengths[:, None]] = values[value_indices]
    return padded


def normalise_characters(
    texts: Sequence[str], normalise_char: Callable[[str], str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points of ``texts`` and the offset of each text.

    ``normalise_char`` maps a character to its replacement, or to "" to delete it, and is called
    once per distinct character. Each text is padded with a space at both ends, and consecutive
    spaces are collapsed.
    """
    joined = "".join(f" {text} " for text in texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets([len(text) + 2 for text in texts])

    lookup_table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup_table[code_points] = 1
    for code_point in np.flatnonzero(lookup_table):
        lookup_table[code_point] = ord(normalise_char(chr(code_point)) or "\0")
    code_points = lookup_table.take(code_points)
    if not code_points.all():
        offsets -= np.searchsorted(np.flatnonzero(code_points == 0), offsets)
        code_points = code_points[code_points != 0]

    is_space = code_points == SPACE
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    return code_points[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


class IncidenceMatrix(NamedTuple):
    """A sparse binary matrix in CSR layout: column indices and row offsets."""

    columns: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of non-zero entries in each row."""
        return np.diff(self.offsets)


def compute_overlaps(
    left: IncidenceMatrix, right: IncidenceMatrix, weights: np.ndarray | None = None
) -> np.ndarray:
    """Compute the product of ``left`` and the transpose of ``right`` as a dense matrix.

    ``weights`` sets the values of the entries in ``left``, which default to 1.
    """
    height, width = len(left.sizes), len(right.sizes)
    weights = np.ones(len(left.columns)) if weights is None else weights
    order = np.argsort(right.columns)
    sorted_columns = right.columns[order]
    right_rows = offsets_to_row_indices(right.offsets)[order]
    left_rows = offsets_to_row_indices(left.offsets).astype(np.int64)
    match_starts = np.searchsorted(sorted_columns, left.columns)
    match_counts = np.searchsorted(sorted_columns, left.columns, "right") - match_starts

    is_sparse = match_counts <= _SPARSE_COLUMN_ENTRIES
    flat_indices = np.repeat(left_rows[is_sparse] * width, match_counts[is_sparse])
    flat_indices += right_rows[
        concat_ranges(match_starts[is_sparse], match_counts[is_sparse])
    ]
    product = np.bincount(
        flat_indices,
        np.repeat(weights[is_sparse], match_counts[is_sparse]),
        height * width,
    )
    product = product.astype(np.float64, copy=False).reshape(height, width)

    dense_entries = np.flatnonzero(~is_sparse)
    starts, first_indices, column_ids = np.unique(
        match_starts[dense_entries], return_index=True, return_inverse=True
    )
    for low in range(0, len(starts), _DENSE_COLUMN_BATCH_SIZE):
        high = low + _DENSE_COLUMN_BATCH_SIZE
        lengths = match_counts[dense_entries[first_indices[low:high]]]
        in_batch = (low <= column_ids) & (column_ids < high)
        dense_left = np.zeros((height, len(lengths)))
        dense_right = np.zeros((len(lengths), width))
        dense_left[left_rows[dense_entries[in_batch]], column_ids[in_batch] - low] = (
            weights[dense_entries[in_batch]]
        )
        dense_right[
            offsets_to_row_indices(lengths_to_offsets(lengths)),
            right_rows[concat_ranges(starts[low:high], lengths)],
        ] = 1
        product += dense_left @ dense_right
    return product
