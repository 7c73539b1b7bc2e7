"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Multipliers from the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed, non-negative 63-bit values."""
    hashes = values.astype(np.uint64)
    for multiplier in _HASH_MULTIPLIERS:
        hashes ^= hashes >> np.uint64(30)
        hashes *= multiplier
    return ((hashes ^ (hashes >> np.uint64(31))) >> np.uint64(1)).view(np.int64)


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Segments may be empty."""
    return np.diff(sizes_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    This is several times faster when a key and its index can be packed into 63 bits.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= 2**index_bits - 1
    return packed


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their starts and ends in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def to_list_array(
    bounds: Sequence[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array with one row per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array, skipping null rows."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def pack_indexes(indexes: np.ndarray) -> bytes:
    """Serialize a large array of 32-bit indexes to one binary value, byte-shuffled for better compression."""
    return indexes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_indexes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialize the ``pack_indexes`` value in the first row of ``column``."""
    return (
        np.stack(np.frombuffer(column[0].as_py(), np.uint8).reshape(4, -1), axis=1)
        .view("<i4")
        .ravel()
    )


def single_row_table(**fields: np.ndarray | pa.Array | bytes | float) -> pa.Table:
    """Build a single-row table, storing array arguments as list columns."""
    columns = [
        [value] if np.isscalar(value) else to_list_array([0, len(value)], value)
        for value in fields.values()
    ]
    return pa.table(columns, list(fields))


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))
