"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Based on Cox, Garofalo, Rosone and Sciortino (2016), "Lightweight LCP construction for very large collections of
strings". Strings are right-aligned and processed column by column. Each pass inserts one symbol of every string, adding
that string's next longer suffix, and copies the BWT and LCP arrays from the previous pass's file to a new one.

The cost of a pass is proportional to everything inserted so far, so the number of passes must stay small. Each symbol
is therefore a group of bytes, and each text is inserted once per possible group alignment. That still yields one suffix
per byte. A text may also be an array of word ids, which then take the place of its bytes.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from venuemill.llm.arrays import sizes_to_bounds, run_start_mask, stable_argsort

_SYMBOL_DTYPE = np.int32
# Wider symbols need fewer passes but are more expensive to compare.
_MAX_SYMBOL_WIDTH, _MIN_SYMBOLS_PER_REPEAT = 40, 3


class PassFiles:
    """File storage for the latest pass's BWT and LCP arrays, using only sequential I/O."""

    def __init__(self, filesystem: FileSystem, directory: str):
        self._files = filesystem
        self._folder = directory
        self._passes = 0

    def write(self, bwt: np.ndarray, lcp: np.ndarray) -> None:
        self._passes += 1
        self._rows, self._prefix_type = len(bwt), lcp.dtype
        with self._files.open_output_stream(f"{self._folder}/{self._passes}") as stream:
            stream.write(bwt)
            stream.write(lcp)

    def consume(self) -> tuple[np.ndarray, np.ndarray]:
        path = f"{self._folder}/{self._passes}"
        arrays = np.empty(self._rows, _SYMBOL_DTYPE), np.empty(
            self._rows, self._prefix_type
        )
        with self._files.open_input_stream(path) as stream:
            if any(stream.readinto(array) != array.nbytes for array in arrays):
                raise OSError(f"{path} is incomplete.")
        self._files.delete_file(path)
        return arrays


@contextmanager
def pass_files(parent_uri: str) -> Iterator[PassFiles]:
    """Yield ``PassFiles`` backed by a temporary directory that is unique to this task attempt and deleted on exit."""
    # Hadoop does not percent-encode its URIs, and uses its own S3 schemes (s3a, s3n).
    uri = (
        quote(re.sub(r"\As3[an]:", "s3:", parent_uri), safe=":/@")
        if urlsplit(parent_uri).scheme
        else parent_uri
    )
    filesystem, parent_path = FileSystem.from_uri(uri)
    temp_dir = f"{parent_path}/{uuid.uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        yield PassFiles(filesystem, temp_dir)
    finally:
        filesystem.delete_dir(temp_dir)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over non-empty, half-open ranges by repeatedly doubling the window width."""
    minima = values[starts]
    pending = np.flatnonzero(ends - starts > 1)
    width = 1
    while len(pending):
        is_covered = ends[pending] - starts[pending] <= 2 * width
        covered = pending[is_covered]
        pending = pending[~is_covered]
        minima[covered] = np.minimum(
            values[starts[covered]], values[ends[covered] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


def _scan_ranks_and_lcp(
    bwt: np.ndarray, lcp: np.ndarray, rows: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rank of the symbol at each of ``rows``, and the extended suffix's LCP with its two neighbors."""
    symbols = bwt[rows].astype(np.int64)
    is_queried = np.zeros(alphabet_size, bool)
    is_queried[symbols] = True
    matching_rows = np.flatnonzero(is_queried.take(bwt))
    occurrences = np.sort(bwt[matching_rows].astype(np.int64) << 32 | matching_rows)
    is_first = run_start_mask(occurrences >> 32)
    positions = occurrences & 2**32 - 1
    repeat_idx = np.flatnonzero(~is_first)
    predecessor_lcp = np.zeros(len(positions) + 1, lcp.dtype)
    predecessor_lcp[repeat_idx] = 1 + _range_minima(
        lcp, positions[repeat_idx - 1] + 1, positions[repeat_idx] + 1
    )
    query_idx = np.searchsorted(occurrences, symbols << 32 | rows)
    run_starts = np.maximum.accumulate(np.arange(len(positions)) * is_first)
    return (
        query_idx - run_starts[query_idx],
        predecessor_lcp[query_idx],
        predecessor_lcp[query_idx + 1],
    )


def build_bwt(columns: list[np.ndarray], files: PassFiles) -> list[np.ndarray]:
    """Write the collection's BWT and LCP arrays to ``files``, and return the rows inserted by each pass.

    ``columns[j]`` holds the j-th symbol from the end of each string that has one, longest strings first. Symbols are
    positive; 0 is the end-of-string sentinel, and the empty suffixes sort first.
    """
    n_strings = len(columns[0])
    n_symbols = max(column.max() for column in columns) + 1
    rows = np.arange(n_strings)
    rows_by_pass = []
    c_table = np.zeros(n_symbols, np.int32)
    files.write(
        columns[0].astype(_SYMBOL_DTYPE),
        np.zeros(n_strings, np.min_scalar_type(len(columns))),
    )
    for column, next_column in pairwise([*columns, columns[0][:0]]):
        bwt, lcp = files.consume()
        order = stable_argsort(column.astype(np.int64) * len(bwt) + rows[: len(column)])
        symbols = column[order]
        ranks, predecessor_lcp, successor_lcp = _scan_ranks_and_lcp(
            bwt, lcp, rows[order], n_symbols
        )
        c_table += np.arange(len(column) + 1, dtype=np.int32).repeat(
            np.diff(symbols, prepend=-1, append=n_symbols - 1)
        )
        new_rows = n_strings + c_table[symbols] + ranks

        size = len(bwt) + len(new_rows)
        is_existing = np.ones(size, bool)
        is_existing[new_rows] = False
        next_bwt = np.empty(size, _SYMBOL_DTYPE)
        next_lcp = np.empty(size + 1, lcp.dtype)
        next_bwt[is_existing], next_lcp[:size][is_existing] = bwt, lcp
        next_bwt[new_rows] = np.pad(next_column, (0, len(column) - len(next_column)))[
            order
        ]
        next_lcp[new_rows + 1] = successor_lcp
        next_lcp[new_rows] = predecessor_lcp
        files.write(next_bwt, next_lcp[:size])

        rows = np.empty_like(new_rows)
        rows[order] = new_rows
        rows_by_pass.append(rows)
    return rows_by_pass


def _encode_symbols(data: bytes, width: int, offsets: np.ndarray) -> np.ndarray:
    """Dictionary-encode the ``width`` bytes at each offset as a positive, collision-free symbol id."""
    ngrams = np.ndarray(len(data) - width + 1, f"V{width}", data, strides=(1,))[offsets]
    ngram_array = pa.Array.from_buffers(
        pa.binary(width), len(ngrams), [None, pa.py_buffer(ngrams)]
    )
    return ngram_array.dictionary_encode().indices.to_numpy() + 1


def find_repeat_offsets(
    texts: list[bytes] | list[np.ndarray],
    length: int,
    files: PassFiles,
    ends_only: np.ndarray | None = None,
) -> np.ndarray:
    """Return the offsets, in the concatenated texts, of ``length``-byte substrings that occur more than once.

    Every text must have at least ``length`` bytes, and substrings never cross text boundaries. A text flagged in
    ``ends_only`` is inserted only at the alignments of its first and last substring, so its others may be missed.
    """
    max_width = min(length // _MIN_SYMBOLS_PER_REPEAT, _MAX_SYMBOL_WIDTH)
    width = max(
        (divisor for divisor in range(1, max_width + 1) if length % divisor == 0),
        default=1,
    )
    bounds = sizes_to_bounds([len(text) for text in texts])
    item_bytes = memoryview(texts[0]).itemsize
    ends = (bounds[1:, None] - np.arange(width)).ravel()
    sizes, remainders = np.divmod(ends - bounds[:-1].repeat(width), width)
    if ends_only is not None:
        sizes[
            ends_only.repeat(width)
            & (remainders > 0)
            & (ends < bounds[1:].repeat(width))
        ] = 0
    longest_first = np.argsort(-sizes, kind="stable")[
        : np.count_nonzero(sizes >= length // width)
    ]
    ends, sizes = ends[longest_first], sizes[longest_first]
    offsets = [
        ends[: np.count_nonzero(sizes >= depth)] - depth * width
        for depth in range(1, sizes[0] + 1)
    ]
    symbols = _encode_symbols(
        b"".join(texts), width * item_bytes, np.concatenate(offsets) * item_bytes
    )
    rows_by_pass = build_bwt(
        np.split(symbols, sizes_to_bounds([len(column) for column in offsets])[1:-1]),
        files,
    )

    matches_previous = files.consume()[1] >= length // width
    is_repeated = matches_previous | np.roll(matches_previous, -1)
    repeat_offsets = []
    # Undo the insertions in reverse order to map each row back to its suffix without maintaining a suffix array.
    for rows, column in zip(reversed(rows_by_pass), reversed(offsets)):
        repeat_offsets.append(column[is_repeated[rows]])
        is_repeated = np.delete(is_repeated, rows)
    return np.sort(np.concatenate(repeat_offsets))
