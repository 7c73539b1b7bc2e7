"""Helpers for processing UTF-8 text in blocks of bounded size and dictionary-encoding its words."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from xxhash import xxh64_intdigest

from venuemill.llm.arrays import sizes_to_bounds

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 2**19


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def iter_block_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most ``max_bytes`` of text. A longer text gets its own slice."""
    bounds = sizes_to_bounds(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    data_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of the ``text`` column as an Arrow UDF. It must return one value per text."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    func(texts[block].to_pylist())
                    for block in iter_block_slices(texts, block_bytes)
                ]
            )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and process each text twice.
    return arrow_udf(map_batches, data_type).asNondeterministic()(text_bytes())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names."""
    temp_name = "_" * (1 + max(map(len, df.columns)))
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {name: col(temp_name)[name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text i consists of ``ids[bounds[i]:bounds[i + 1]]``, indices into ``vocabulary``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a non-negative 63-bit hash for each word in the vocabulary."""
        hashes = np.fromiter(
            map(xxh64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        return (hashes >> np.uint64(1)).view(np.int64)


def split_words(
    texts: list[bytes], separators: bytes = WHITE_SPACE, *, lower: bool = True
) -> TokenizedTexts:
    """Split texts into words on ``separators``, which must include a space. ``lower`` affects only ASCII letters."""
    joined = b" ".join([b"", *texts, b""])
    in_word = np.frombuffer(
        joined.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]
    word_bytes = joined.translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    buffers = [
        None,
        pa.py_buffer(sizes_to_bounds(ends - starts)),
        pa.py_buffer(word_bytes),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, sizes_to_bounds([len(text) + 1 for text in texts]))
    return TokenizedTexts(encoded.indices.to_numpy(), bounds, encoded.dictionary)
