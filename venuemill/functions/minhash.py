"""MinHash sketches of trigram sets, for finding similar texts without an all-pairs comparison."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, arrow_udf, lit, regexp_extract_all

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARITY_WORDS = ("parity_0", "parity_1", "parity_2", "parity_3")
_SKETCH_TYPE = "struct<bands: array<bigint>, size: int, {}>".format(
    ", ".join(f"{word}: bigint" for word in PARITY_WORDS)
)
_CODE_POINT_BITS = 21


def trigrams(text: Column | str) -> Column:
    """Return the distinct substrings of three code points."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of each text's distinct trigrams, and the number of hashes per text."""
    trigram_sets = []
    for text in texts:
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        trigram_sets.append(
            np.unique(
                (chars[:-2] << 2 * _CODE_POINT_BITS)
                | (chars[1:-1] << _CODE_POINT_BITS)
                | chars[2:]
            )
        )
    return _splitmix64(np.concatenate(trigram_sets)), np.fromiter(
        map(len, trigram_sets), np.int32
    )


def trigram_sketch(text: Column | str, num_bands: int, hashes_per_band: int) -> Column:
    """Compute the sketch of a text of at least three code points, as a struct of:

    * ``bands``: MinHash LSH keys. Texts with Jaccard similarity s share each with probability s ** ``hashes_per_band``.
    * ``size``: the number of distinct trigrams.
    * ``PARITY_WORDS``: a bitmap in which each trigram flips one bit. The Hamming distance between two bitmaps is a
      lower bound on the number of trigrams in which the texts differ.
    """
    seeds = np.arange(1, num_bands * hashes_per_band + 1, dtype=np.uint64)
    multipliers = (_splitmix64(seeds).astype(np.uint32) | 1).reshape(
        num_bands, hashes_per_band
    )

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes, sizes = _hash_trigrams(texts.to_pylist())
        starts = np.cumsum(sizes) - sizes
        low_bits = hashes.astype(np.uint32)
        band_keys = np.zeros((num_bands, len(sizes)), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                band_keys[band] = _splitmix64(
                    band_keys[band] + np.minimum.reduceat(low_bits * multiplier, starts)
                )
        offsets = np.arange(0, band_keys.size + 1, num_bands, dtype=np.int32)
        band_lists = pa.ListArray.from_arrays(
            offsets, band_keys.T.ravel().view(np.int64)
        )

        masks = np.uint64(1) << (hashes >> 58)
        word_ids = (hashes >> 32) % len(PARITY_WORDS)
        parity = [
            np.bitwise_xor.reduceat(masks * (word_ids == word), starts)
            for word in range(len(PARITY_WORDS))
        ]
        columns = [band_lists, sizes, *(word.view(np.int64) for word in parity)]
        return pa.StructArray.from_arrays(columns, ["bands", "size", *PARITY_WORDS])

    # Marking the UDF nondeterministic stops the optimizer from copying it into filters and evaluating it twice.
    return arrow_udf(compute_sketches, _SKETCH_TYPE).asNondeterministic()(text)
