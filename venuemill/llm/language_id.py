"""Language identification using bit-sliced n-gram Bloom filters, one per language.

All filters use the same hash functions, and each slot holds one bit per language. The bitwise AND of an n-gram's slots
therefore gives a bitmask of all languages that contain it in a single lookup.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, desc

from venuemill.llm.arrays import (
    sizes_to_bounds,
    hash_integers,
    bounds_to_segment_ids,
    to_struct_array,
)
from venuemill.llm.scratch import materialize
from venuemill.llm.texts import (
    iter_block_slices,
    map_texts,
    text_bytes,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_NGRAM_LENGTHS = (3, 5)
_NUM_HASHES = 3
_COUNTING_BYTES, _LOOKUP_BYTES = 2**20, 2**16
# Translation table that replaces non-alphabetic ASCII bytes with spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters, with languages in descending order of training data size.

    Language i is stored in bit ``i % 8`` of each slot in ``planes[i // 8]``.
    """

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray


def _extract_ngrams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield integer-encoded byte n-grams and per-text bounds for each n-gram length.

    Words are lowercased and padded with spaces before extraction.
    """
    lowercased = [text.decode(errors="ignore").lower().encode() for text in texts]
    joined = b" ".join([b"", *lowercased, b" " * 8]).translate(_LETTERS_ONLY)
    windows = np.ndarray(len(joined) - 7, "<i8", joined, strides=(1,))
    is_letter = np.frombuffer(joined, np.uint8) != 32
    text_starts = sizes_to_bounds([len(text) + 1 for text in lowercased])
    for length in _NGRAM_LENGTHS:
        is_within_word = np.logical_and.reduce(
            [is_letter[i : i + len(windows)] for i in range(1, length - 1)]
        )
        starts = np.flatnonzero(is_within_word)
        yield windows[starts] & (256**length - 1), np.searchsorted(starts, text_starts)


def _hash_to_slots(ngrams: np.ndarray, num_slots: int) -> Iterator[np.ndarray]:
    """Return the n-grams' slots for each hash function using double hashing. ``num_slots`` must be a power of two."""
    base_hash = hash_integers(ngrams)
    stride = (base_hash >> 32) | 1
    return ((base_hash + i * stride) & (num_slots - 1) for i in range(_NUM_HASHES))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for block in iter_block_slices(texts, _COUNTING_BYTES):
                for ngrams, _ in _extract_ngrams(texts[block].to_pylist()):
                    distinct, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "gram": distinct,
                            "n": counts,
                        }
                    )


def train_language_filters(
    labelled_df: DataFrame,
    *,
    min_share: float = 1e-6,
    min_ratio: float = 0.2,
    bits_per_gram: int = 8,
) -> LanguageFilters:
    """Train one Bloom filter per ``lang`` on the ``text`` column. Rows with no label or no letters are ignored.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_share`` and at least
    ``min_ratio`` times that in any other language. Without these thresholds, quotations and incorrect labels would put
    every n-gram of a large corpus into every filter. Each filter therefore has at most ``1 / min_share`` entries,
    regardless of corpus size. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    texts_df = labelled_df.select(
        col("lang").cast("string"), text_bytes().alias("text")
    ).filter("lang IS NOT NULL")
    partial_counts_df = texts_df.mapInArrow(
        _count_ngrams, "lang string, gram bigint, n bigint"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = [
        row.lang
        for row in totals_df.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} different labels.")

    ngrams_by_language = (
        counts_df.join(broadcast(totals_df), "lang")
        .select("lang", "gram", (col("n") / col("total")).alias("share"))
        .filter(col("share") >= min_share)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(col("share") >= min_ratio * col("highest"))
        .groupBy("lang")
        .agg(collect_list("gram").alias("grams"))
        .toArrow()
    )
    max_ngram_count = (
        pc.max(pc.list_value_length(ngrams_by_language["grams"])).as_py() or 1
    )
    num_slots = 2 ** (max_ngram_count * bits_per_gram - 1).bit_length()
    planes = np.zeros((len(languages) // 8 + 1, num_slots), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for language, ngrams in zip(
        ngrams_by_language["lang"].to_pylist(), ngrams_by_language["grams"]
    ):
        language_idx = languages.index(language)
        plane = planes[language_idx // 8]
        mask = 1 << language_idx % 8
        for slots in _hash_to_slots(ngrams.values.to_numpy(), num_slots):
            plane[slots] |= mask
        false_positive_rates[language_idx] = (
            np.count_nonzero(plane & mask) / (num_slots + 1)
        ) ** _NUM_HASHES
    return LanguageFilters(languages, planes, false_positive_rates)


def _compute_ngram_coverage(filters: LanguageFilters, texts: list[bytes]) -> np.ndarray:
    """Return the fraction of each text's n-grams in each language's filter, corrected for expected false positives."""
    hits = np.zeros((len(texts), len(filters.planes), 8))
    totals = np.zeros((len(texts), 1))
    for ngrams, bounds in _extract_ngrams(texts):
        slots_by_hash, bin_offsets = (
            list(_hash_to_slots(ngrams, filters.planes.shape[1])),
            bounds_to_segment_ids(bounds) * 256,
        )
        totals[:, 0] += np.diff(bounds)
        for plane_idx, plane in enumerate(filters.planes):
            masks = np.bitwise_and.reduce([plane[slots] for slots in slots_by_hash])
            mask_counts = np.bincount(
                bin_offsets + masks, minlength=len(texts) * 256
            ).reshape(-1, 256)
            hits[:, plane_idx] += mask_counts @ _BITS_OF_BYTE
    hit_rates = hits.reshape(len(texts), -1)[:, : len(filters.languages)] / np.maximum(
        totals, 1
    )
    return np.clip(
        (hit_rates - filters.false_positive_rates) / (1 - filters.false_positive_rates),
        0,
        1,
    )


def identify_languages(documents_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred``, the language with the highest n-gram coverage of the full text, and its coverage as ``score``.

    Reads only ``text`` and requires no shuffle. Null text and text with no letters are labelled ``und`` with score 0,
    as is all text if ``filters`` has no languages. Ties go to the language with more training data. All rows, including
    duplicates, are preserved along with their columns, except that the added columns replace any with the same name.
    """

    def predict(texts: list[bytes]) -> pa.Array:
        scores = np.column_stack(
            [_compute_ngram_coverage(filters, texts), np.zeros(len(texts))]
        )
        has_letter = [
            any(map(str.isalpha, text.decode(errors="ignore"))) for text in texts
        ]
        best_idx = np.where(has_letter, scores.argmax(axis=1), len(filters.languages))
        labels = pa.array([*filters.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(best_idx),
            score=scores[np.arange(len(texts)), best_idx],
        )

    return with_struct_fields(
        documents_df,
        map_texts(predict, "struct<lang_pred: string, score: double>", _LOOKUP_BYTES),
    )
