"""Detect and remove evaluation benchmark passages in training documents.

Each task builds an FM-index per shard of its input documents and searches each index for every benchmark window.
The corpus is never shuffled, and matches are exact.
"""

import re
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from venuemill.llm.arrays import (
    to_list_array,
    merge_spans,
    concat_ranges,
    to_struct_array,
)
from venuemill.llm.fm_index import FMIndex
from venuemill.llm.scratch import materialize
from venuemill.llm.texts import (
    TokenizedTexts,
    map_texts,
    split_words,
    text_bytes,
    with_struct_fields,
)

# Any non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD_PATTERN = re.compile(b"[^%s]+" % re.escape(_SEPARATORS))
_DOCUMENT_END, _FIRST_WORD = 1, 2
_HITS_TYPE = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, item_ids: array<string>>"


class _Windows(NamedTuple):
    """Sliding word windows over the benchmark items.

    Window i covers the ``lengths[i]`` words before position ``ends[i]`` and belongs to ``item_ids[items[i]]``.
    """

    words: TokenizedTexts
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def _build_windows(benchmark: pa.Table, window_words: int) -> _Windows:
    words = split_words(benchmark["text"].to_pylist(), _SEPARATORS)
    word_counts = np.diff(words.bounds)
    lengths = np.minimum(word_counts, window_words)
    window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    item_ids = benchmark["item_id"].unique().sort()
    item_idx = pc.index_in(benchmark["item_id"], item_ids).to_numpy()
    ends = concat_ranges(words.bounds[:-1] + lengths, window_counts)
    return _Windows(
        words,
        ends,
        lengths.repeat(window_counts),
        item_idx.repeat(window_counts),
        item_ids,
    )


def _search_shard(windows: _Windows, texts: list[bytes]) -> pa.Array:
    words = split_words(texts, _SEPARATORS)
    index = FMIndex(np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END))
    text_starts = words.bounds + np.arange(len(words.bounds))
    symbols = (
        pc.add(pc.index_in(windows.words.vocabulary, words.vocabulary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    first_rows, counts = index.search(
        symbols[windows.words.ids], windows.ends, windows.lengths
    )

    # Deduplicate phrases so each is located only once, even if several windows or items contain it.
    matches = np.unique(
        np.column_stack([first_rows, counts, windows.lengths, windows.items])[
            counts > 0
        ],
        axis=0,
    )
    phrases, item_offsets, item_counts = np.unique(
        matches[:, :3], axis=0, return_index=True, return_counts=True
    )
    starts = index.locate(concat_ranges(phrases[:, 0], phrases[:, 1]))
    phrase_idx = np.arange(len(phrases)).repeat(phrases[:, 1])

    span_starts, span_ends = merge_spans(starts, starts + phrases[phrase_idx, 2])
    span_bounds = np.searchsorted(span_starts, text_starts)
    offsets = text_starts[:-1].repeat(np.diff(span_bounds))

    text_idx, phrase_idx = np.unique(
        np.stack([np.searchsorted(text_starts, starts, "right") - 1, phrase_idx]),
        axis=1,
    )
    item_idx = matches[
        concat_ranges(item_offsets[phrase_idx], item_counts[phrase_idx]), 3
    ]
    text_idx, item_idx = np.unique(
        np.stack([text_idx.repeat(item_counts[phrase_idx]), item_idx]), axis=1
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        spans=to_list_array(
            span_bounds,
            to_struct_array(start=span_starts - offsets, end=span_ends - offsets),
        ),
        item_ids=to_list_array(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
            windows.item_ids.take(item_idx),
        ),
    )


def _merge_hits(hits: Column) -> Column:
    """Merge the hits from another benchmark block into the row's existing ``spans`` and ``item_ids``."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span.withField(
            "end", greatest(last_span["end"], span["end"])
        )
        merged_spans = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        return when(last_span["end"] >= span["start"], merged_spans).otherwise(
            array_append(acc, span)
        )

    def merge_with_existing(new_hits: Column) -> Column:
        spans = aggregate(
            sort_array(concat("spans", new_hits["spans"])),
            F.slice("spans", 1, 0),
            merge_span,
        )
        item_ids = sort_array(array_union("item_ids", new_hits["item_ids"]))
        return struct(spans.alias("spans"), item_ids.alias("item_ids"))

    # Bind the search result to a lambda argument so it is evaluated once rather than once per field.
    return transform(array(hits), merge_with_existing)[0]


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window_words: int = 13,
    min_hit_percent: float = 5,
    shard_bytes: int = 2**20,
    benchmark_block_bytes: int = 2**23,
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words from a benchmark item ``(item_id, text)``.

    Words are compared after ASCII lowercasing. An item shorter than ``window_words`` forms a single window, and an
    item with no words is ignored. Adds the following columns:

    - ``n_words``: the number of words in the document.
    - ``spans``: the maximal runs of matched words, as half-open ranges of word positions.
    - ``n_hit``: the number of words in those spans.
    - ``item_ids``: the ids of the matched items, as sorted strings.
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``.

    The benchmark's size is computed up front, and it is sent to the tasks in blocks of about ``benchmark_block_bytes``.
    Each block requires one pass over the corpus. Each index covers ``shard_bytes`` of text, or one larger document.

    Null text has no words. Duplicate items count once, and a null item id is treated as an empty string. An empty
    benchmark produces no hits. All document rows, including duplicates, are preserved along with their columns,
    except that the added columns replace any with the same name.
    """
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items_df = benchmark_df.select(
        item_id.alias("item_id"), text_bytes().alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + octet_length("item_id"))).first()[0]
        or 1
    )
    num_blocks = ceil(total_bytes / benchmark_block_bytes)

    def find_block_hits(block_id: int) -> Column:
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        return map_texts(
            partial(_search_shard, _build_windows(block_df.toArrow(), window_words)),
            _HITS_TYPE,
            shard_bytes,
        )

    hits_df = with_struct_fields(documents_df, find_block_hits(0))
    for block_id in range(1, num_blocks):
        hits_df = with_struct_fields(
            materialize(hits_df), _merge_hits(find_block_hits(block_id))
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_hit_percent * col("n_words")
    )
    return hits_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    words = [word.span() for word in _WORD_PATTERN.finditer(text)] if spans else []
    bounds = [
        0,
        *(
            pos
            for span in spans
            for pos in (words[span["start"]][0], words[span["end"] - 1][1])
        ),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[0::2], bounds[1::2]))


def remove_hits(hits_df: DataFrame) -> DataFrame:
    """Remove the ``spans`` found by ``find_contamination`` from ``text``. Texts with no spans are unchanged."""

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, texts.to_pylist(), spans.to_pylist()), pa.binary()
        )

    has_hits = size("spans") > 0
    cleaned_text = arrow_udf(remove_spans_batch, "binary")(
        text_bytes(when(has_hits, col("text"))), "spans"
    )
    return hits_df.withColumn(
        "text", when(has_hits, cleaned_text.cast("string")).otherwise(col("text"))
    )
