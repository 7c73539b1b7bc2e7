"""Exact substring deduplication: remove every long byte sequence that occurs more than once in a corpus.

Repeats are found using the longest common prefix (LCP) arrays from ``collection_bwt``. The work is partitioned into
collections of bounded size so that all occurrences of a substring are in the same collection:

* A window's anchor (minimizer) is the minimum hash of its short substrings, so equal windows have equal anchors.
* Consecutive windows with the same anchor form a passage, and passages are partitioned by anchor.
* Passages whose anchor occurs only once cannot contain a repeat and are skipped. Copy counts are capped at two, which
  is enough to detect a repeat.
* Passages with a skewed anchor, such as one from a common footer, are split again using longer anchors. In the worst
  case the anchor covers the whole window, so only identical windows share it.

Hashes are used only for partitioning. Removal is based on exact byte comparison.

A repeated sequence of many short words can still fall below the byte threshold. The same algorithm finds these
sequences when windows, offsets and sizes are measured in words.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    concat,
    format_string,
    least,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from venuemill.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    merge_spans,
    hash_integers,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from venuemill.llm.collection_bwt import pass_files, find_repeat_offsets
from venuemill.llm.scratch import materialize
from venuemill.llm.texts import BLOCK_BYTES, iter_block_slices, split_words, text_bytes
from venuemill.operators.joins import lookup_join
from venuemill.session import create_scratch_folder, scratch_scope
from venuemill.sources.storage import Location

_PASSAGE_OFFSET_SCHEMA = "key binary, anchor bigint, start int, size int, weight int"
_PASSAGE_SCHEMA = "owner binary, anchor bigint, start int, content binary, copies int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_DEDUPLICATED_SCHEMA = (
    f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary"
)
# An odd multiplier, 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BATCH_SIZE = 2**16


def _digest(content: Column | str) -> Column:
    return unhex(substring(sha2(content, 256), 1, 32))


def _doubling_steps(width: int, target: int) -> Iterator[int]:
    while width < target:
        yield min(width, target - width)
        width *= 2


def passages_of(
    texts: list[bytes], length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Split texts into passages and return arrays of their text indices, anchors, starts, sizes and weights.

    The weight is 2 if the anchor recurs within the passage and 1 otherwise. Every text must have at least ``length``
    bytes. A passage contains at most ``length`` windows, so any two of its windows overlap.
    """
    data = b"".join([*texts, bytes(8)])
    bounds = sizes_to_bounds([len(text) for text in texts])
    width = min(anchor_length, 8)
    hashes = hash_integers(
        np.ndarray(bounds[-1] - width + 1, "<u8", data, strides=(1,))
        << np.uint64(64 - 8 * width)
    )
    return _find_anchored_passages(hashes, width, bounds, length, anchor_length)


def _find_word_passages(
    texts: list[bytes], length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Split texts like ``passages_of``, but measured in words. Texts with fewer than ``length`` words are skipped."""
    words = split_words(texts, lower=False)
    word_counts = np.diff(words.bounds)
    is_long_enough = word_counts >= length
    if not is_long_enough.any():
        return (np.zeros(0, np.int64),) * 5
    hashes = words.hashes()[words.ids[is_long_enough.repeat(word_counts)]]
    text_indices, *fields = _find_anchored_passages(
        hashes, 1, sizes_to_bounds(word_counts[is_long_enough]), length, anchor_length
    )
    return np.flatnonzero(is_long_enough)[text_indices], *fields


def _find_anchored_passages(
    hashes: np.ndarray, width: int, bounds: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Find the passages in concatenated texts, given the hashes of their n-grams of ``width`` bytes or words."""
    for level, step in enumerate(_doubling_steps(width, anchor_length)):
        hashes = hashes[:-step] * pow(_HASH_BASE, 2**level, 2**63) + hashes[step:]
    anchors = hashes
    for step in _doubling_steps(1, length - anchor_length + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])

    # Windows that cross a text boundary form separate runs, which are filtered out at the end.
    is_run_start = run_start_mask(anchors)
    is_run_start[bounds[1:-1]] = is_run_start[bounds[1:-1] - length + 1] = True
    run_starts = np.flatnonzero(is_run_start)
    passage_counts = -(-np.diff(run_starts, append=len(anchors)) // length)
    starts = run_starts.repeat(passage_counts) + length * concat_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    sizes = np.diff(starts, append=len(anchors)) + length - 1
    anchor_recurs = (hashes[: len(anchors)] == anchors) & ~np.roll(is_run_start, -1)
    weights = 1 + np.logical_or.reduceat(anchor_recurs, starts)
    text_indices = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts + sizes <= bounds[text_indices + 1]
    return tuple(
        values[in_bounds]
        for values in (
            text_indices,
            anchors[starts],
            starts - bounds[text_indices],
            sizes,
            weights,
        )
    )


def _locate_passages(
    length: int, anchor_length: int, in_words: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    find_passages, block_bytes = (
        (_find_word_passages, BLOCK_BYTES)
        if in_words
        else (passages_of, _HASH_BATCH_SIZE)
    )
    for batch in batches:
        block_results = []
        for block in iter_block_slices(batch["content"], block_bytes):
            text_indices, *fields = find_passages(
                batch["content"][block].to_pylist(), length, anchor_length
            )
            block_results.append([text_indices + block.start, *fields])
        text_indices, anchors, starts, sizes, weights = map(
            np.concatenate, zip(*block_results)
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "anchor": anchors,
                "start": starts.astype(np.int32),
                "size": sizes.astype(np.int32),
                "weight": (weights * batch["copies"].to_numpy()[text_indices]).astype(
                    np.int32
                ),
            }
        )


def _extract_passages(
    in_words: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_block_slices(batch["content"]):
            rows = batch[block]
            texts, offsets = rows["content"].to_pylist(), rows["cuts"].flatten()
            text_indices = np.arange(len(rows)).repeat(rows["cuts"].value_lengths())
            locations = zip(
                text_indices.tolist(),
                offsets.field("start").to_pylist(),
                offsets.field("size").to_pylist(),
            )
            if in_words:
                words = [text.split() for text in texts]
                contents = [
                    b" ".join(words[index][start : start + size])
                    for index, start, size in locations
                ]
            else:
                contents = [
                    texts[index][start : start + size]
                    for index, start, size in locations
                ]
            yield pa.record_batch(
                {
                    "owner": rows["key"].take(text_indices),
                    "anchor": offsets.field("anchor"),
                    "start": offsets.field("start"),
                    "content": contents,
                    "copies": rows["copies"].take(text_indices),
                }
            )


def _find_candidate_passages(
    texts: DataFrame, length: int, anchor_length: int, in_words: bool
) -> DataFrame:
    """Return the passages of ``texts`` whose anchor occurs more than once, with a content hash as ``key``."""
    offsets = materialize(
        texts.mapInArrow(
            partial(_locate_passages, length, anchor_length, in_words),
            _PASSAGE_OFFSET_SCHEMA,
        )
    )
    repeated_anchors = (
        offsets.groupBy("anchor")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 1")
        .select("anchor")
    )
    candidates = lookup_join(
        offsets, repeated_anchors, ["anchor"], "left_semi", salt_by="key"
    )
    candidates = materialize(
        candidates.groupBy("key").agg(
            collect_set(struct("anchor", "start", "size")).alias("cuts")
        )
    )
    passages = texts.join(candidates, "key").withColumn(
        "cuts", array_sort("cuts", lambda a, b: a["start"] - b["start"])
    )
    return materialize(
        passages.mapInArrow(
            partial(_extract_passages, in_words), _PASSAGE_SCHEMA
        ).withColumn("key", _digest("content"))
    )


def _index_collections(
    passages: DataFrame, length: int, in_words: bool, num_collections: int, folder: str
) -> DataFrame:
    """Return ``(key, start, end)``: the byte or word range of each passage that is covered by repeated windows."""

    def index_collection(collection: pa.Table) -> pa.Table:
        anchors = collection["anchor"].to_numpy()
        copies = collection["copies"].to_numpy()
        contents, row_indices = collection["content"].to_pylist(), np.arange(
            len(collection)
        ).repeat(copies)
        if in_words:
            words = split_words(contents, lower=False)
            contents = np.split(words.ids, words.bounds[1:-1])
        texts = [contents[index] for index in row_indices.tolist()]
        # Duplicate passages already match at both ends. Their interior windows are needed for just one copy, and only
        # if a non-duplicated passage has the same anchor.
        ends_only = ~(
            run_start_mask(row_indices)
            & np.isin(anchors, anchors[copies == 1])[row_indices]
        )
        with pass_files(folder) as files:
            starts = find_repeat_offsets(texts, length, files, ends_only)
        bounds = sizes_to_bounds([len(text) for text in texts])
        match_bounds = np.searchsorted(starts, bounds)
        matched = np.flatnonzero(
            (np.diff(match_bounds) > 0) & run_start_mask(row_indices)
        )
        return pa.table(
            {
                "key": collection["key"].take(row_indices[matched]),
                "start": (starts[match_bounds[matched]] - bounds[matched]).astype(
                    np.int32
                ),
                "end": (
                    starts[match_bounds[matched + 1] - 1] - bounds[matched] + length
                ).astype(np.int32),
            }
        )

    collection_id = pmod(xxhash64("anchor"), lit(num_collections)).alias("at")
    bucketed = passages.select(collection_id, "key", "anchor", "content", "copies")
    return bucketed.groupBy("at").applyInArrow(
        index_collection, "key binary, start int, end int"
    )


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    anchor_length: int,
    in_words: bool,
    collection_bytes: int,
    folder: str,
) -> DataFrame:
    """Return ``(key, start, end)`` spans, which may overlap, covering the repeats in ``(key, content, copies)`` rows."""
    passages = _find_candidate_passages(texts, length, anchor_length, in_words)
    capped_copies = least(F.sum("copies"), lit(2)).cast("int").alias("copies")
    deduplicated = passages.groupBy("key", "anchor", "content").agg(capped_copies)
    deduplicated = materialize(
        deduplicated.withColumn("bytes", F.length("content") * col("copies"))
    )
    num_collections = ceil(
        (deduplicated.agg(F.sum("bytes")).first()[0] or 1) / collection_bytes
    )

    sizes = deduplicated.groupBy("anchor").agg(F.sum("bytes").alias("bytes"))
    skewed_anchors = materialize(
        sizes.filter(
            (col("bytes") > collection_bytes) & lit(anchor_length < length)
        ).select("anchor")
    )
    spans = _index_collections(
        deduplicated.join(skewed_anchors, "anchor", "left_anti"),
        length,
        in_words,
        num_collections,
        folder,
    )
    if not skewed_anchors.isEmpty():
        skewed_passages = materialize(
            deduplicated.join(skewed_anchors, "anchor", "left_semi").select(
                "key", "content", "copies"
            )
        )
        next_anchor_length = length - (length - anchor_length) // 8
        skewed_spans = _find_repeated_spans(
            skewed_passages,
            length,
            next_anchor_length,
            in_words,
            collection_bytes,
            folder,
        )
        spans = spans.union(
            skewed_spans.groupBy("key").agg(F.min("start"), F.max("end"))
        )
    offsets = passages.select("key", "owner", col("start").alias("offset"))
    spans_with_offsets = lookup_join(
        offsets, materialize(spans), ["key"], "inner", salt_by="owner"
    )
    return spans_with_offsets.selectExpr(
        "owner AS key", "offset + start AS start", "offset + end AS end"
    )


def _merge_spans(
    spans: pa.ListArray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's spans and return list offsets, starts and ends. ``sizes`` are upper bounds on text length."""
    # Leave a gap after each text so that the spans of a whole block can be merged in one pass.
    text_offsets = sizes_to_bounds(sizes + 1)
    flat_spans = spans.flatten()
    shift = text_offsets[:-1].repeat(spans.value_lengths().fill_null(0))
    starts, ends = merge_spans(
        flat_spans.field("start").to_numpy() + shift,
        flat_spans.field("end").to_numpy() + shift,
    )
    bounds = np.searchsorted(starts, text_offsets)
    shift = text_offsets[:-1].repeat(np.diff(bounds))
    return bounds, (starts - shift).astype(np.int32), (ends - shift).astype(np.int32)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_block_slices(batch["content"], 2**22):
            rows = batch[block]
            texts = rows["content"].to_pylist()
            sizes = np.array([len(text) for text in texts])
            bounds, starts, ends = _merge_spans(rows["spans"], sizes)
            for row in np.flatnonzero(np.diff(bounds)):
                span_slice, text = slice(bounds[row], bounds[row + 1]), texts[row]
                texts[row] = b"".join(
                    text[start:end]
                    for start, end in zip(
                        [0, *ends[span_slice]], [*starts[span_slice], None]
                    )
                )
            merged = to_list_array(bounds, to_struct_array(start=starts, end=ends))
            columns = {
                "doc_id": rows["doc_id"],
                "n_bytes": sizes,
                "spans": merged,
                "kept": texts,
            }
            if "word_spans" in rows.schema.names:
                bounds, starts, ends = _merge_spans(rows["word_spans"], sizes)
                columns["word_spans"] = to_list_array(
                    bounds, to_struct_array(start=starts, end=ends)
                )
            yield pa.record_batch(columns)


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 400,
    *,
    report_words: int | None = None,
    collection_bytes: int = 2**19,
    work_folder: str | None = None,
) -> DataFrame:
    """Remove every ``length``-byte substring that occurs more than once in the input.

    All occurrences are removed, including overlapping ones and those within one document. Substrings never cross
    document boundaries. Returns one row per input row with ``doc_id``, ``n_bytes``, the merged removed ``spans`` as
    half-open UTF-8 byte offsets, and the remaining bytes in ``kept``. ``kept`` is binary because a span may end inside
    a multi-byte character.

    ``report_words`` adds ``word_spans``: the merged, half-open word ranges covered by repeated sequences of that many
    words. Words are split on ASCII whitespace and compared exactly. These spans are for reporting only and do not
    affect what is removed.

    ``collection_bytes`` sets the size of a task's unit of work and does not affect the result. Temporary files are
    written to a new folder under ``work_folder``, which must be a URI that PyArrow can write to. By default they are
    written under ``spark.checkpoint.dir``.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Duplicate rows count as repeats,
    and null ids get no special handling. Other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    keyed = documents.select(
        col("doc_id").cast("bigint"), text_bytes().alias("content")
    )
    # Including the id avoids join key skew from duplicate texts. Including the text distinguishes rows sharing an id.
    keyed = keyed.withColumn(
        "key", _digest(concat(format_string("%s:", "doc_id").cast("binary"), "content"))
    )
    result_folder = create_scratch_folder(spark)

    def materialize_spans(name: str, window_size: int, in_words: bool) -> DataFrame:
        texts = keyed.filter(F.length("content") >= window_size).select(
            "key", "content", lit(1).alias("copies")
        )
        with scratch_scope():
            folder = (
                work_folder or Location(spark, create_scratch_folder(spark)).absolute()
            )
            spans = _find_repeated_spans(
                texts,
                window_size,
                ceil(window_size / 5),
                in_words,
                collection_bytes,
                folder,
            )
            spans = spans.groupBy("key").agg(
                collect_set(struct("start", "end")).alias(name)
            )
            return materialize(spans, f"{result_folder}/{name}")

    with_spans = keyed.join(
        materialize_spans("spans", length, in_words=False), "key", "left"
    )
    schema = _DEDUPLICATED_SCHEMA
    if report_words:
        with_spans = with_spans.join(
            materialize_spans("word_spans", report_words, in_words=True), "key", "left"
        )
        schema += f", word_spans {_SPANS_TYPE}"
    return with_spans.drop("key").mapInArrow(_remove_spans, schema)
