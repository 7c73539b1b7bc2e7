"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys.

A fingerprint is treated as a circular sequence of four 16-bit blocks, each followed by a 23-bit segment. If two
fingerprints differ in at most three bits, there is always a block that matches exactly and whose segment differs in at
most two. They therefore share a key made of that block and a codeword near that segment, so no match is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from venuemill.llm.arrays import sizes_to_bounds, flatten_lists
from venuemill.llm.golay import INDEX_BITS, nearby_codewords
from venuemill.llm.scratch import materialize
from venuemill.llm.texts import map_texts
from venuemill.operators.graph import connected_components
from venuemill.operators.joins import lookup_join

MAX_DISTANCE = 3
_NUM_BLOCKS = MAX_DISTANCE + 1
_SEED = 42
_SHINGLES_AT_ONCE, _BUCKETS_AT_ONCE = 2**14, 2**10


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def simhash(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text``. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    return map_texts(
        lambda texts: pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts]
        ),
        "bigint",
    )


def _explode_bit_blocks(df: DataFrame, width: int) -> DataFrame:
    """Explode the ``width`` bits in ``rest`` into four blocks, one per row.

    ``rest`` is replaced with the remaining bits, rotated to start just after the block.
    """
    block_width = width // _NUM_BLOCKS
    bits = col("rest")

    def extract_block(index: int) -> Column:
        start = index * block_width
        end = (index + 1) * block_width
        block = shiftrightunsigned(bits, start).bitwiseAND(2**block_width - 1) + (
            index << block_width
        )
        after = shiftrightunsigned(bits, end).bitwiseAND(2 ** (width - end) - 1)
        before = shiftleft(bits.bitwiseAND(2**start - 1), width - end)
        return struct(block.alias("block"), after.bitwiseOR(before).alias("rest"))

    return df.select(
        "fingerprint", "bucket", inline(array(*map(extract_block, range(_NUM_BLOCKS))))
    )


def _build_candidate_buckets(
    distinct_fingerprints: DataFrame, max_bucket: int
) -> DataFrame:
    """Group fingerprints into ``members`` arrays of size at most ``max_bucket`` so that near-duplicates share one.

    Oversized buckets are split recursively: the bits that can still differ are divided into four blocks again, and
    any near-duplicate pair matches on at least one of them.
    """
    keyed = _explode_bit_blocks(
        distinct_fingerprints.withColumns(
            {"bucket": lit(0), "rest": col("fingerprint")}
        ),
        64,
    )
    keyed = keyed.withColumn("codeword", explode(nearby_codewords(col("rest"))))
    keyed = keyed.withColumn("bucket", shiftleft("block", INDEX_BITS) + col("codeword"))
    bucket_dfs, width = [], 64 - 64 // _NUM_BLOCKS
    while True:
        sizes = keyed.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
        entries = keyed.select("fingerprint", "bucket", "rest")
        candidates = materialize(
            lookup_join(entries, sizes, ["bucket"], "inner", salt_by="fingerprint")
        )
        is_oversized = (col("size") > max_bucket) & lit(width >= _NUM_BLOCKS)
        bucket_dfs.append(
            candidates.filter(~is_oversized)
            .groupBy("bucket")
            .agg(collect_set("fingerprint").alias("members"))
        )
        if candidates.filter(is_oversized).isEmpty():
            return reduce(DataFrame.union, bucket_dfs).select("members")
        keyed = _explode_bit_blocks(candidates.filter(is_oversized), width).withColumn(
            "bucket", xxhash64("bucket", "block")
        )
        width -= width // _NUM_BLOCKS


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given pairs with union-find and return each node's root, the smallest node in its component."""
    while (is_unmerged := parents[left] != parents[right]).any():
        roots = parents[left[is_unmerged]], parents[right[is_unmerged]]
        np.minimum.at(parents, np.maximum(*roots), np.minimum(*roots))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and emit member-to-root edges instead of every matching pair."""
    for batch in batches:
        for start in range(0, len(batch), _BUCKETS_AT_ONCE):
            buckets = batch["members"][start : start + _BUCKETS_AT_ONCE]
            members = flatten_lists(buckets).view(np.uint64)
            sizes = buckets.value_lengths().to_numpy()
            fingerprints, nodes = np.unique(members.view(np.int64), return_inverse=True)
            parents = np.arange(len(fingerprints))
            indices = np.arange(len(members))
            bucket_ends = np.repeat(sizes_to_bounds(sizes)[1:], sizes)
            for offset in range(1, sizes.max()):
                indices = indices[indices + offset < bucket_ends[indices]]
                matches = indices[
                    np.bitwise_count(members[indices] ^ members[indices + offset])
                    <= max_distance
                ]
                parents = _union_components(
                    parents, nodes[matches], nodes[matches + offset]
                )
            is_child = parents != np.arange(len(parents))
            yield pa.record_batch(
                {
                    "source": fingerprints[is_child],
                    "target": fingerprints[parents[is_child]],
                }
            )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, max_bucket: int = 1024
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to materialized ``(doc_id, fingerprint)`` rows.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. They are deduplicated before the
    search. ``max_bucket`` only limits how many a task compares pairwise and does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys cover distances from 0 to {MAX_DISTANCE}, not {max_distance}."
        )
    buckets = _build_candidate_buckets(
        fingerprints.select("fingerprint").distinct(), max_bucket
    )
    edges = buckets.mapInArrow(
        partial(_verify_candidates, max_distance), "source bigint, target bigint"
    )
    min_doc_ids = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    components = min_doc_ids.join(
        connected_components(edges).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    components = materialize(
        components.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = lookup_join(
        components, component_ids, ["component"], salt_by="fingerprint"
    ).select("fingerprint", "component_id")
    return lookup_join(fingerprints, assignments, ["fingerprint"], salt_by="doc_id")


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, the SimHash ``fingerprint`` and ``component_id`` per input row.

    Texts are read once and never shuffled. Null and empty texts have fingerprint 0, which is matched like any other.
    Duplicate rows belong to the same component. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        documents.select("doc_id", simhash(shingle_words).alias("fingerprint"))
    )
    return link_fingerprints(fingerprints, max_distance)
