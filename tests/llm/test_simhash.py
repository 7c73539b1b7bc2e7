import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.support import (
    create_documents_df,
    lower_ascii,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.tables import assert_same_rows
from venuemill.llm.golay import WORD_BITS, nearby_codewords
from venuemill.llm.queries import near_duplicate_groups
from venuemill.llm.simhash import link_fingerprints, near_duplicates


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_components(rows, max_distance=3, shown=signed):
    unvisited = list(rows)
    while unvisited:
        component = [unvisited.pop()]
        for _, fingerprint in component:
            component += [
                row
                for row in unvisited
                if (row[1] ^ fingerprint).bit_count() <= max_distance
            ]
            unvisited = [
                row
                for row in unvisited
                if (row[1] ^ fingerprint).bit_count() > max_distance
            ]
        min_id = min(
            (doc_id for doc_id, _ in component if doc_id is not None), default=None
        )
        yield from (
            {"doc_id": doc_id, "fingerprint": shown(value), "component_id": min_id}
            for doc_id, value in component
        )


def create_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "doc_id bigint, fingerprint bigint"
    )


def test_words_within_hamming_distance_two_share_a_codeword(spark):
    rng = random.Random(0)
    masks = [
        sum(1 << bit for bit in bits)
        for count in (1, 2)
        for bits in combinations(range(WORD_BITS), count)
    ]
    pairs_df = spark.createDataFrame(
        [(word := rng.getrandbits(40), word ^ mask) for mask in masks * 8], ["a", "b"]
    )
    codewords = pairs_df.select(
        nearby_codewords(col("a")).alias("a"), nearby_codewords(col("b")).alias("b")
    ).collect()
    assert {len(set(row.a)) for row in codewords} == {1, 6}
    assert all(set(row.a) & set(row.b) for row in codewords)


def test_links_fingerprints_for_every_three_bit_difference(spark):
    rng, fingerprints = random.Random(1), []
    for bits in combinations(range(64), 3):
        fingerprints += [
            value := rng.getrandbits(64),
            value ^ sum(1 << bit for bit in bits),
        ]
    components_df = link_fingerprints(create_fingerprints_df(spark, fingerprints))
    assert components_df.filter("component_id = doc_id - doc_id % 2").count() == len(
        fingerprints
    )


@pytest.mark.parametrize("distance", [1, 3])
def test_splitting_oversized_buckets_preserves_components(spark, distance):
    rng = random.Random(2)
    center = rng.getrandbits(64) | 1 << 63
    fingerprints = [
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        for _ in range(400)
    ]
    components_df = link_fingerprints(
        create_fingerprints_df(spark, fingerprints), distance, max_bucket=12
    )
    assert_same_rows(
        components_df, list(reference_components(enumerate(fingerprints), distance))
    )


def test_near_duplicates_match_brute_force(spark, any_scale):
    base_text = generate_text(3, 900)
    rows = with_edge_case_rows(
        [
            base_text,
            base_text.upper(),
            f"{base_text} more",
            f"other start {base_text}",
            *["same few words here"] * 30,
        ]
    )
    components_df = near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, rows), "fingerprint component_id bucket"
        )
    )
    assert_same_rows(
        components_df,
        list(
            reference_components(
                (doc_id, reference_fingerprint(text)) for doc_id, text in rows
            )
        ),
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="distances"):
        link_fingerprints(create_fingerprints_df(spark, [1]), 4)


def test_query_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_sample_rows(data_root, "documents", "sf0.001")
    ]
    components_df = near_duplicate_groups(spark, str(data_root / "sf0.001"))
    assert_same_rows(
        components_df, list(reference_components(rows, shown="{:016x}".format))
    )
