import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    lower_ascii,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.tables import assert_same_rows
from venuemill.llm.decontamination import find_contamination, remove_hits
from venuemill.llm.fm_index import FMIndex
from venuemill.llm.queries import benchmark_contamination


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_hits(rows, benchmark_items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = split_words(text)
        for i in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[i : i + 13])].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        words, hit_positions, matched_item_ids = split_words(text), set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for i in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    matched_item_ids |= item_ids
        boundaries = sorted(hit_positions ^ {i + 1 for i in hit_positions})
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "spans": [
                {"start": start, "end": end}
                for start, end in zip(boundaries[0::2], boundaries[1::2])
            ],
            "item_ids": sorted(matched_item_ids),
            "contaminated": bool(hit_positions)
            and 20 * len(hit_positions) >= len(words),
        }


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 4), max_size=200),
    st.lists(st.integers(1, 4), min_size=1, max_size=5),
)
def test_fm_index_locates_every_occurrence(text, pattern):
    index = FMIndex(np.array(text, int))
    lengths = np.array([len(pattern)])
    (first,), (count,) = index.search(
        np.array([symbol if symbol in text else -1 for symbol in pattern]),
        lengths,
        lengths,
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 500, "benchmark_block_bytes": 250}]
)
def test_hits_match_brute_force(spark, sizes):
    passage = generate_text(1, 40).split()
    prefix = " ".join(passage[:25])
    suffix = " ".join(passage[10:])
    items = [
        (2, prefix),
        (2, prefix),
        (10, suffix),
        (11, prefix),
        (3, "Two, words"),
        (4, None),
        (5, "?"),
        (None, "la la"),
    ]
    ngram = " ".join(passage[:13])
    rows = with_edge_case_rows(
        [
            f"{generate_text(2, 30)}. {'; '.join(passage).title()}! {generate_text(3, 5)} {prefix}",
            " ".join(passage),
            " ".join(passage[:12]),
            " ".join(passage[12:24]),
            f"{ngram} {generate_text(4, 247)}",
            f"{ngram} {generate_text(4, 248)}",
            "la " * 500,
        ]
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "spans n_hit item_id"
    )
    contamination_df = find_contamination(
        docs,
        with_conflicting_columns(create_benchmark_df(spark, items), "doc_id"),
        **sizes,
    )
    expected = list(reference_hits(rows, items))
    assert [row["contaminated"] for row in expected[4:6]] == [True, False]
    assert_same_rows(contamination_df.select(*expected[0]), expected)


def test_remove_hits_deletes_matched_spans(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "Für mich: the Secret-answer, then é the secret answer"),
            (2, "clean"),
            (3, None),
        ],
    )
    contamination_df = find_contamination(
        docs, create_benchmark_df(spark, [(1, "the secret answer")])
    )
    cleaned_texts = dict(
        remove_hits(contamination_df).select("doc_id", "text").collect()
    )
    assert cleaned_texts == {1: "Für mich: , then é ", 2: "clean", 3: None}


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


def test_query_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_root, "documents")
    ]
    expected = list(
        reference_hits(
            rows,
            [
                (row["item_id"], row["text"])
                for row in read_sample_rows(data_root, "benchmark")
            ],
        )
    )
    for row in expected:
        item_ids = row.pop("item_ids")
        _ = row.pop("spans")
        row.update(
            n_items=len(item_ids),
            items_sha256=sha256(",".join(item_ids).encode()).hexdigest(),
        )
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        benchmark_contamination(spark, str(data_root / "sf0.01")), expected
    )
