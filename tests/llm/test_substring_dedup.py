from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.tables import assert_same_rows
from venuemill.llm.collection_bwt import build_bwt, pass_files, find_repeat_offsets
from venuemill.llm.queries import repeated_passages
from venuemill.llm.substring_dedup import passages_of, remove_duplicate_substrings


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("passes") / "with 100% spaces"
    path.mkdir()
    yield f"file:{path}"
    assert not list(path.iterdir())


def sliding_windows(text, length):
    return [text[offset : offset + length] for offset in range(len(text) - length + 1)]


def reference_deduplicated_texts(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, min_bytes)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for offset, window in enumerate(sliding_windows(text, min_bytes)):
            if counts[hash(window)] > 1:
                duplicate_mask[offset : offset + min_bytes] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[0::2], boundaries[1::2])
        ]
        retained_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "spans": spans,
            "kept": retained_bytes,
        }


def reference_word_spans(rows, min_words):
    tokenized_texts = [tuple((text or "").encode().split()) for _, text in rows]
    counts = Counter(
        window
        for tokens in tokenized_texts
        for window in sliding_windows(tokens, min_words)
    )
    for tokens in tokenized_texts:
        duplicate_mask = np.zeros(len(tokens), bool)
        for offset, window in enumerate(sliding_windows(tokens, min_words)):
            if counts[window] > 1:
                duplicate_mask[offset : offset + min_words] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield [
            {"start": start, "end": end}
            for start, end in zip(boundaries[0::2], boundaries[1::2])
        ]


def reference_reports(rows, min_bytes, min_words):
    results = zip(
        reference_deduplicated_texts(rows, min_bytes),
        reference_word_spans(rows, min_words),
    )
    return [row | {"word_spans": spans} for row, spans in results]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=12), min_size=1, max_size=8
    )
)
def test_bwt_and_lcp_array_match_sorted_suffixes(folder, strings):
    strings.sort(key=len, reverse=True)
    columns = [
        np.array([s[-i] for s in strings if len(s) >= i])
        for i in range(1, len(strings[0]) + 1)
    ]
    with pass_files(folder) as files:
        build_bwt(columns, files)
        bwt, lcp = files.consume()
    suffixes = sorted(
        (s[offset:], i, [0, *s][offset])
        for i, s in enumerate(strings)
        for offset in range(len(s) + 1)
    )
    assert bwt.tolist() == [preceding_symbol for _, _, preceding_symbol in suffixes]
    assert lcp[1:].tolist() == [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]


@settings(deadline=None)
@given(
    st.sampled_from([1, 4, 7, 9, 12]),
    st.lists(st.text("ab", min_size=12, max_size=60), min_size=1, max_size=5),
)
def test_repeat_offsets_match_brute_force(folder, length, strings):
    texts = [text.encode() for text in strings]
    counts = Counter(
        window for text in texts for window in sliding_windows(text, length)
    )
    windows_by_offset = [
        window
        for text in texts
        for window in [*sliding_windows(text, length), *[None] * (length - 1)]
    ]
    with pass_files(folder) as files:
        repeat_offsets = find_repeat_offsets(texts, length, files)
    assert repeat_offsets.tolist() == [
        offset for offset, window in enumerate(windows_by_offset) if counts[window] > 1
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=12, max_size=100), min_size=1, max_size=3),
    st.integers(1, 12),
)
def test_duplicate_windows_share_an_anchor_with_weight_above_one(
    strings, anchor_length
):
    texts = [text.encode() for text in strings]
    anchor_by_window = {}
    weights = Counter()
    covered_windows = []
    for text_index, anchor, start, size, weight in zip(
        *passages_of(texts, 12, anchor_length)
    ):
        assert size < 24
        weights[anchor] += weight
        for window in sliding_windows(texts[text_index][start : start + size], 12):
            assert anchor_by_window.setdefault(window, anchor) == anchor
            covered_windows.append(window)
    assert covered_windows == [
        window for text in texts for window in sliding_windows(text, 12)
    ]
    assert all(
        weights[anchor_by_window[window]] > 1
        for window, count in Counter(covered_windows).items()
        if count > 1
    )


def test_documents_match_brute_force(spark, any_scale):
    passage = generate_text(1, 150)
    boundary_text = generate_text(2, 200, "ba ko mi tu ren")
    rows = with_edge_case_rows(
        [
            generate_text(9, 100),
            f"{generate_text(3, 80)}{passage}{generate_text(4, 80)}",
            f"{passage[:600]}|{generate_text(5, 90)}|{passage[300:]}",
            f"<{boundary_text[:400]}>{boundary_text[500:899]}<",
            f"({boundary_text[:400]}){boundary_text[500:899]}(",
            f"{generate_text(6, 90)} twice here {generate_text(6, 90)}",
            "ha" * 900,
            "z" * 400,
            "y" * 401,
        ]
    )
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(create_documents_df(spark, rows), "key content spans")
    )
    assert_same_rows(result_df, list(reference_deduplicated_texts(rows, 400)))


def test_splitting_skewed_anchors_does_not_change_result(spark):
    footer = generate_text(1, 14)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 45 + 2, 9)} {footer} {generate_text(doc_id + 99, 9)}",
        )
        for doc_id in range(60)
    ]
    assert_same_rows(
        remove_duplicate_substrings(
            create_documents_df(spark, rows), 64, collection_bytes=600
        ),
        list(reference_deduplicated_texts(rows, 64)),
    )


def test_word_spans_match_brute_force(spark, any_scale):
    # All texts are synthetic test data.
    passage = generate_text(1, 30)
    footer = generate_text(2, 14)
    texts = [
        passage,
        passage.replace(" ", " \n\t"),
        passage.upper(),
        passage.replace(" ", "\xa0"),
        " " * 99,
    ]
    texts += [
        "a " * 12,
        "b " * 13,
        "c d " * 40,
        *[generate_text(seed, 150, "e f") for seed in (3, 4, 4, 5)],
    ]
    texts += [
        f"{generate_text(i % 20 + 6, 9)} {footer} {generate_text(i % 25 + 99, 9)}"
        for i in range(30)
    ]
    rows = with_edge_case_rows(texts)
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), 64, report_words=12, collection_bytes=2000
    )
    assert_same_rows(result_df, reference_reports(rows, 64, 12))


def test_detects_excerpts_of_duplicated_document_in_unique_documents(spark):
    text = generate_text(1, 400)
    rows = list(
        enumerate(
            [
                text,
                text,
                *[
                    f"<{text[offset : offset + 430]}>"
                    for offset in range(7, len(text) - 430, 433)
                ],
            ]
        )
    )
    assert_same_rows(
        remove_duplicate_substrings(create_documents_df(spark, rows), report_words=51),
        reference_reports(rows, 400, 51),
    )


def test_query_reports_passages_over_50_words_below_removal_threshold(spark, tmp_path):
    long_passage, short_passage = (
        " ".join(f"{letter}{n}" for n in range(word_count))
        for letter, word_count in (("a", 51), ("b", 50))
    )
    rows = [
        (n, f"{generate_text(n, 70)} <{n} {passage} {n}>")
        for n, passage in enumerate(
            [long_passage, long_passage, short_passage, short_passage, ""]
        )
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated_words"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 0, 51),
        (1, 0, 51),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(data_root, "documents", "sf0.001")
    ]
    expected = list(reference_deduplicated_texts(rows, 400))
    for row in expected:
        retained_bytes, spans = row.pop("kept"), row.pop("spans")
        row.update(
            n_removed=row["n_bytes"] - len(retained_bytes),
            n_spans=len(spans),
            kept_sha256=sha256(retained_bytes).hexdigest(),
        )
    for row, spans in zip(expected, reference_word_spans(rows, 51)):
        row.update(n_repeated_words=sum(span["end"] - span["start"] for span in spans))
    assert_same_rows(repeated_passages(spark, str(data_root / "sf0.001")), expected)
