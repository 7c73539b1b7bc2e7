import os
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from venuemill.llm.hilbert import hilbert_keys
from venuemill.llm.packing import assemble_sequences, pack_documents
from venuemill.llm.queries import TOKENIZER_FILE, packed_pieces
from venuemill.llm.tokens import CachingEncoder

TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
FRAGMENTS = [
    *"aJsΣÉßµª'.,!?1 \n\x0b\x1c\u00a0\u030c\u0338=😀",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(Path(TOKENIZER_PATH).read_text(encoding="utf-8"), 2)


def assert_densely_packed(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map("".join)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, text):
    assert encoder.by_word
    assert encoder([text.encode()]) == [plain_ids(text)]


def test_whitespace_preserving_tokenizer_disables_per_word_encoding():
    assert not CachingEncoder(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
            encoding="utf-8"
        ),
        2,
    ).by_word


def test_every_token_is_packed_exactly_once(spark, any_scale, plain_ids):
    rows = with_edge_case_rows(
        [*(generate_text(seed, 5 * seed + 1) for seed in range(20)), *["a copy"] * 20]
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "ids row position offset"
    )
    pieces = pack_documents(docs, TOKENIZER_PATH, end_id=2, sequence_length=100)
    pieces = pieces.orderBy("sequence_id", "offset").collect()
    assert_densely_packed(pieces, 100)
    reassembled_docs, token_bytes = Counter(), b""
    for piece in pieces:
        assert 4 * piece.start == len(token_bytes) and 4 * piece.length == len(
            piece.ids
        )
        token_bytes += piece.ids
        if len(token_bytes) == 4 * piece.doc_tokens:
            reassembled_docs[piece.doc_id, token_bytes] += 1
            token_bytes = b""
    assert reassembled_docs == Counter(
        (doc_id, plain_ids(text)) for doc_id, text in rows
    )
    assert [piece.curve for piece in pieces] == sorted(piece.curve for piece in pieces)


def test_similar_documents_are_packed_adjacently(spark):
    topics = [
        "cat dog fur paw",
        "tax law fee due",
        "sun sky sea air",
        "red tan hue dye",
    ]
    rows = [
        (doc_id, generate_text(doc_id, 300, topics[doc_id % 4])) for doc_id in range(80)
    ]
    first_pieces_df = pack_documents(
        create_documents_df(spark, rows), TOKENIZER_PATH, end_id=2
    ).filter("start = 0")
    topic_order = [
        piece.doc_id % 4
        for piece in first_pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert np.mean(np.diff(topic_order) == 0) > 0.8


@pytest.mark.parametrize(
    ("words", "last"), [(12, [320, 320, 2] + [0] * 7), (13, [320, 320, 320, 2])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, last):
    pieces_df = pack_documents(
        create_documents_df(spark, [(7, "a " * words)]),
        TOKENIZER_PATH,
        end_id=2,
        sequence_length=10,
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=0, sequence_length=10)
        .orderBy("sequence_id")
        .collect()
    )
    assert [tuple(row) for row in sequences] == [
        (0, [320] * 10, [7], [10]),
        (1, last, [7], [words - 9]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        assemble_sequences(
            pack_documents(create_documents_df(spark, []), TOKENIZER_PATH, end_id=2),
            pad_id=0,
        ).collect()
        == []
    )


def test_query_checksums_match_reference_token_ids(spark, data_root, plain_ids):
    encoded_docs = {
        row["doc_id"]: plain_ids(row["text"])
        for row in read_sample_rows(data_root, "documents", "sf0.001")
    }
    pieces = packed_pieces(spark, str(data_root / "sf0.001")).orderBy("start").collect()
    token_counts = defaultdict(int)
    assert_densely_packed(pieces, 4096)
    for piece in pieces:
        assert piece.start == token_counts[piece.doc_id]
        assert piece.ids_crc32 == crc32(
            encoded_docs[piece.doc_id][
                4 * piece.start : 4 * (piece.start + piece.length)
            ]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in encoded_docs.items()
    }
