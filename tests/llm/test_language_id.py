import random
from string import ascii_lowercase

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from venuemill.llm.language_id import identify_languages, train_language_filters
from venuemill.llm.queries import document_languages

# Synthetic languages. There are more than eight, so the language bitmask spans multiple bytes.
SYLLABLES = {
    f"l{lang_index}": " ".join(
        "".join(random.Random(lang_index * 99 + i).choices(ascii_lowercase, k=3))
        for i in range(12)
    )
    for lang_index in range(10)
} | {"cyrillic": "да ше ко ни ры", "han": "山 水 火 木 人"}


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (lang, generate_text(seed, 300, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(8)
    ]
    mislabelled_rows = [
        (lang, generate_text(9, 100, SYLLABLES["l0"])) for lang in SYLLABLES
    ]
    return train_language_filters(
        create_labelled_df(
            spark,
            [*rows, *mislabelled_rows, (None, "text"), ("mute", None), ("l1", "")],
        )
    )


def test_classifies_unseen_texts_despite_label_noise(spark, filters):
    rows = [
        (i, generate_text(50 + i, 12, syllables).upper())
        for i, syllables in enumerate(SYLLABLES.values())
    ]
    predictions = (
        identify_languages(create_documents_df(spark, rows), filters)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == list(SYLLABLES)
    assert min(row.score for row in predictions) > 0.8


def test_corrects_for_filter_false_positives(spark):
    rows = [
        ("large", generate_text(1, 20_000, " ".join("abcdefgh"))),
        ("small", "xyz zyx"),
    ]
    undersized_filters = train_language_filters(
        create_labelled_df(spark, rows), bits_per_gram=2
    )
    assert undersized_filters.false_positive_rates[0] > 0.1
    text = generate_text(2, 3000, " ".join("klmnopqrst")) + " xyz zyx" * 100
    assert (
        identify_languages(create_documents_df(spark, [(1, text)]), undersized_filters)
        .first()
        .lang_pred
        == "small"
    )


def test_edge_case_rows_preserve_input_columns(spark, filters):
    rows = with_edge_case_rows(["12 34 — €", "q"])
    predictions = identify_languages(
        with_conflicting_columns(
            create_documents_df(spark, rows), "score lang_pred lang"
        ),
        filters,
    ).collect()
    assert sorted(repr((row.doc_id, row.text)) for row in predictions) == sorted(
        map(repr, rows)
    )
    for row in predictions:
        assert row.lang == "extra" and 0 <= row.score <= 1
        assert row.lang_pred in (
            SYLLABLES if any(map(str.isalpha, row.text or "")) else ["und"]
        )


def test_tie_break_prefers_language_with_more_training_text(spark):
    tied_filters = train_language_filters(
        create_labelled_df(spark, [("a", "same words"), ("b", "same words same words")])
    )
    assert (
        identify_languages(create_documents_df(spark, [(1, "same")]), tied_filters)
        .first()
        .lang_pred
        == "b"
    )


def test_handles_empty_tables(spark, filters):
    assert identify_languages(create_documents_df(spark, []), filters).collect() == []
    row = identify_languages(
        create_documents_df(spark, [(1, "text")]),
        train_language_filters(create_labelled_df(spark, [])),
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(data_root, "documents")
    }
    predictions = document_languages(spark, str(data_root / "sf0.01")).collect()
    assert len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
