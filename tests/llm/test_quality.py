import random

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from venuemill.llm.quality import score_quality, train_quality_model
from venuemill.llm.queries import quality_scores
from venuemill.llm.weak_labels import ABSTAIN, BAD, GOOD, fit_label_model


def sentences(seed):
    rng = random.Random(seed)
    words = [
        rng.choice([word, word, "the", "of"])
        for word in generate_text(seed, 120).split()
    ]
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, len(words), 10)
    )


def junk(seed):
    """Generate low-quality text using one of four corruption patterns."""
    words = generate_text(seed, 100).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        f"{words[0]}x " * 100,
    ][seed % 4]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.5])
    y_true = rng.random((50_000, 1)) < 0.7
    votes = np.where((rng.random((len(y_true), 5)) < accuracies) == y_true, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), good_share=0.7
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.posterior(votes).mean() == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true[:, 0])
        > np.mean(majority_vote == y_true[:, 0]) + 0.03
    )


def test_rejects_unseen_low_quality_text_and_scores_edge_case_rows(spark):
    train_rows = with_edge_case_rows(
        [*map(sentences, range(150)), *map(junk, range(60))]
    )
    model = train_quality_model(
        with_conflicting_columns(
            create_documents_df(spark, train_rows), "votes lot statistics"
        ),
        max_examples=150,
    )
    eval_rows = with_edge_case_rows(
        [*map(sentences, range(500, 520)), *map(junk, range(500, 520))]
    )
    scored_rows = score_quality(
        with_conflicting_columns(create_documents_df(spark, eval_rows), "score keep"),
        model,
    ).collect()
    assert len(scored_rows) == len(eval_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {
        row.doc_id for row in scored_rows if row.keep and row.doc_id in range(40)
    } == set(range(20))
    assert {
        row.score for row in scored_rows if not (row.text or "").strip(" \t\n")
    } == {0}


def test_handles_empty_tables(spark):
    model = train_quality_model(create_documents_df(spark, []))
    assert score_quality(create_documents_df(spark, []), model).collect() == []
    assert (
        score_quality(create_documents_df(spark, [(1, "Any text.")]), model)
        .first()
        .score
        == 0.5
    )
    empty_text_model = train_quality_model(create_documents_df(spark, [(1, "")]))
    assert (
        score_quality(create_documents_df(spark, [(1, None)]), empty_text_model)
        .first()
        .score
        == 0
    )


def test_query_agrees_with_held_out_labels(spark, data_root):
    keep_by_doc_id = dict(
        quality_scores(spark, str(data_root / "sf0.01"))
        .select("doc_id", "keep")
        .collect()
    )
    labels = read_sample_rows(data_root, "labels")
    assert (
        np.mean(
            [keep_by_doc_id[row["doc_id"]] for row in labels if row["quality"] == 1]
        )
        > 0.97
    )
    assert (
        np.mean(
            [keep_by_doc_id[row["doc_id"]] for row in labels if row["quality"] == 0]
        )
        < 0.1
    )
