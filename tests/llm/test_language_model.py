import random
import re
from collections import Counter
from itertools import product
from math import exp, log10, prod
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    create_documents_df,
    lower_ascii,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.tables import assert_same_rows, select_fields, rows_of
from venuemill.llm.language_model import PitmanYorConfig, score_documents
from venuemill.llm.queries import language_model_scores
from venuemill.llm.seating import log_stirling_numbers, sample_tables

SHORT_CHAIN = PitmanYorConfig(burn_in=0, samples=2)


def tokenize(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)), " end"]


def reference_counts(rows, is_held_out):
    token_counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total = token_counts.total()
    for doc_id, text in rows:
        tokens = tokenize(text)
        yield {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens),
            "n_known": sum(token in token_counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                log10((token_counts[token] + 1) / (total + len(token_counts) + 1))
                for token in tokens
            ),
        }


def assert_counts(scored_rows, input_rows, is_held_out):
    expected = list(reference_counts(input_rows, is_held_out))
    assert_same_rows(
        [select_fields(row, *expected[0]) for row in scored_rows], expected
    )


def test_stirling_numbers_match_closed_form():
    discount = 0.3
    expected_by_table_count = [
        0,
        (1 - discount) * (2 - discount),
        3 * (1 - discount),
        1,
    ]
    assert np.exp(log_stirling_numbers(3, discount)[3]) == pytest.approx(
        expected_by_table_count
    )


@pytest.mark.parametrize("customers", [2, 5, 64, 256, 900])
@pytest.mark.parametrize("weight", [0.01, 2.0, 300.0])
def test_sampled_table_counts_follow_conditional_distribution(customers, weight):
    log_weights = log_stirling_numbers(customers, 0.7)[customers] + np.log(
        weight
    ) * np.arange(customers + 1)
    expected_mean = np.average(
        np.arange(customers + 1), weights=np.exp(log_weights - log_weights.max())
    )
    samples = sample_tables(
        np.full(20_000, customers),
        np.full(20_000, weight),
        0.7,
        np.random.default_rng(0),
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(expected_mean, rel=0.03)


def test_counts_match_brute_force_over_many_chunks_and_shards(spark):
    rows = with_edge_case_rows([generate_text(seed, 60) for seed in range(40)])
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "score chunk trains"
    )
    scored = score_documents(
        docs, col("doc_id") % 4 != 1, SHORT_CHAIN, chunk_bytes=2000, shard_entries=3000
    )
    scored = rows_of(scored)
    assert_counts(
        scored, rows, lambda doc_id: doc_id is None or (doc_id > 0 and doc_id % 4 == 1)
    )
    assert all(row["score"] < 0 < row["perplexity"] < np.inf for row in scored)


def test_averaged_predictions_approximate_exact_posterior(spark):
    config = PitmanYorConfig(
        discount=0.5,
        strength=1.0,
        parent_discount=0.5,
        parent_strength=1.0,
        burn_in=1,
        samples=8,
    )
    train_text = "a a a a b a b"
    eval_texts = ["", "a", "b b", "a b a", "new"]
    tokens = tokenize(train_text)
    bigrams = Counter(zip([" end", *tokens], tokens))
    vocab = sorted(set(tokens))
    stirling = np.exp(log_stirling_numbers(len(tokens), 0.5))

    def compute_seating_weight(customer_counts, table_counts):
        coefficient = prod(1 + 0.5 * i for i in range(sum(table_counts))) / prod(
            range(1, sum(customer_counts) + 1)
        )
        return coefficient * prod(
            stirling[pair] for pair in zip(customer_counts, table_counts)
        )

    predictions, total_weight = Counter(), 0
    for assignment in product(*(range(1, count + 1) for count in bigrams.values())):
        tables = Counter(dict(zip(bigrams, assignment)))
        parent_customers = [
            sum(tables[context, word] for context in vocab) for word in vocab
        ]
        child_weight = prod(
            compute_seating_weight(
                [bigrams[u, w] for w in vocab], [tables[u, w] for w in vocab]
            )
            for u in vocab
        )
        for parent_tables in product(
            *(range(1, count + 1) for count in parent_customers)
        ):
            weight = (
                child_weight
                * compute_seating_weight(parent_customers, parent_tables)
                / 4 ** sum(parent_tables)
            )
            discounted_parent_counts = dict(
                zip(vocab, np.array(parent_customers) - 0.5 * np.array(parent_tables))
            )
            total_weight += weight
            for context, word in product([*vocab, "new"], repeat=2):
                parent_prob = (
                    discounted_parent_counts.get(word, 0)
                    + (1 + 0.5 * sum(parent_tables)) / 4
                ) / (1 + sum(parent_customers))
                backoff_mass = 1 + 0.5 * sum(
                    tables[context, next_word] for next_word in vocab
                )
                discounted_count = bigrams[context, word] - 0.5 * tables[context, word]
                predictions[context, word] += (
                    weight
                    * (discounted_count + backoff_mass * parent_prob)
                    / (1 + tokens.count(context))
                )

    scored_df = score_documents(
        create_documents_df(spark, [(-1, train_text), *enumerate(eval_texts)]),
        col("doc_id") < 0,
        config,
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    for doc_id, text in enumerate(eval_texts):
        exact_score = sum(
            log10(predictions[bigram] / total_weight)
            for bigram in zip([" end", *tokenize(text)], tokenize(text))
        )
        assert scores[doc_id] == pytest.approx(exact_score, abs=0.1)


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    vocab = [f"w{i}" for i in range(30)]
    texts = [
        " ".join((vocab * 2)[start : start + 25])
        for start in rng.choices(range(30), k=41)
    ]
    rows = [*enumerate(texts), (41, " ".join(rng.sample(texts[40].split(), 25)))]
    scored_df = score_documents(
        create_documents_df(spark, rows), col("doc_id") < 40, SHORT_CHAIN
    )
    ordered, shuffled = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 2 and shuffled.perplexity > exp(4)


def test_handles_empty_training_set_and_empty_input(spark):
    config = PitmanYorConfig(burn_in=0, samples=1)
    (row,) = score_documents(
        create_documents_df(spark, [(1, "a a b")]), lit(False), config
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        4,
        0,
        0,
        0,
        0,
    )
    assert (
        score_documents(create_documents_df(spark, []), lit(True), config).collect()
        == []
    )


def test_query_matches_reference_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, data_root
):
    scored_rows = rows_of(language_model_scores(spark, str(data_root / "sf0.01")))
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_root, "documents")
    ]
    assert_counts(
        scored_rows, rows, lambda doc_id: crc32(str(doc_id).encode()) % 7 == 2
    )
    assert (
        sum(row["score"] - row["base_score"] for row in scored_rows if row["held_out"])
        > 0
    )
