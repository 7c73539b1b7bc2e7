"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. A label model estimates their reliability from their
agreement, and its posteriors serve as soft labels for a linear classifier on hashed words and word shapes.
"""

from collections.abc import Callable, Mapping
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, sqrt, tanh, when, xxhash64

from venuemill.llm.arrays import (
    hash_integers,
    bounds_to_segment_ids,
    segment_sums,
    run_start_mask,
    to_struct_array,
)
from venuemill.llm.texts import (
    TokenizedTexts,
    iter_block_slices,
    map_texts,
    split_words,
    text_bytes,
)
from venuemill.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
    sigmoid,
)

# Vote pattern counts are collected to the driver and have at most 3 ** MAX_LABELLERS rows.
MAX_LABELLERS = 12
_DOCUMENTS_PER_TRAINER = 1000
_STEPS = 150
_STEP_SIZE = 4.0
_MOMENTUM = 0.9

_LOWER, _UPPER, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL, _NON_ASCII = (
    1 << bit for bit in range(7)
)
_LETTER = _LOWER | _UPPER | _NON_ASCII
_RATIO_FIELDS = (
    "lettered",
    "symbolic",
    "shouted",
    "plain",
    "short",
    "closing",
    "echoed",
    "distinct",
)


def _byte_class(character: str) -> int:
    if not character.isascii():
        return _NON_ASCII
    if character.isalnum():
        return (
            _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
        )
    return (
        _STOP
        if character in ".!?"
        else _PUNCTUATION if character in ",;:'\"()-" else _SYMBOL
    )


_BYTE_CLASSES = np.array([_byte_class(chr(byte)) for byte in range(256)], np.int32)

Labeller = Callable[[Column], Column]


def vote(*, bad: Column | bool = False, good: Column | bool = False) -> Column:
    return when(lit(bad), BAD).when(lit(good), GOOD).otherwise(ABSTAIN)


# Each labeller takes the ``text_statistics`` struct. The heuristics assume a language with space-separated words.
LABELLERS: dict[str, Labeller] = {
    "symbols": lambda stats: vote(bad=stats.symbolic > 0.3),
    "letters": lambda stats: vote(bad=stats.lettered < 0.7),
    "capitals": lambda stats: vote(bad=stats.shouted > 0.5),
    "plain_words": lambda stats: vote(bad=stats.plain < 0.55, good=stats.plain > 0.8),
    "function_words": lambda stats: vote(
        bad=(stats.words >= 20) & (stats.short < 0.1),
        good=stats.short.between(0.2, 0.7),
    ),
    "stops": lambda stats: vote(
        bad=(stats.words >= 40) & (stats.closing < 0.02),
        good=stats.closing.between(0.04, 0.3),
    ),
    "echoes": lambda stats: vote(bad=stats.echoed > 0.3),
    "variety": lambda stats: vote(bad=stats.distinct * stats.words < sqrt(stats.words)),
}


class QualityModel(NamedTuple):
    """The classifier weights (bias last), the labeller names and the fitted label model."""

    weights: np.ndarray
    labellers: list[str]
    label_model: LabelModel


def _compute_word_shapes(words: TokenizedTexts) -> tuple[np.ndarray, ...]:
    """Return each distinct word's length, byte class bitmask, and the classes of its first byte and last two bytes."""
    _, offsets, data = words.vocabulary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(words.vocabulary) + 1)
    classes = _BYTE_CLASSES[np.frombuffer(data or b"", np.uint8, offsets[-1])]
    starts = offsets[:-1]
    ends = offsets[1:]
    second_last = np.where(ends - starts > 1, classes[ends - 2], 0)
    return (
        ends - starts,
        np.bitwise_or.reduceat(classes, starts),
        classes[starts],
        second_last,
        classes[ends - 1],
    )


def _lag_within_text(values: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Return the previous word's value within each text, or -1 for the first word."""
    return np.where(
        run_start_mask(bounds_to_segment_ids(words.bounds)), -1, np.roll(values, 1)
    )


def _compute_statistics(texts: list[bytes]) -> pa.Array:
    words = split_words(texts, lower=False)
    length, classes, _, second_last, last = _compute_word_shapes(words)
    vocab_flags = {
        "lettered": (classes & _LETTER) > 0,
        "symbolic": (classes & _SYMBOL) > 0,
        "shouted": (classes & (_LOWER | _UPPER) == _UPPER) & (length > 1),
        "plain": (classes & (_SYMBOL | _DIGIT) == 0)
        & ((last | second_last) & _LETTER > 0),
        "short": (classes == _LOWER) & (length <= 4),
        "closing": (last == _STOP) & (second_last & _LETTER > 0),
    }
    is_repeat = words.ids == _lag_within_text(words.ids, words)
    flags = {
        name: flag[words.ids] & ~is_repeat for name, flag in vocab_flags.items()
    } | {"echoed": is_repeat}
    flags["distinct"] = run_start_mask(
        np.sort(bounds_to_segment_ids(words.bounds) * len(length) + words.ids)
    )
    word_counts = np.diff(words.bounds)
    return to_struct_array(
        words=word_counts,
        **{
            name: segment_sums(flags[name], words.bounds) / word_counts.clip(1)
            for name in _RATIO_FIELDS
        },
    )


def text_statistics() -> Column:
    """Return a struct with the number of ``words`` in ``text`` and the fraction of words in each category.

    The categories are ``lettered`` (contains a letter), ``symbolic`` (contains a symbol), ``shouted`` (all caps),
    ``plain`` (no symbol or digit, and a letter in the last two bytes), ``short`` (short and lowercase), ``closing``
    (ends a sentence), ``echoed`` (repeats the previous word) and ``distinct`` (first occurrence). Consecutive repeats
    count only as ``echoed``, so that repeating good words cannot inflate a text's quality.
    """
    return map_texts(
        _compute_statistics,
        f"struct<words: bigint, {', '.join(f'{name}: double' for name in _RATIO_FIELDS)}>",
    )


def _extract_features(
    texts: list[bytes], num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return three rows of hashed features, and the bounds of each text's words.

    The rows encode the word, its shape, and its shape bigram with the previous word (0 for a consecutive repeat).
    """
    words = split_words(texts, lower=False)
    length, classes, first, second_last, last = _compute_word_shapes(words)
    shape = hash_integers(
        length.clip(max=5) << 28 | classes << 21 | first << 14 | second_last << 7 | last
    )[words.ids]
    transition = np.where(
        words.ids == _lag_within_text(words.ids, words),
        0,
        hash_integers(_lag_within_text(shape, words)) ^ shape,
    )
    return (
        np.stack([words.hashes()[words.ids], shape, transition]) & num_features - 1,
        words.bounds,
    )


def _fit_scorer(examples: pa.Table, num_features: int) -> np.ndarray:
    """Fit a logistic regression on feature frequencies with soft labels, using gradient descent with momentum."""
    texts = examples["text"]
    targets = examples["target"].to_numpy()
    sparse_blocks = []
    for block in iter_block_slices(texts):
        features, bounds = _extract_features(texts[block].to_pylist(), num_features)
        flat_indexes, counts = np.unique(
            bounds_to_segment_ids(bounds) * num_features + features, return_counts=True
        )
        rows, columns = np.divmod(flat_indexes, num_features)
        sparse_blocks.append(
            (rows + block.start, columns, counts / np.diff(bounds)[rows])
        )
    bias = (
        np.arange(len(targets)),
        np.full(len(targets), num_features),
        np.ones(len(targets)),
    )
    rows, columns, values = map(np.concatenate, zip(*sparse_blocks, bias))
    active_features, columns = np.unique(columns, return_inverse=True)
    active_weights = np.zeros(len(active_features))
    velocity = 0
    for _ in range(_STEPS):
        errors = sigmoid(np.bincount(rows, active_weights[columns] * values)) - targets
        velocity = _MOMENTUM * velocity - _STEP_SIZE * np.bincount(
            columns, errors[rows] * values
        ) / len(targets)
        active_weights += velocity
    weights = np.zeros(num_features + 1)
    weights[active_features] = active_weights
    return weights


def train_quality_model(
    documents: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    *,
    max_examples: int = 20_000,
    feature_bits: int = 18,
) -> QualityModel:
    """Fit the label model on the votes for all documents, and the classifier on at most ``max_examples`` documents.

    Examples are sampled by a hash of their id and text. Each task fits the classifier on a subset, and the weights are
    averaged. Texts with no words are excluded. If no texts remain, the classifier scores every text with words 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"There must be 1 to {MAX_LABELLERS} labellers.")

    def apply_labellers(df: DataFrame) -> DataFrame:
        df = df.withColumn("statistics", text_statistics()).filter(
            "statistics.words > 0"
        )
        return df.withColumn(
            "votes",
            array(*[labeller(col("statistics")) for labeller in labellers.values()]),
        )

    texts = documents.select(xxhash64("doc_id", "text").alias("lot"), "text")
    vote_patterns = apply_labellers(texts).groupBy("votes").count().toArrow()
    counts = vote_patterns["count"].to_numpy()
    label_model = fit_label_model(
        np.array(vote_patterns["votes"].to_pylist(), int).reshape(-1, len(labellers)),
        counts,
    )

    sample_size = min(max_examples, int(counts.sum()))
    sampled_texts = texts.filter(
        col("lot") / 2.0**64 + 0.5 <= sample_size / max(int(counts.sum()), 1)
    )
    prior, labeller_weights = label_model.log_odds()
    log_odds = prior + sum(
        weight * col("votes")[i] for i, weight in enumerate(labeller_weights)
    )
    num_trainers = max(ceil(sample_size / _DOCUMENTS_PER_TRAINER), 1)
    examples = apply_labellers(sampled_texts.distinct()).select(
        pmod("lot", lit(num_trainers)).alias("trainer"),
        "lot",
        text_bytes().alias("text"),
        ((1 + tanh(log_odds / 2)) / 2).alias("target"),
    )

    def fit_group(group: pa.Table) -> pa.Table:
        weights = _fit_scorer(
            group.sort_by("lot")[: max_examples // num_trainers], 2**feature_bits
        )
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    group_weights = examples.groupBy("trainer").applyInArrow(
        fit_group, "feature bigint, weight double"
    )
    mean_weights = (
        group_weights.groupBy("feature")
        .agg((F.sum("weight") / num_trainers).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(2**feature_bits + 1, np.float32)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
    return QualityModel(weights, list(labellers), label_model)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and ``keep`` (``score >= threshold``).

    Requires no shuffle. Text that is null or has no words scores 0. All rows, including duplicates, keep their other
    columns. Existing ``score`` and ``keep`` columns are overwritten.
    """
    weights = model.weights

    def predict(texts: list[bytes]) -> pa.Array:
        features, bounds = _extract_features(texts, len(weights) - 1)
        weight_sums = np.bincount(
            bounds_to_segment_ids(bounds), weights[features].sum(axis=0), len(texts)
        )
        word_counts = np.diff(bounds)
        return pa.array(
            sigmoid(weight_sums / word_counts.clip(1) + weights[-1]) * (word_counts > 0)
        )

    return documents.withColumn("score", map_texts(predict, "double")).withColumn(
        "keep", col("score") >= threshold
    )
