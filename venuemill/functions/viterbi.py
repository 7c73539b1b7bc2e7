"""Sequence tagging with a hidden Markov model."""

import sys
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MarkovModel(NamedTuple):
    """HMM probabilities over n tags.

    ``start`` and ``end`` have shape (n,). ``moves`` has shape (2, n, n) and holds the transition matrices without and
    with a break between tokens.
    """

    start: np.ndarray
    moves: np.ndarray
    end: np.ndarray


def _decode(
    model: MarkovModel, emissions: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most likely tag path and its posterior probability for equal-length sequences, one per row."""
    viterbi = forward = model.start * emissions[:, 0]
    trellis = []
    for step in range(1, emissions.shape[1]):
        trellis.append(viterbi)
        is_break = breaks[:, step]
        # Rescale the Viterbi and forward probabilities by the same factor to avoid underflow on long sequences.
        emission = emissions[:, step] / forward.sum(axis=1, keepdims=True)
        path_probs = (
            viterbi[:, [tag]] * model.moves[is_break, tag]
            for tag in range(len(model.start))
        )
        viterbi = reduce(np.maximum, path_probs) * emission
        forward = (
            np.where(
                is_break[:, None], forward @ model.moves[1], forward @ model.moves[0]
            )
            * emission
        )
    viterbi, forward = viterbi * model.end, forward * model.end
    tags = [viterbi.argmax(axis=1)]
    while trellis:
        transitions = model.moves[breaks[:, len(trellis)], :, tags[-1]]
        tags.append((trellis.pop() * transitions).argmax(axis=1))
    return np.stack(tags[::-1], axis=1), viterbi.max(axis=1) / forward.sum(axis=1)


def viterbi_decode(tokens: Column, model: MarkovModel) -> Column:
    """Decode token arrays into ``tags`` and ``confidence``. Tokens need ``after_break`` and per-tag ``emissions``."""

    def decode_batch(sequences: pa.Array) -> pa.Array:
        flat_tokens = sequences.flatten()
        emissions = (
            flat_tokens.field("emissions")
            .flatten()
            .to_numpy()
            .reshape(-1, len(model.start))
        )
        breaks = flat_tokens.field("after_break").cast(pa.int8()).to_numpy()
        lengths = sequences.value_lengths().to_numpy()
        offsets = np.append(0, lengths.cumsum()).astype(np.int32)
        tags = np.zeros(len(flat_tokens), np.int32)
        confidence = np.zeros(len(lengths))
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            token_indexes = offsets[rows, None] + np.arange(length)
            tags[token_indexes], confidence[rows] = _decode(
                model, emissions[token_indexes], breaks[token_indexes]
            )
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, tags), confidence],
            ["tags", "confidence"],
        )

    return arrow_udf(
        decode_batch, "struct<tags: array<int>, confidence: double>"
    ).asNondeterministic()(tokens)
