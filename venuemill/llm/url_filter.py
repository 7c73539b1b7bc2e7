"""URL filtering with explicit allow/block rules, falling back to logistic regression on hashed character n-grams.

Features, gradients and scores are column expressions, so no Python runs on the executors.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_json,
    greatest,
    lit,
    log1p,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    tanh,
    transform,
    translate,
    when,
    xxhash64,
)

from venuemill.session import materialize

ALLOW, BLOCK = "allow", "block"
_NGRAM_LENGTHS = (3, 4, 5)
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return translate(
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def _extract_features(num_features: int) -> Column:
    """Hash the n-grams of ``url`` to distinct feature indices and append the bias index.

    Host and path are hashed separately, each with start and end markers.
    """

    def hash_ngrams(name: str, part: Column, length: int) -> Column:
        ngrams = regexp_extract_all(
            concat(lit("^"), part, lit("$")), lit(f"(?s)(?=(.{{{length}}}))")
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(name), ngram), lit(num_features))
        )

    parts = {"host": extract_host("url"), "path": extract_path("url")}
    buckets = [
        hash_ngrams(name, part, length)
        for name, part in parts.items()
        for length in _NGRAM_LENGTHS
    ]
    return array_distinct(concat(*buckets, array(lit(num_features))))


def _margin(features: Column, weights: np.ndarray) -> Column:
    """Compute the log odds of blocking. The weights are embedded in the query plan as a single literal."""
    weight_array = from_json(
        lit(json.dumps(np.round(weights, 6).tolist(), separators=(",", ":"))),
        "array<double>",
    )
    return aggregate(
        features, lit(0.0), lambda acc, feature: acc + weight_array[feature]
    )


def _sigmoid(margin: Column) -> Column:
    return (1 + tanh(margin / 2)) / 2


def _minimize_lbfgs(
    objective: Callable, num_params: int, tolerance: float, max_passes: int
) -> np.ndarray:
    """Run L-BFGS with backtracking line search, starting from zero. ``objective`` returns the loss and gradient."""
    params = np.zeros(num_params)
    step = 1.0
    history = []
    loss, gradient = objective(params)
    for _ in range(max_passes - 1):
        if np.abs(gradient).max() <= tolerance:
            break
        direction, alphas = gradient.copy(), []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        param_delta, grad_delta = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for param_delta, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        new_loss, new_gradient = objective(params - step * direction)
        if new_loss >= loss:
            step /= 4
            continue
        history = [*history[-9:], (-step * direction, new_gradient - gradient)]
        params = params - step * direction
        loss = new_loss
        gradient = new_gradient
        step = 1.0
    return params


def train_url_model(
    labelled_urls: DataFrame,
    *,
    max_examples: int = 2000,
    feature_bits: int = 14,
    penalty: float = 1e-3,
    tolerance: float = 2e-3,
    max_passes: int = 50,
) -> np.ndarray:
    """Fit L2-regularized logistic regression on ``(url, blocked)`` rows and return the weights, with the bias last.

    Up to ``max_examples`` distinct URLs per class are sampled by hash, and both classes are weighted equally.
    Unlabelled rows are skipped, and a URL with both labels counts in both classes. With no examples, all weights are 0.
    """
    deduplicated = labelled_urls.select(
        "url", col("blocked").cast("boolean")
    ).distinct()
    samples = [
        deduplicated.filter(condition).orderBy(xxhash64("url")).limit(max_examples)
        for condition in ("blocked", "NOT blocked")
    ]
    examples = materialize(
        samples[0]
        .union(samples[1])
        .select("blocked", _extract_features(2**feature_bits).alias("features"))
    )
    # The training set is small by construction, and a single partition avoids a shuffle on each pass.
    examples = examples.coalesce(1)
    class_counts = dict(examples.groupBy("blocked").count().collect())
    sample_weight = when(col("blocked"), 0.5 / class_counts.get(True, 1)).otherwise(
        0.5 / class_counts.get(False, 1)
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margin = col("margin")
        label = col("blocked").cast("double")
        loss = greatest(margin, lit(0.0)) - label * margin + log1p(exp(-F.abs(margin)))
        feature_sums = (
            examples.withColumn("margin", _margin(col("features"), weights))
            .withColumn("feature", explode("features"))
            .groupBy("feature")
            .agg(
                F.sum(sample_weight * (_sigmoid(margin) - label)),
                F.sum(sample_weight * loss),
            )
            .collect()
        )
        gradient = penalty * weights
        losses = np.zeros(len(weights))
        for feature, feature_gradient, feature_loss in feature_sums:
            gradient[feature] += feature_gradient
            losses[feature] = feature_loss
        # Every example includes the bias feature, so its summed loss is the total loss.
        return losses[-1] + penalty / 2 * weights @ weights, gradient

    return _minimize_lbfgs(objective, 2**feature_bits + 1, tolerance, max_passes)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules,
        key=lambda rule: (
            len(rule.host + rule.path),
            len(rule.host),
            rule.verdict == BLOCK,
        ),
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        outcome = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(is_match, outcome).otherwise(best_match)
    return best_match


def filter_urls(
    pages: DataFrame,
    weights: np.ndarray,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` matching ``url``, the model's ``block_probability`` and the ``verdict``.

    The longest matching rule takes precedence, with ties broken by the longer host and then in favor of blocking. If
    no rule matches, a URL is blocked when its probability exceeds ``threshold``. A URL that is null or has no ``://``
    has an empty host and path and is scored by the bias alone. No shuffle is required. All rows, including
    duplicates, are preserved with their other columns; existing columns with the same names are replaced.
    """
    probability = _sigmoid(_margin(_extract_features(len(weights) - 1), weights))
    scored = pages.withColumns(
        {
            "host": extract_host("url"),
            "path": extract_path("url"),
            "block_probability": probability,
        }
    )
    matched_rule = _longest_matching_rule(rules)
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": coalesce(matched_rule["verdict"], model_verdict),
        }
    )
