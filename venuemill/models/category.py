"""Naive Bayes classification of restaurant categories from the words in names and descriptions.

The model is a table of weights per word and category, and scoring is a join, so it scales with both. Frequent words
have a weight for nearly every category, so they are broadcast-joined in the task that sums a row's scores.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    exp,
    explode,
    explode_outer,
    greatest,
    lit,
    log,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    sort_array,
    struct,
)

from venuemill.functions.text import unless_missing
from venuemill.models.common import SCORE_DIGITS, with_split
from venuemill.operators.balance import repartition_if_small, compute_partition_count
from venuemill.operators.joins import lookup_join
from venuemill.session import materialize

MIN_WORD_COUNT = 3
# Number of standard deviations by which a word's chi-squared statistic must exceed its mean under independence.
MIN_SIGNIFICANCE = 3
# Interpolation weight of the global word distribution in each category's distribution (Jelinek-Mercer smoothing).
SMOOTHING = 0.3
# Maximum number of weights to broadcast. The rest are joined by word; this never affects results.
BROADCAST_WEIGHTS = 2**18


def _significant_word_counts(
    train: DataFrame, priors: DataFrame, categories: int
) -> DataFrame:
    """Return per-category counts of words selected by a chi-squared test. Noise from the rest would dominate."""
    word_counts = train.select(
        col("label").alias("category"), explode("terms").alias("word")
    )
    word_counts = materialize(
        lookup_join(
            word_counts.groupBy("word", "category").count(),
            priors,
            ["category"],
            "inner",
        )
    )
    chi_squared = F.sum(F.pow("count", 2) / col("prior")) / F.sum("count") - F.sum(
        "count"
    )
    word_stats = word_counts.groupBy("word").agg(
        F.sum("count").alias("uses"), F.round(chi_squared, 3).alias("chi_squared")
    )
    threshold = categories - 1 + MIN_SIGNIFICANCE * math.sqrt(2 * (categories - 1))
    significant_words = word_stats.filter(
        (col("uses") >= MIN_WORD_COUNT) & (col("chi_squared") > threshold)
    )
    return materialize(
        word_counts.join(significant_words.select("word", "uses"), "word")
    )


def _word_weights(word_counts: DataFrame) -> DataFrame:
    """Compute each word's log-likelihood ratio between a category that contains it and one that does not.

    All categories without the word assign it the same probability, so they need no rows.
    """
    total = word_counts.agg(F.sum("count")).first()[0] or 1
    with_category_totals = lookup_join(
        word_counts,
        word_counts.groupBy("category").agg(F.sum("count").alias("size")),
        ["category"],
        salt_by="word",
    )
    lift = (col("count") / col("size")) / (col("uses") / total)
    weight = log1p(lift * (1 - SMOOTHING) / SMOOTHING).alias("weight")
    return materialize(
        with_category_totals.select("word", "uses", "category", "prior", weight)
    )


def _rare_word_threshold(weights: DataFrame) -> int:
    """Return the word frequency above which all weights fit in the broadcast, or 0 if the whole table fits."""
    total = 0
    for frequency, weight_count in sorted(
        weights.groupBy("uses").count().collect(), reverse=True
    ):
        total += weight_count
        if total > BROADCAST_WEIGHTS:
            return frequency
    return 0


def _join_term_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Join each row's ``terms`` to their weights and return ``(id, category, prior, weight)``, partitioned by ``id``.

    Each input row also has its own ``category``, ``prior`` and ``weight``, which are passed through exactly once.
    """
    passthrough_columns = ["category", "prior", "weight"]
    num_partitions = compute_partition_count(df)
    rare_threshold = _rare_word_threshold(weights)
    common_weights = weights.filter(col("uses") > rare_threshold)
    if rare_threshold:
        occurrences = df.select("id", explode("terms").alias("word"))
        occurrences = occurrences.join(
            broadcast(common_weights.select("word").distinct()), "word", "left_anti"
        )
        rare_weights = lookup_join(
            occurrences,
            weights.filter(col("uses") <= rare_threshold),
            ["word"],
            "inner",
            salt_by="id",
        )
        df = df.unionByName(
            rare_weights.select("id", *passthrough_columns), allowMissingColumns=True
        )
    # Append a null sentinel: it never matches in the join, so it preserves the row's passthrough values.
    word = explode_outer(array_append("terms", lit(None).cast("string"))).alias("word")
    words = df.repartition(num_partitions, "id").select(
        "id", *passthrough_columns, word
    )
    joined = words.alias("own").join(
        broadcast(common_weights).alias("common"), "word", "left"
    )
    select_exprs = [
        f"if(word IS NULL, own.{name}, common.{name}) AS {name}"
        for name in passthrough_columns
    ]
    return joined.selectExpr("id", *select_exprs).filter("category IS NOT NULL")


def predict_categories(restaurants: DataFrame) -> DataFrame:
    """Every restaurant's ``predicted_category`` and ``confidence``, learned from the ``train`` split only."""
    text = lower(
        concat_ws(" ", "restaurant_name", unless_missing("restaurant_description"))
    )
    words = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0))
    label = unless_missing("restaurant_category")
    df = materialize(
        repartition_if_small(restaurants, "id").select(
            "id", label.alias("label"), words.alias("terms")
        )
    )
    df = with_split(df, "id")
    train = df.filter("split = 'train'")
    category_counts = train.groupBy(col("label").alias("category")).count()
    most_frequent = min_by("category", struct(-col("count"), "category"))
    num_categories, num_examples, majority_count, majority_category = (
        category_counts.agg(
            count("*"), F.sum("count"), F.max("count"), most_frequent
        ).first()
    )
    if not num_categories:
        return df.selectExpr(
            "id",
            "label",
            "split",
            "string(NULL) AS predicted_category",
            "0D AS confidence",
        )

    priors = category_counts.select(
        "category", (col("count") / num_examples).alias("prior")
    )
    weights = _word_weights(_significant_word_counts(train, priors, num_categories))
    # Among categories that match none of a row's words, only the majority class can have the highest score.
    fallback = {
        "category": lit(majority_category),
        "prior": lit(majority_count / num_examples),
        "weight": lit(0.0),
    }
    term_weights = _join_term_weights(
        df.select("id", "terms").withColumns(fallback), weights
    )
    score = F.round(log("prior") + F.sum("weight"), SCORE_DIGITS + 2).alias("score")
    candidates = term_weights.groupBy("id", "category", "prior").agg(score)
    predictions = candidates.groupBy("id").agg(
        min_by("category", struct(-col("score"), "category")).alias(
            "predicted_category"
        ),
        F.max("score").alias("best"),
        sort_array(collect_list("score")).alias("scores"),
        greatest(1 - F.sum("prior"), lit(0.0)).alias("other_priors"),
    )
    unmatched_mass = col("other_priors") * exp(-col("best"))
    normalizer = aggregate(
        "scores", unmatched_mass, lambda acc, x: acc + exp(x - col("best"))
    )
    confidence = F.round(1 / normalizer, SCORE_DIGITS).alias("confidence")
    return df.join(predictions, "id").select(
        "id", "label", "split", "predicted_category", confidence
    )
