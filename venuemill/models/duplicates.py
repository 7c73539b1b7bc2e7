"""Duplicate detection for listings with the same zip and street number, trained on pairs that have venue ids."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring,
)

from venuemill.functions.text import extract_or_null, fold, or_default, unless_missing
from venuemill.listings.addresses import standardize_addresses
from venuemill.listings.dedupe import first_arrivals
from venuemill.models.common import SCORE_DIGITS, with_split
from venuemill.operators.balance import repartition_if_small
from venuemill.operators.pairs import generate_block_pairs, materialize_candidate_blocks
from venuemill.session import materialize

_BLOCKING_KEYS = ["zip5", "street_number"]
_SIMILARITY_STEPS = 10


def _prepare_candidates(raw: DataFrame) -> DataFrame:
    """Return deduplicated listings that have a zip and a street number, with fields normalized for comparison."""
    columns = (
        "listing_id",
        "restaurant_name",
        "address",
        "phone",
        "website",
        "venue_id",
    )
    listings = standardize_addresses(
        repartition_if_small(first_arrivals(raw.select(*columns)), "listing_id")
    )
    return listings.select(
        col("listing_id").alias("id"),
        substring("zip", 1, 5).alias("zip5"),
        regexp_extract("cleaned_address", r"\A[0-9]+", 0).alias("street_number"),
        unless_missing("venue_id").alias("venue_id"),
        col("restaurant_name").alias("exact_name"),
        or_default(fold(unless_missing("restaurant_name"))).alias("name"),
        fold(regexp_replace("cleaned_address", r"\A\S+", "")).alias("street"),
        extract_or_null(
            regexp_replace("phone", "[^0-9]", ""), r"([0-9]{7,10})\z"
        ).alias("phone"),
        extract_or_null(
            lower(unless_missing("website")),
            r"\A(?:https?://)?(?:www\.)?([^?#]*[^?#/])",
        ).alias("website"),
    ).filter("zip5 <> '' AND street_number <> ''")


def _comparison_features() -> Column:
    """Build features in [0, 1] that compare ``a`` with ``b``, discretized to limit the number of distinct vectors."""

    def levenshtein_similarity(column_name: str) -> Column:
        a = col(f"a.{column_name}")
        b = col(f"b.{column_name}")
        similarity = 1 - levenshtein(a, b) / greatest(length(a), length(b), lit(1))
        return floor(similarity * _SIMILARITY_STEPS) / _SIMILARITY_STEPS

    predicates = (
        "a.exact_name = b.exact_name",
        "a.name = '' OR b.name = ''",
        "contains(a.name, b.name) OR contains(b.name, a.name)",
        "a.phone = b.phone",
        "a.phone <> b.phone",
        "a.website = b.website",
        "a.website <> b.website",
    )
    return array(
        levenshtein_similarity("name"),
        levenshtein_similarity("street"),
        *[expr(f"if({predicate}, 1D, 0D)") for predicate in predicates],
    )


def score_candidate_pairs(raw: DataFrame) -> DataFrame:
    """Compute a ``match_score`` for each pair of distinct listings with the same zip and street number.

    Venue ids are used only for labels, never as features. Training pairs are aggregated by feature vector, so the
    regression runs on a small weighted table. If either class is missing, the score is the squared name similarity.
    """
    pairs = generate_block_pairs(
        materialize_candidate_blocks(
            materialize(_prepare_candidates(raw)), _BLOCKING_KEYS
        ),
        _BLOCKING_KEYS,
    ).select(
        col("a.id").alias("left_id"),
        col("b.id").alias("right_id"),
        (col("a.venue_id") == col("b.venue_id")).alias("label"),
        _comparison_features().alias("evidence"),
    )
    pairs = with_split(materialize(pairs), "left_id")
    features = array_to_vector(col("evidence"))
    pattern_counts = materialize(
        pairs.filter("split = 'train'").groupBy("evidence", "label").count()
    )
    if pattern_counts.select("label").distinct().count() < 2:
        scored = pairs.withColumn("match_score", col("evidence")[0] ** 2)
    else:
        train = pattern_counts.withColumns(
            {"features": features, "label": col("label").cast("double")}
        )
        logistic = GeneralizedLinearRegression(
            family="binomial", weightCol="count", regParam=1e-3, maxIter=10
        )
        scored = logistic.fit(train).transform(pairs.withColumn("features", features))
        scored = scored.withColumn("match_score", F.round("prediction", SCORE_DIGITS))
    return scored.selectExpr(
        "left_id",
        "right_id",
        "label",
        "split",
        "match_score",
        "match_score >= 0.5 AS is_match",
    )
