"""Shared constants and helpers for train/test splits and feature extraction."""

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    pmod,
    sort_array,
    transform,
    when,
    xxhash64,
)

from venuemill.reports.restaurants import build_options_array
from venuemill.schemas import OPTION_COLUMNS

# Floating-point sums depend on task completion order; rounding keeps the results deterministic.
SCORE_DIGITS = 9
# Number of buckets for feature hashing, which bounds model size without discarding rare terms.
TERM_BUCKETS = 2**20
# Effectively disables the iteration limit, so the convergence tolerance decides when to stop.
UNBOUNDED_MAX_ITER = 2**31 - 1


def with_split(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``split``: ``unlabelled`` if ``label`` is null, ``test`` for a 20% holdout by id, otherwise ``train``."""
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(col(id_column) % 5 == 0, "test")
        .otherwise("train")
    )
    return df.withColumn("split", split)


def option_terms(sections: tuple[str, ...] = OPTION_COLUMNS) -> Column:
    """Return a restaurant's options as a sorted array of strings like ``parking: free lot``."""
    terms = transform(
        build_options_array(*sections),
        lambda option: concat_ws(": ", option["section"], option["option_text"]),
    )
    return sort_array(terms)


def with_buckets(df: DataFrame) -> DataFrame:
    """Add a ``buckets`` column with the hash bucket of each element of ``terms``."""
    buckets = transform(
        "terms", lambda term: pmod(xxhash64(term), lit(TERM_BUCKETS)).cast("string")
    )
    return df.withColumn("buckets", buckets)


def fit_features(df: DataFrame) -> CountVectorizerModel:
    """Fit a vectorizer that adds a binary ``features`` vector over the ``buckets`` present in ``df``."""
    return CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=TERM_BUCKETS, binary=True
    ).fit(df)
