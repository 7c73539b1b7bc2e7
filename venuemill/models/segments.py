"""Restaurant segmentation using k-means clustering on the options offered."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, expr, lit, size

from venuemill.models.common import (
    UNBOUNDED_MAX_ITER,
    fit_features,
    option_terms,
    with_buckets,
)
from venuemill.operators.balance import repartition_if_small
from venuemill.operators.joins import lookup_join
from venuemill.session import materialize

# K-means converges once no centroid moves further than this. Distinct feature vectors are at least 1 apart.
TOLERANCE = 0.02
_MIN_TASKS, _OPTIONS_PER_TASK = 8, 5_000_000


def _with_squared_distance(assignments: DataFrame) -> DataFrame:
    """Compute each row's squared distance to its segment centroid c over all options: |x|^2 - 2 dot(x, c) + |c|^2."""
    terms = assignments.select("id", "segment", explode("terms").alias("term"))
    term_counts = materialize(
        terms.groupBy("segment", "term").agg(count("*").alias("holders"))
    )
    sums_of_squares = term_counts.groupBy("segment").agg(
        expr("double(sum(cast(holders AS decimal(19)) * holders)) AS squares")
    )
    segment_stats = (
        assignments.groupBy("segment")
        .agg(count("*").cast("double").alias("size"))
        .join(sums_of_squares, "segment")
    )
    dot_products = (
        lookup_join(terms, term_counts, ["segment", "term"], salt_by="id")
        .groupBy("id", "segment")
        .agg(
            count("*").cast("int").alias("option_count"),
            F.sum("holders").alias("overlap"),
        )
    )
    # Safe to broadcast at any input size, since there is only one row per segment.
    return dot_products.join(broadcast(segment_stats), "segment").selectExpr(
        "id",
        "option_count",
        "segment",
        "greatest(option_count - 2 * overlap / size + squares / (size * size), 0) AS squared_distance",
    )


def segment_restaurants(restaurants: DataFrame, num_segments: int = 8) -> DataFrame:
    """Assign a ``segment`` to each restaurant that has options, and compute its squared distance to the centroid."""
    df = materialize(
        with_buckets(
            repartition_if_small(restaurants, "id").select(
                "id", option_terms().alias("terms")
            )
        )
    )
    df = df.filter("size(terms) > 0")
    total_options = df.agg(F.sum(size("terms"))).first()[0]
    if not total_options:
        return _with_squared_distance(df.withColumn("segment", lit(0)))

    # Initialization samples by row position, so partition and sort deterministically to be reproducible on any cluster.
    sorted_df = df.repartition(
        max(_MIN_TASKS, total_options // _OPTIONS_PER_TASK), "id"
    ).sortWithinPartitions("id")
    vectorizer = fit_features(sorted_df)
    kmeans = KMeans(
        k=num_segments,
        maxIter=UNBOUNDED_MAX_ITER,
        tol=TOLERANCE,
        seed=1,
        predictionCol="segment",
    )
    assignments = kmeans.fit(vectorizer.transform(sorted_df)).transform(
        vectorizer.transform(df)
    )
    return _with_squared_distance(
        materialize(assignments.select("id", "terms", "segment"))
    )
