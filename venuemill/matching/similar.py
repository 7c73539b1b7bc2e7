"""Near-duplicate listing detection using trigram Jaccard similarity.

MinHash LSH generates candidate pairs, two lossless filters prune them, and the exact similarity is computed for
every remaining pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    row_number,
    size,
    xxhash64,
)

from venuemill.functions.minhash import PARITY_WORDS, trigram_sketch, trigrams
from venuemill.functions.text import fold, unless_missing
from venuemill.operators.balance import (
    with_columns_evaluated_once,
    repartition_if_small,
    compute_partition_count,
)
from venuemill.operators.joins import lookup_join
from venuemill.operators.pairs import generate_block_pairs, materialize_candidate_blocks
from venuemill.session import materialize

HASHES_PER_BAND = 7
# Maximum false negative rate for pairs exactly at the threshold. The rate is far lower for more similar pairs.
MISS_RATE = 0.01
# Up to this size, comparing a bucket's parity bits costs less than splitting it.
MAX_BUCKET_TEXTS = 20_000
_ROUNDING_TOLERANCE = 1e-9


def _band_count(threshold: float) -> int:
    bands = 1
    while (1 - threshold**HASHES_PER_BAND) ** bands > MISS_RATE:
        bands += 1
    return bands


def _passes_similarity_filters(threshold: float) -> Column:
    """Apply the length filter and the bitmap filter (Sandes, Teodoro and Melo, 2017). Neither has false negatives."""
    passes_length_filter = (
        least("a.size", "b.size")
        >= greatest("a.size", "b.size") * threshold - _ROUNDING_TOLERANCE
    )
    max_distance = (col("a.size") + col("b.size")) * (
        (1 - threshold) / (1 + threshold)
    ) + _ROUNDING_TOLERANCE
    hamming_distance = expr(
        " + ".join(f"bit_count(a.{word} ^ b.{word})" for word in PARITY_WORDS)
    )
    return passes_length_filter & (hamming_distance <= max_distance)


def _split_buckets_by_prefix(
    members: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Split oversized buckets, such as a large chain's, by prefix filtering. No similar pair is lost.

    With a bucket's trigrams sorted by ascending frequency, similar texts share at least one trigram in their prefixes.
    Trigrams common to all members sort last, so they no longer generate candidate pairs.
    """
    keys = ["bucket", "trigram"]
    member_trigrams = (
        members.drop("block_size")
        .join(texts, "id")
        .withColumn("trigram", explode(trigrams("text")))
        .drop("text")
    )
    member_trigrams = materialize(member_trigrams)
    with_counts = lookup_join(
        member_trigrams,
        member_trigrams.groupBy(*keys).count(),
        keys,
        "inner",
        salt_by="id",
    )
    frequency_rank = row_number().over(
        Window.partitionBy("bucket", "id").orderBy("count", "trigram")
    )
    prefix_length = (
        col("size") - ceil(col("size") * threshold - _ROUNDING_TOLERANCE) + 1
    )
    prefix_trigrams = with_counts.withColumn("rarity", frequency_rank).filter(
        (col("rarity") <= prefix_length) & (col("count") > 1)
    )
    return materialize(
        prefix_trigrams.select(
            "id", "size", *PARITY_WORDS, xxhash64(*keys).alias("bucket")
        )
    )


def find_similar_texts(texts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return pairs of ``(id, text)`` rows with a similarity of at least ``threshold``, where ``left_id < right_id``."""
    if not 0.5 <= threshold <= 1:
        raise ValueError("The similarity threshold must lie between 0.5 and 1.")
    sketch = trigram_sketch("text", _band_count(threshold), HASHES_PER_BAND)
    sketches = materialize(
        repartition_if_small(texts.filter(length("text") >= 3), "id").withColumn(
            "sketch", sketch
        )
    )
    texts = sketches.select("id", "text")
    buckets = sketches.select(
        "id", "sketch.*", explode("sketch.bands").alias("bucket")
    ).drop("bands")
    members = materialize_candidate_blocks(buckets, ["bucket"])
    is_oversized = col("block_size") > MAX_BUCKET_TEXTS
    if not members.filter(is_oversized).isEmpty():
        sub_buckets = _split_buckets_by_prefix(
            members.filter(is_oversized), texts, threshold
        )
        members = members.filter(~is_oversized).unionByName(
            materialize_candidate_blocks(sub_buckets, ["bucket"])
        )

    pairs = generate_block_pairs(
        members, ["bucket"], _passes_similarity_filters(threshold), symmetric=True
    )
    pairs = pairs.selectExpr("a.id AS left_id", "b.id AS right_id")
    pairs = pairs.repartition(
        compute_partition_count(sketches), "left_id", "right_id"
    ).distinct()
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs, texts.toDF(f"{side}_id", side), [f"{side}_id"], "inner"
        )
    trigram_sets = pairs.withColumns(
        {side: trigrams(side) for side in ("left", "right")}
    )
    trigram_sets = trigram_sets.withColumn(
        "shared", size(array_intersect("left", "right"))
    )
    scored = with_columns_evaluated_once(
        trigram_sets,
        similarity=col("shared") / (size("left") + size("right") - col("shared")),
    )
    return scored.filter(col("similarity") >= threshold).select(
        "left_id", "right_id", "similarity"
    )


def similar_listings(raw: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return pairs of listings whose normalized name and address are nearly identical.

    Listings with identical normalized text are deduplicated first, keeping the lowest id.
    """
    text = fold(
        concat(unless_missing("restaurant_name"), lit(" "), unless_missing("address"))
    )
    texts = (
        with_columns_evaluated_once(raw, text=text)
        .filter("text IS NOT NULL")
        .groupBy("text")
        .agg(F.min("listing_id").alias("id"))
    )
    return find_similar_texts(texts, threshold)
