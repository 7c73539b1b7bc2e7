"""Find duplicate restaurants at the same address by fuzzy matching their names on edit distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    flatten,
    levenshtein,
    lit,
    overlay,
    sequence,
    transform,
    when,
    xxhash64,
)

from venuemill.functions.text import fold
from venuemill.functions.values import parse_zip5
from venuemill.operators.balance import (
    with_columns_evaluated_once,
    repartition_if_small,
)
from venuemill.operators.pairs import generate_block_pairs, materialize_candidate_blocks
from venuemill.session import materialize

MAX_EDITS = 2
# Up to this many restaurants per address, comparing names pairwise is cheaper than indexing them.
MAX_ADDRESS_ROWS = 500
# A name of length n has about n^2 / 2 deletion variants, so longer names are blocked by length only.
_MAX_INDEXED_LENGTH = 64


def _with_one_deletion(name: Column) -> Column:
    return transform(
        sequence(lit(1), F.length(name) + 1), lambda pos: overlay(name, lit(""), pos, 1)
    )


def _deletion_signatures(name: Column) -> Column:
    """Build blocking keys by deleting up to ``MAX_EDITS`` characters. Names within that edit distance share a key."""
    length = F.length(name)
    variants = array(name)
    for _ in range(MAX_EDITS):
        variants = array_distinct(flatten(transform(variants, _with_one_deletion)))
    variant_keys = when(
        length <= _MAX_INDEXED_LENGTH,
        transform(variants, lambda variant: xxhash64(variant)),
    )
    length_keys = when(
        length > _MAX_INDEXED_LENGTH - MAX_EDITS, sequence(length - MAX_EDITS, length)
    )
    return flatten(
        array_compact(array(variant_keys, length_keys.cast("array<bigint>")))
    )


def misspelled_pairs(restaurants: DataFrame) -> DataFrame:
    """Find all pairs with the same normalized street and five-digit ZIP whose normalized names are within two edits."""
    address_keys = ["street", "zip5"]
    normalized = with_columns_evaluated_once(
        restaurants,
        street=fold("cleaned_address"),
        zip5=parse_zip5(),
        name=fold("restaurant_name"),
    )
    candidates = materialize_candidate_blocks(
        normalized.select("id", "name", *address_keys).dropna(), address_keys
    )
    distance = levenshtein("a.name", "b.name", MAX_EDITS)

    def find_matching_pairs(df: DataFrame, blocking_keys: list[str]) -> DataFrame:
        return generate_block_pairs(
            df, blocking_keys, distance >= 0, symmetric=True
        ).select(
            col("a.id").alias("left_id"),
            col("b.id").alias("right_id"),
            "zip5",
            distance.alias("edit_distance"),
        )

    is_oversized = col("block_size") > MAX_ADDRESS_ROWS
    pairs = find_matching_pairs(candidates.filter(~is_oversized), address_keys)
    oversized = candidates.filter(is_oversized).drop("block_size")
    if oversized.isEmpty():
        return pairs
    signature_keys = [*address_keys, "signature"]
    indexed = materialize(
        repartition_if_small(oversized, "id").withColumn(
            "signature", explode(_deletion_signatures(col("name")))
        )
    )
    return pairs.union(
        find_matching_pairs(
            materialize_candidate_blocks(indexed, signature_keys), signature_keys
        ).distinct()
    )
