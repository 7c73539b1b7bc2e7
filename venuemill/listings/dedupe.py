"""Deduplicate listings within a batch and against history."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, min_by, struct, when

from venuemill.functions.text import is_blank, or_default
from venuemill.operators.grouping import keep_first
from venuemill.operators.joins import (
    lookup_join,
    prefilter_by_batch_keys,
    prefilter_by_batch_values,
)
from venuemill.schemas import ADDRESS_COLUMNS, LISTING_KEY
from venuemill.session import materialize

# Name and address with nulls coalesced to '', since listings may have passed through CSV, which conflates the two.
DEDUP_KEY = ("_name", "_address")


def with_dedup_key(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {key: or_default(name) for key, name in zip(DEDUP_KEY, LISTING_KEY)}
    )


def first_arrivals(listings: DataFrame, id_column: str = "listing_id") -> DataFrame:
    """Return the lowest-id row for each name and address, with the occurrence count in ``arrivals``."""
    first_row = min_by(struct(*listings.columns), id_column).alias("first")
    grouped = (
        with_dedup_key(listings)
        .groupBy(*DEDUP_KEY)
        .agg(first_row, count("*").alias("arrivals"))
    )
    return grouped.select("first.*", "arrivals")


def _prefilter_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return a superset of the ``history`` rows that match ``batch`` on name and address, with the dedup key added."""
    candidates = with_dedup_key(prefilter_by_batch_values(history, batch, "address"))
    return prefilter_by_batch_keys(
        candidates, with_dedup_key(batch), DEDUP_KEY, probe=False
    )


def find_new_records(
    batch: DataFrame, history: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``batch`` row, by ``order_by``, for each name and address not in ``history``."""
    deduped = keep_first(with_dedup_key(batch), DEDUP_KEY, order_by)
    existing_keys = _prefilter_history(history, batch).select(*DEDUP_KEY).distinct()
    # Both sides have one row per key and are already partitioned by it, so the join adds no shuffle.
    return deduped.join(existing_keys, list(DEDUP_KEY), "left_anti").drop(*DEDUP_KEY)


def find_new_or_earlier_records(
    batch: DataFrame,
    history: DataFrame,
    order_by: Sequence[str],
    id_column: str,
    *,
    revisions: bool = False,
) -> DataFrame:
    """Return the first ``batch`` row for each key if it is new or sorts before its match in ``history``.

    ``replaces`` holds the matching row's ``id_column``, or null for a new key. History rows with null ``order_by``
    columns sort first. With ``revisions``, a row also replaces a match that has an equal sort key.
    """
    deduped = keep_first(with_dedup_key(batch), DEDUP_KEY, order_by)
    sort_key = struct(*order_by)
    existing = _prefilter_history(history, batch).groupBy(*DEDUP_KEY)
    existing = existing.agg(
        F.min(sort_key).alias("_stored"), min_by(id_column, sort_key).alias("replaces")
    )
    should_replace = (
        sort_key <= col("_stored") if revisions else sort_key < col("_stored")
    )
    upserts = deduped.join(existing, list(DEDUP_KEY), "left").filter(
        col("_stored").isNull() | should_replace
    )
    return upserts.drop(*DEDUP_KEY, "_stored")


class DuplicateRule(NamedTuple):
    """A rule that deduplicates listings on name and ``column``, keeping the first row in ``preference`` order."""

    outcome: str
    column: str
    preference: tuple[str, ...]

    @property
    def keys(self) -> list[str]:
        return ["restaurant_name", self.column]

    def winners(self, listings: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        return keep_first(
            listings, self.keys, [*map(asc_nulls_last, self.preference), *id_columns]
        )


# Each rule runs on the output of the previous one and shuffles by its own full key. Sharing a single shuffle by name
# would cause skew by sending every branch of a large chain to one task.
DUPLICATE_RULES = (
    DuplicateRule("same_address", "cleaned_address", ("city", "zip")),
    DuplicateRule("same_city", "city", ("cleaned_address",)),
    DuplicateRule("same_zip", "zip", ("city",)),
)
_HAS_LOCATION = "city IS NOT NULL OR zip IS NOT NULL"


def select_survivors(listings: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return the id and address columns of listings that survive every rule and have a non-null city or zip.

    Descriptions and other wide columns are excluded from the shuffles; callers join them back by id.
    """
    survivors = listings.select(*id_columns, "restaurant_name", *ADDRESS_COLUMNS)
    for rule in DUPLICATE_RULES:
        survivors = rule.winners(survivors, id_columns)
    return survivors.filter(_HAS_LOCATION).drop("restaurant_name")


def remove_duplicates(
    listings: DataFrame, id_column: str = "row_id", *, blank_as_null: bool = False
) -> DataFrame:
    """Return the listings chosen by ``select_survivors``, with all of their columns.

    Empty strings sort first and nulls last, so by default a listing with an empty city is preferred to one with a real
    city. With ``blank_as_null``, blank address columns are set to null first, so the more complete listing is kept.
    """
    if blank_as_null:
        listings = listings.withColumns(
            {name: when(~is_blank(name), col(name)) for name in ADDRESS_COLUMNS}
        )
    return listings.join(
        select_survivors(listings, [id_column]), id_column, "left_semi"
    )


def audit_duplicates(listings: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Return each listing's ``outcome``: ``kept``, ``unlocated``, or the rule that dropped it for ``winner_id``."""
    remaining = listings.select(
        id_column, "restaurant_name", "cleaned_address", "city", "zip"
    )
    outcomes = []
    for rule in DUPLICATE_RULES:
        winners = materialize(rule.winners(remaining, [id_column]))
        lookup = winners.select(*rule.keys, col(id_column).alias("winner_id"))
        dupes = lookup_join(
            remaining, lookup, rule.keys, "inner", salt_by=id_column
        ).filter(f"{id_column} <> winner_id")
        outcomes.append(
            dupes.select(id_column, lit(rule.outcome).alias("outcome"), "winner_id")
        )
        remaining = winners
    outcomes.append(
        remaining.selectExpr(
            id_column, f"if({_HAS_LOCATION}, 'kept', 'unlocated')", "NULL"
        )
    )
    return reduce(DataFrame.union, outcomes)
