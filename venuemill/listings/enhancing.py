"""Enrich cleaned listings with place details and identify the listings that still need them."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, when

from venuemill.extract.places import select_best_captures, with_basics, with_details
from venuemill.functions.text import or_default
from venuemill.functions.times import to_utc
from venuemill.functions.urls import lookup_url
from venuemill.operators.joins import lookup_join, prefilter_by_batch_keys, anti_join
from venuemill.schemas import BUSINESS_COLUMNS, DETAIL_COLUMNS

ENHANCED_COLUMNS = ("row_id", "lookup_url", "capture_id", *BUSINESS_COLUMNS)
MAX_PLACE_AGE = timedelta(days=30)


def with_lookup_url(listings: DataFrame) -> DataFrame:
    return listings.withColumn("lookup_url", lookup_url())


def extract_details_by_url(
    captures: DataFrame, needed_by: DataFrame | None = None
) -> DataFrame:
    """Extract details from each URL's best capture, covering at least the URLs of the ``needed_by`` listings.

    Pages are parsed map-side, so only the extracted details are shuffled. If few listings need details, the other
    pages are filtered out at the scan.
    """
    if needed_by is not None:
        captures = prefilter_by_batch_keys(
            captures, with_lookup_url(needed_by), ["lookup_url"]
        )
    details = with_details(captures).select(
        "lookup_url", "capture_id", "fetched_at", "loaded", *DETAIL_COLUMNS
    )
    return select_best_captures(details)


def enhance(
    listings: DataFrame,
    details: DataFrame,
    *,
    keep_unmatched: bool = True,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Join cleaned listings to ``extract_details_by_url`` output on lookup URL, adding details and a ``loaded`` flag.

    Listings whose URL was never captured get a null ``capture_id`` and empty details, or are dropped if
    ``keep_unmatched`` is false.
    """
    how = "left" if keep_unmatched else "inner"
    joined = lookup_join(
        with_lookup_url(listings), details, ["lookup_url"], how, salt_by="row_id"
    )
    joined = joined.fillna("", list(DETAIL_COLUMNS))
    return joined.selectExpr(
        *ENHANCED_COLUMNS, *carried, "nvl(loaded, false) AS loaded"
    )


def build_fetch_queue(
    listings: DataFrame,
    captures: DataFrame,
    now: datetime | None = None,
    max_age: timedelta = MAX_PLACE_AGE,
) -> DataFrame:
    """Return the distinct lookup URLs whose place page is missing, failed, incomplete or older than ``max_age``."""
    listing_urls = (
        with_lookup_url(listings)
        .groupBy("lookup_url")
        .agg(count("*").alias("listing_count"))
    )
    attempts = captures.groupBy("lookup_url").agg(
        count_distinct("capture_id").alias("attempts")
    )
    best_captures = select_best_captures(
        with_basics(prefilter_by_batch_keys(captures, listing_urls, ["lookup_url"]))
    )
    url_status = listing_urls.join(attempts, "lookup_url", "left").join(
        best_captures, "lookup_url", "left"
    )
    reason = (
        when(col("capture_id").isNull(), "never_fetched")
        .when(~col("loaded"), "load_failed")
        .when(~col("has_sections"), "incomplete")
        .when(col("fetched_at") < lit(to_utc(now) - max_age), "stale")
    )
    queue = url_status.select(
        "lookup_url", reason.alias("reason"), "listing_count", "attempts", "fetched_at"
    )
    return queue.filter("reason IS NOT NULL").fillna(0, ["attempts"])


def find_missing_by_name(listings: DataFrame, log: DataFrame) -> DataFrame:
    """Return the cleaned listings whose name is not in the enhanced log, treating null as ``''``."""
    name = or_default("restaurant_name")
    missing = anti_join(
        listings.withColumn("_name", name),
        log.withColumn("_name", name),
        ["_name"],
        salt_by="row_id",
    )
    return missing.drop("_name")


def flag_existing(
    listings: DataFrame, log: DataFrame, keys_by_flag: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``row_id`` and one boolean column per flag, true if a log row matches on all of that flag's join keys.

    Null and ``''`` keys never match, not even themselves.
    """
    flagged = listings.select("row_id", *dict.fromkeys(chain(*keys_by_flag.values())))
    for flag, keys in keys_by_flag.items():
        seen = (
            log.select(*keys)
            .filter(" AND ".join(f"`{key}` <> ''" for key in keys))
            .distinct()
        )
        flagged = lookup_join(
            flagged,
            seen.withColumn(flag, lit(True)),
            keys,
            salt_by="row_id",
            sample_from=listings,
        )
    return flagged.select("row_id", *keys_by_flag).fillna(False)
