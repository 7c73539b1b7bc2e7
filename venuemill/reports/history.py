"""Reports on history that is retained in the enhanced log and raw listings but not in the restaurants table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, struct

from venuemill.functions.text import is_missing
from venuemill.listings.addresses import standardize_addresses
from venuemill.listings.loading import get_valid_rows, nullify_missing_texts
from venuemill.operators.balance import repartition_if_small
from venuemill.operators.grouping import top_n_per_group
from venuemill.operators.ordering import with_sequence_columns
from venuemill.schemas import LISTING_KEY, RESTAURANT_KEY
from venuemill.session import materialize

TRACKED_COLUMNS = ("star_rating", "price_range", "restaurant_category")


def build_rating_history(enhanced_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each restaurant's rating, price and category.

    A version is a run of consecutive identical observations in time order. Only its first observation is kept, and
    the observation count is the difference between its start position and that of the next version.
    """
    observations = nullify_missing_texts(get_valid_rows(enhanced_log)).dropna(
        "all", subset=TRACKED_COLUMNS
    )
    observations = observations.select(
        *RESTAURANT_KEY,
        "enhanced_at",
        "log_id",
        struct(*TRACKED_COLUMNS).alias("tracked"),
    )
    ordered_observations = with_sequence_columns(
        observations, RESTAURANT_KEY, ["enhanced_at", "log_id"], previous=["tracked"]
    )
    version_starts = ordered_observations.filter(
        "NOT tracked <=> previous_tracked"
    ).drop("previous_tracked", "log_id")
    version_starts = materialize(
        version_starts.withColumnsRenamed({"position": "start", "group_size": "last"})
    )
    return with_sequence_columns(
        version_starts, RESTAURANT_KEY, ["start"], following=["start", "enhanced_at"]
    ).selectExpr(
        *RESTAURANT_KEY,
        "int(position) AS version_no",
        "tracked.*",
        "enhanced_at AS valid_from",
        "following_enhanced_at AS valid_to",
        "nvl(following_start, last + 1) - start AS observations",
    )


def rank_most_featured(raw_listings: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` venues per state, ranked by the number of distinct articles that feature them."""
    named_listings = raw_listings.select(
        "listing_id", "scraped_at", "source_url", *LISTING_KEY
    ).filter(~is_missing("restaurant_name"))
    venue_stats = (
        standardize_addresses(repartition_if_small(named_listings, "listing_id"))
        .filter("cleaned_address <> '' AND state <> ''")
        .groupBy("state", *RESTAURANT_KEY)
        .agg(
            count_distinct("source_url").alias("article_count"),
            count("*").alias("sighting_count"),
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
        )
    )
    top_venues = top_n_per_group(
        venue_stats,
        ["state"],
        [desc("article_count"), *RESTAURANT_KEY],
        top_n,
        "state_rank",
    )
    return top_venues.select("state", "state_rank", *venue_stats.columns[1:])
