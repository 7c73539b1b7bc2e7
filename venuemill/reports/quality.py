"""Data quality reports for listings across the pipeline stages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    length,
    lit,
    max_by,
    when,
)

from venuemill.functions.states import is_state_code
from venuemill.functions.text import (
    is_blank,
    is_non_empty,
    is_placeholder,
    matches_fully,
)
from venuemill.functions.values import VALID_ZIP_PATTERN
from venuemill.listings.cities import AREA_KEY
from venuemill.listings.dedupe import DEDUP_KEY, with_dedup_key
from venuemill.operators.joins import lookup_join
from venuemill.operators.ordering import with_sequence_columns
from venuemill.schemas import RESTAURANT_KEY
from venuemill.session import materialize


def build_progress_aggregates() -> list[Column]:
    """Build aggregates that count all cleaned listings, those without a city, and those with city, state and zip."""
    return [
        count("*").alias("total_entries"),
        count_if(~is_non_empty("city")).alias("missing_cities"),
        count_if(
            is_non_empty("city") & is_non_empty("state") & is_non_empty("zip")
        ).alias("complete_entries"),
    ]


def profile_column_completeness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, blank, placeholder and populated (``real``) values in each text column.

    Also reports the distinct count and maximum length of the populated values. Values are grouped first, so each
    distinct value is classified only once.
    """
    value, kind = col("value"), col("kind")
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that every column is reported even when the input is empty.
    value_counts = value_counts.union(
        df.sparkSession.range(1).select(explode(lit(list(columns))), lit(None), lit(0))
    )
    kind_expr = (
        when(value.isNull(), "null")
        .when(is_blank(value), "blank")
        .when(is_placeholder(value), "placeholder")
    )
    count_exprs = [
        F.sum(when(kind == name, col("count")).otherwise(0)).alias(f"{name}_count")
        for name in ("null", "blank", "placeholder", "real")
    ]
    return (
        value_counts.withColumn("kind", kind_expr.otherwise("real"))
        .groupBy("column_name")
        .agg(
            *count_exprs,
            count_if(kind == "real").alias("distinct_count"),
            F.max(when(kind == "real", length(value))).alias("max_length"),
        )
    )


def validate_addresses(listings: DataFrame) -> DataFrame:
    """Validate each cleaned listing's zip, city and state.

    The state is also checked against the majority state of the listing's five-digit zip.
    """
    zip_code = col("zip")
    city = col("city")
    state = col("state")
    addresses = listings.select("row_id", "zip", "city", "state")
    addresses = addresses.withColumn(
        "zip5", when(matches_fully(zip_code, VALID_ZIP_PATTERN), zip_code.substr(1, 5))
    )
    state_counts = (
        addresses.filter(col("zip5").isNotNull() & is_state_code(state))
        .groupBy("zip5", "state")
        .count()
    )
    majority_state = when(2 * F.max("count") > F.sum("count"), max_by("state", "count"))
    state_by_zip = state_counts.groupBy("zip5").agg(majority_state.alias("usual_state"))

    def flag_absent(column: Column) -> Column:
        return when(~is_non_empty(column), "absent")

    status_exprs = {
        "zip_status": flag_absent(zip_code).when(col("zip5").isNull(), "malformed"),
        "city_status": flag_absent(city).when(
            city.rlike("[0-9]") | is_state_code(city), "suspect"
        ),
        "state_status": flag_absent(state)
        .when(~is_state_code(state), "unknown")
        .when(state != col("usual_state"), "conflict"),
    }
    status_columns = [
        status.otherwise("ok").alias(name) for name, status in status_exprs.items()
    ]
    return lookup_join(addresses, state_by_zip, ["zip5"], salt_by="row_id").select(
        "row_id", *status_columns, "usual_state"
    )


def find_city_conflicts(listings: DataFrame) -> DataFrame:
    """Rank the cities of each state and zip that has more than one, and count its listings left without a city."""
    listings_with_area = listings.filter("state <> '' AND zip <> ''").fillna(
        "", ["city"]
    )
    city_counts = materialize(
        listings_with_area.groupBy(*AREA_KEY, "city").agg(
            count("*").alias("listing_count")
        )
    )
    area_stats = city_counts.groupBy(*AREA_KEY).agg(
        expr("count_if(city <> '') AS cities"),
        expr("sum(if(city <> '', listing_count, 0)) AS named_count"),
        expr("sum(if(city = '', listing_count, 0)) AS unfilled_count"),
    )
    ranked_cities = with_sequence_columns(
        city_counts.filter("city <> ''"), AREA_KEY, [desc("listing_count"), "city"]
    )
    return lookup_join(
        ranked_cities,
        area_stats.filter("cities > 1"),
        AREA_KEY,
        "inner",
        salt_by="city",
        sample_from=city_counts,
    ).selectExpr(
        *AREA_KEY,
        "city",
        "listing_count",
        "listing_count / named_count AS city_share",
        "int(position) AS city_rank",
        "unfilled_count",
    )


def reconcile_stages(
    listings: DataFrame, enhanced_log: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Report whether each cleaned listing is present in the enhanced log and the restaurants table.

    ``masked_by_name`` flags unenhanced listings that a name-only match would treat as enhanced because another
    location with the same name is in the log.
    """
    log_counts = (
        with_dedup_key(enhanced_log)
        .groupBy(*DEDUP_KEY)
        .agg(count("*").alias("log_count"))
    )
    logged_names = (
        with_dedup_key(enhanced_log)
        .selectExpr("_name", "true AS name_is_logged")
        .distinct()
    )
    restaurant_ids = (
        restaurants.groupBy(*RESTAURANT_KEY)
        .agg(F.min("id").alias("restaurant_id"))
        .dropna()
    )
    joined_listings = keyed_listings = with_dedup_key(
        listings.select("row_id", "restaurant_name", "address", "cleaned_address")
    )
    for lookup_table, join_keys in (
        (logged_names, ["_name"]),
        (log_counts, DEDUP_KEY),
        (restaurant_ids, RESTAURANT_KEY),
    ):
        joined_listings = lookup_join(
            joined_listings,
            lookup_table,
            join_keys,
            salt_by="row_id",
            sample_from=keyed_listings,
        )

    is_logged = col("log_count") > 0
    is_stored = col("restaurant_id").isNotNull()
    status = when(is_logged & is_stored, "stored").when(is_logged, "awaiting_load")
    return joined_listings.fillna(0, ["log_count"]).select(
        "row_id",
        "log_count",
        "restaurant_id",
        status.when(is_stored, "stored_without_log")
        .otherwise("pending")
        .alias("status"),
        (~is_logged & col("name_is_logged").isNotNull()).alias("masked_by_name"),
    )
