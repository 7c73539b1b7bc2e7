"""Test queries on small synthetic datasets against manually computed results."""

import math
from datetime import date

import pytest

from tests.support.tables import assert_same_rows, timestamp_at, write_tables
from venuemill.queries import analytics, cleaning, crawl, loading, places


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query, expected: list[dict], **tables: list[dict]) -> None:
        assert_same_rows(
            query(spark, write_tables(tmp_path, **tables)).select(*expected[0]),
            expected,
        )

    return assert_query_result


def test_dedupe_audit_reports_matching_rule_and_winner_id(expect):
    listings = rows(
        "row_id restaurant_name cleaned_address city zip",
        (1, "Ash", "2 Elm St", "Troy", "12180"),
        (2, "Ash", "2 Elm St", None, "12180"),
        (3, "Ash", "1 Elm St", "Troy", "12180"),
        (4, "Ash", "3 Elm St", "", "12180"),
        (5, "Fir", "2 Elm St", None, None),
    )
    outcomes = (1, "same_city", 3), (2, "same_address", 1), (3, "same_zip", 4)
    outcomes += (4, "kept", None), (5, "unlocated", None)
    expect(
        cleaning.listing_dedupe_audit,
        rows("row_id outcome winner_id", *outcomes),
        cleaned_listings=listings,
    )


def test_city_fill_distinguishes_null_from_empty_string(expect):
    cities = [
        ("1", "Ash"),
        ("1", ""),
        ("2", "Ash"),
        ("2", None),
        ("2", ""),
        ("3", None),
        ("3", ""),
        (None, ""),
    ]
    listings = rows(
        "row_id state zip city",
        *[(row_id, "NY", *row) for row_id, row in enumerate(cities)],
    )
    filled_cities = ["Ash", "Ash", "Ash", None, "", None, None, ""]
    expected = rows(
        "row_id city changed",
        *[
            (row_id, city, row_id in (1, 6))
            for row_id, city in enumerate(filled_cities)
        ],
    )
    expect(cleaning.fill_missing_city, expected, cleaned_listings=listings)


def test_address_validation_uses_majority_state_per_zip(expect):
    listings = rows(
        "row_id zip city state",
        (1, "12180", "Troy", "NY"),
        (2, "12180-0001", "Suite 2", "NY"),
        (3, "12180", "NY", "MA"),
        (4, "12180", "", "ZZ"),
        (5, "2139", None, "MA"),
        (6, "", "Troy", None),
    )
    expected = rows(
        "row_id zip_status city_status state_status usual_state",
        (1, "ok", "ok", "ok", "NY"),
        (2, "ok", "suspect", "ok", "NY"),
        (3, "ok", "suspect", "conflict", "NY"),
        (4, "ok", "absent", "unknown", "NY"),
        (5, "malformed", "absent", "ok", None),
        (6, "absent", "ok", "absent", None),
    )
    expect(cleaning.address_validation, expected, cleaned_listings=listings)


def test_zip_city_conflicts_rank_cities_by_listing_count(expect):
    cities = [
        ("1", "Troy"),
        ("1", "Troy"),
        ("1", "Troy"),
        ("1", "TROY"),
        ("1", ""),
        ("1", None),
        ("2", "Rome"),
    ]
    listings = rows(
        "row_id state zip city",
        *[(row_id, "NY", *row) for row_id, row in enumerate(cities)],
    )
    columns = "zip city listing_count city_share city_rank unfilled_count"
    expected = rows(columns, ("1", "Troy", 3, 0.75, 1, 2), ("1", "TROY", 1, 0.25, 2, 2))
    expect(cleaning.zip_city_conflicts, expected, cleaned_listings=listings)


def test_change_report_distinguishes_changed_from_erased_columns(expect):
    columns = "restaurant_name cleaned_address phone star_rating"
    log_rows = rows(
        f"log_id {columns}",
        (1, "Ash", "1 Elm St", "555", "4.0"),
        (2, "Ash", "1 Elm St", "556", "Not available"),
        (3, "Fir", "2 Elm St", " ", None),
        (4, "Gum", "3 Elm St", "557", None),
        (5, "", "4 Elm St", None, None),
    )
    restaurants = rows(
        f"id {columns}",
        (7, "Ash", "1 Elm St", "555", "4.0"),
        (8, "Fir", "2 Elm St", None, None),
    )
    expected = rows(
        "log_id id change changed_columns erased_columns",
        (2, 7, "update", "phone,star_rating", "star_rating"),
        (3, 8, "unchanged", "", ""),
        (4, None, "insert", "", ""),
    )
    expect(
        loading.load_change_report,
        expected,
        enhanced_listings=log_rows,
        restaurants=restaurants,
    )


def test_rating_history_orders_late_arriving_rows_by_event_time(expect):
    observations = [
        (0, "4.0"),
        (30, "4.0"),
        (20, "4.5"),
        (10, "4.0"),
        (15, "Not available"),
    ]
    columns = "log_id restaurant_name cleaned_address enhanced_at star_rating"
    log_rows = rows(
        columns,
        *[
            (log_id, "Ash", "1 Elm St", timestamp_at(minute), rating)
            for log_id, (minute, rating) in enumerate(observations)
        ],
    )
    expected = rows(
        "version_no star_rating valid_from valid_to observations",
        (1, "4.0", timestamp_at(0), timestamp_at(20), 2),
        (2, "4.5", timestamp_at(20), timestamp_at(30), 1),
        (3, "4.0", timestamp_at(30), None, 1),
    )
    expect(loading.restaurant_rating_history, expected, enhanced_listings=log_rows)


def test_outlier_distance_uses_median_coordinates_per_zip(expect):
    points = [
        ("12180", lat) for lat in ("40.0", "40.0", "40.0", "40.2", "40.2", "41.1")
    ]
    points += [("13501", lat) for lat in ("40.0", "40.0", "40.0", "50.0")]
    restaurants = rows(
        "id zip latitude longitude",
        *[(row_id, *point, "-73.0") for row_id, point in enumerate(points)],
    )
    one_degree_m = 6_371_000 * math.pi / 180
    expected = rows(
        "id zip5 group_size center_lat center_lon distance_m",
        (5, "12180", 6, 40.1, -73.0, one_degree_m),
    )
    expect(analytics.coordinate_outliers, expected, restaurants=restaurants)


def test_zip_repair_only_fixes_values_parsed_as_numbers(expect):
    restaurants = rows("id zip", *enumerate([" 12180-0001\n", "2139.0", "21", " "]))
    expected = rows(
        "id zip5 plus4 status",
        (0, "12180", "0001", "valid"),
        (1, "02139", None, "repaired"),
        (2, None, None, "invalid"),
        (3, None, None, "absent"),
    )
    expect(analytics.zip_repair, expected, restaurants=restaurants)


def test_reconciliation_flags_pending_listing_masked_by_name(expect):
    listings = rows(
        "row_id restaurant_name address cleaned_address",
        (1, "Ash", "a", "A"),
        (2, "Ash", "b", "B"),
    )
    log_rows = rows("log_id restaurant_name address", (1, "Ash", "a"), (2, "Ash", "a"))
    restaurants = rows("id restaurant_name cleaned_address", (7, "Ash", "A"))
    columns = "row_id log_count restaurant_id status masked_by_name"
    expected = rows(columns, (1, 2, 7, "stored", False), (2, 0, None, "pending", True))
    expect(
        places.stage_reconciliation,
        expected,
        cleaned_listings=listings,
        enhanced_listings=log_rows,
        restaurants=restaurants,
    )


def test_fetch_health_groups_pages_by_first_attempt_date(expect):
    attempts = rows(
        "capture_id crawl_id url fetched_at http_status html",
        (1, 1, "/a", timestamp_at(0), 200, ""),
        (2, 1, "/b", timestamp_at(1439), 429, ""),
        (2, 1, "/b", timestamp_at(1439), 429, ""),
        (3, 1, "/b", timestamp_at(1441), 200, ""),
        (4, 1, "/c", timestamp_at(1442), None, None),
        (5, 1, "/c", timestamp_at(1443), 503, ""),
    )
    expected = rows(
        "fetch_date loaded_at_once loaded_on_retry never_loaded attempts timeouts rate_limited server_errors",
        (date(2024, 12, 1), 1, 1, 0, 3, 0, 1, 0),
        (date(2024, 12, 2), 0, 0, 1, 2, 1, 0, 1),
    )
    expect(crawl.archive_fetch_health, expected, archive_pages=attempts)


def test_damaged_values_reports_invalid_values_and_ignores_nulls(expect):
    restaurants = rows(
        "id star_rating number_of_reviews latitude state zip",
        (1, "4.5", "512", "42.7", "NY", "12180"),
        (2, "12.5", "1.2K", "91", "ZZ", "2139"),
        (3, None, None, None, None, "12345-12"),
    )
    expected = rows(
        "id column_name column_value problem",
        (2, "star_rating", "12.5", "not a rating from 1 to 5"),
        (2, "number_of_reviews", "1.2K", "not a whole number"),
        (2, "latitude", "91", "not a latitude"),
        (2, "state", "ZZ", "not a state code"),
        (2, "zip", "2139", "read as a number"),
        (3, "zip", "12345-12", "not a zip"),
    )
    expect(analytics.restaurant_damaged_values, expected, restaurants=restaurants)
