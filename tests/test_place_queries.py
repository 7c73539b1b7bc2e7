"""Test place extraction, enhancement and end-to-end pipelines against pure-Python reference implementations."""

from collections import Counter
from datetime import timedelta
from operator import itemgetter

import pytest

from tests.support import plain_listings, plain_pages
from tests.support.plain_listings import lookup_url, sighting, mask_new_ids
from tests.support.plain_pages import distinct
from tests.support.tables import assert_same_rows, select_fields
from venuemill.queries import AS_OF_TIMESTAMP, loading, places, streams


def sort_by_id(rows: list[dict], id_column: str) -> list[dict]:
    return sorted(rows, key=itemgetter(id_column))


def enhanced(tables, listings: list[dict] | None = None) -> list[dict]:
    listings = (
        sort_by_id(tables["cleaned_listings"], "row_id")
        if listings is None
        else listings
    )
    return plain_listings.enhanced(
        listings, plain_pages.extract_details_by_url(tables["place_pages"])
    )


def test_place_basics_match_reference(tables):
    expected = [
        select_fields(row, "capture_id") | plain_pages.parse_place_basics(row)
        for row in distinct(tables["place_pages"])
    ]
    assert_same_rows(tables.result(places.place_basics), expected)


def test_place_options_match_reference(tables):
    expected = [
        option
        for row in distinct(tables["place_pages"])
        for option in plain_pages.parse_place_options(row)
    ]
    assert_same_rows(tables.result(places.place_options), expected)


def test_place_details_match_reference(tables):
    captures = distinct(tables["place_pages"])
    expected = [
        select_fields(row, "capture_id", "lookup_url")
        | plain_pages.parse_place_details(row)
        for row in captures
    ]
    assert_same_rows(tables.result(places.place_details), expected)


def test_streaming_place_details_match_reference(tables):
    expected = list(plain_pages.extract_details_by_url(tables["place_pages"]).values())
    assert_same_rows(tables.result(streams.stream_latest_place_details), expected)


def test_fetch_queue_matches_reference(tables):
    captures = distinct(tables["place_pages"])
    best_captures = plain_pages.select_best_captures(captures, "lookup_url")
    attempts = Counter(row["lookup_url"] for row in captures)

    def get_fetch_reason(capture: dict | None) -> str | None:
        if capture is None or capture["html"] is None:
            return "load_failed" if capture else "never_fetched"
        if not plain_pages.parse_place_basics(capture)["has_sections"]:
            return "incomplete"
        return (
            "stale"
            if AS_OF_TIMESTAMP - capture["fetched_at"] > timedelta(days=30)
            else None
        )

    expected = [
        {
            "lookup_url": url,
            "reason": reason,
            "listing_count": count,
            "attempts": attempts[url],
        }
        | {
            "fetched_at": (
                best_captures[url]["fetched_at"] if url in best_captures else None
            )
        }
        for url, count in Counter(map(lookup_url, tables["cleaned_listings"])).items()
        if (reason := get_fetch_reason(best_captures.get(url)))
    ]
    assert_same_rows(tables.result(places.place_fetch_queue), expected)


@pytest.mark.parametrize(
    "query", [places.enhance_listings, streams.stream_enhance_listings]
)
def test_enhance_preserves_all_listings(tables, query):
    assert_same_rows(tables.result(query), enhanced(tables))


def test_enhance_matched_only_drops_unmatched_listings(tables):
    expected = [row for row in enhanced(tables) if row["capture_id"] is not None]
    assert_same_rows(tables.result(places.enhance_listings_matched_only), expected)


def test_enhance_resume_returns_first_row_per_unprocessed_listing(tables):
    processed_keys = set(map(sighting, tables["enhanced_listings"]))
    expected = [
        rows[0]
        for key, rows in plain_listings.group_by(enhanced(tables), sighting).items()
        if key not in processed_keys
    ]
    assert_same_rows(tables.result(places.enhance_resume), expected)


def assert_loaded(actual: list[dict], tables, new_log_rows: list[dict]) -> None:
    existing_rows = tables["restaurants"]
    log_rows = sort_by_id(tables["enhanced_listings"], "log_id") + new_log_rows
    assert_same_rows(
        mask_new_ids(actual, existing_rows),
        plain_listings.upsert_restaurants(existing_rows, log_rows),
    )


def test_enhance_and_load_matches_reference(tables):
    assert_loaded(tables.result(loading.enhance_and_load), tables, enhanced(tables))


def test_end_to_end_pipeline_matches_reference(tables):
    raw_rows = sort_by_id(
        tables["raw_listings"], "listing_id"
    ) + plain_pages.collect_listings(tables)
    cleaned_rows = plain_listings.cleaned(raw_rows, require_zip=False)
    assert_loaded(
        tables.result(loading.collect_clean_enhance_load),
        tables,
        enhanced(tables, cleaned_rows),
    )
