"""Test the crawl queries against a pure-Python reference implementation that replays each page."""

import re
from collections import Counter
from itertools import pairwise

from tests.support import plain_listings, plain_pages
from tests.support.dom import parse
from tests.support.plain_listings import group_by, sighting
from tests.support.plain_pages import ROOT, parse_cards, distinct, is_listing
from tests.support.tables import assert_same_rows, select_fields
from venuemill.queries import crawl, streams
from venuemill.schemas import CLEANED_COLUMNS, LISTING_COLUMNS


def parse_all_cards(tables) -> list[dict]:
    return [
        card
        for capture in distinct(tables["article_pages"])
        for card in parse_cards(capture)
    ]


def test_entry_links(tables):
    expected = [
        select_fields(capture, "capture_id", "crawl_id")
        | {"entry_pos": position, "article_url": url}
        for capture in filter(plain_pages.is_loaded, distinct(tables["archive_pages"]))
        for position, url in enumerate(
            plain_pages.extract_entry_urls(capture["html"]), 1
        )
        if url is not None
    ]
    assert_same_rows(tables.result(crawl.archive_entry_links), expected)


def test_crawl_links(tables):
    assert_same_rows(
        tables.result(crawl.archive_crawl_links),
        plain_pages.extract_crawl_links(tables),
    )


def test_stop_report(tables):
    expected, captures = [], tables["archive_pages"]
    for run in tables["crawl_runs"]:
        links, stop_info = plain_pages.replay_crawl(run, captures)
        counts = {
            "link_count": len(links),
            "article_count": len({link["article_url"] for link in links}),
        }
        expected.append(select_fields(run, "crawl_id") | stop_info | counts)
    assert_same_rows(tables.result(crawl.crawl_stop_report), expected)


def test_valid_cards(tables):
    expected = [
        select_fields(card, "capture_id", "card_pos", *LISTING_COLUMNS)
        for card in parse_all_cards(tables)
        if not card["reason"]
    ]
    assert_same_rows(tables.result(crawl.article_cards), expected)


def test_card_failures(tables):
    columns = ("capture_id", "url", "card_pos", "reason", "cards_after")
    expected = [
        select_fields(card, *columns)
        for card in parse_all_cards(tables)
        if card["reason"]
    ]
    assert_same_rows(tables.result(crawl.article_card_failures), expected)


def test_refetch_queue(tables):
    expected = []
    captures = plain_pages.select_best_captures(tables["article_pages"], "url")
    for url, link_count in Counter(
        link["article_url"] for link in plain_pages.extract_crawl_links(tables)
    ).items():
        row = {"article_url": url, "times_linked": link_count, "capture_id": None}
        if url not in captures:
            expected.append(row | {"reason": "not_captured"})
        elif captures[url]["html"] is None:
            expected.append(row | {"reason": "load_failed"})
        elif not (cards := parse_cards(captures[url])) or any(
            card["reason"] for card in cards
        ):
            expected.append(
                row
                | select_fields(captures[url], "capture_id")
                | {"reason": "broken_card" if cards else "no_cards"}
            )
    assert_same_rows(tables.result(crawl.article_refetch_queue), expected)


def test_crawl_to_raw_listings(tables):
    assert_same_rows(
        tables.result(crawl.crawl_to_raw_listings), plain_pages.collect_listings(tables)
    )


def test_crawl_to_cleaned_listings(tables):
    new_rows = [
        row | {"row_id": None}
        for row in plain_listings.standardize_addresses(
            plain_pages.collect_listings(tables)
        )
        if row["zip"]
    ]
    expected = [
        select_fields(row, "row_id", *CLEANED_COLUMNS)
        for row in plain_listings.refill_cities(tables["cleaned_listings"] + new_rows)
    ]
    assert_same_rows(tables.result(crawl.crawl_to_cleaned_listings), expected)


def test_backfill(tables):
    expected = []
    existing_keys = set(map(sighting, tables["raw_listings"]))
    for key, group in group_by(
        filter(is_listing, parse_all_cards(tables)), sighting
    ).items():
        if key not in existing_keys:
            latest_card = max(
                group,
                key=lambda card: (
                    card["fetched_at"],
                    card["capture_id"],
                    -card["card_pos"],
                ),
            )
            timestamps = [card["fetched_at"] for card in group]
            stats = {
                "capture_count": len(distinct(group)),
                "first_seen": min(timestamps),
                "last_seen": max(timestamps),
            }
            expected.append(
                select_fields(latest_card, *LISTING_COLUMNS, "capture_id") | stats
            )
    assert_same_rows(tables.result(crawl.article_backfill), expected)


def test_stream_article_ingest(tables):
    seen_keys = set(map(sighting, tables["raw_listings"]))
    expected = [
        select_fields(card, "capture_id", "card_pos", *LISTING_COLUMNS)
        for capture in distinct(tables["article_pages"])
        for card in plain_pages.collect_new_cards(capture, seen_keys)
    ]
    assert_same_rows(tables.result(streams.stream_article_ingest), expected)


def test_revision_diff(tables):
    expected = []
    for url, listings in group_by(
        filter(is_listing, parse_all_cards(tables)), lambda card: card["url"]
    ).items():
        versions = group_by(
            listings, lambda card: (card["fetched_at"], card["capture_id"])
        )
        for previous, current in pairwise(sorted(versions)):
            previous_keys, current_keys = set(map(sighting, versions[previous])), set(
                map(sighting, versions[current])
            )
            expected += [
                {
                    "url": url,
                    "capture_id": current[1],
                    "previous_capture_id": previous[1],
                }
                | {
                    "restaurant_name": name,
                    "address": address,
                    "change": "added" if (name, address) in current_keys else "dropped",
                }
                for name, address in previous_keys ^ current_keys
            ]
    assert_same_rows(tables.result(crawl.article_revision_diff), expected)


def test_coverage_by_day(tables):
    coverage_fields = {
        "with_name": ("restaurant_name", "Name"),
        "with_address": ("address", "Address"),
        "with_description": ("restaurant_description", "Description"),
        "with_phone": ("phone", "Phone"),
        "with_website": ("website", "Website"),
        "with_venue_id": ("venue_id", "Venue ID"),
    }
    expected = []
    for day, captures in group_by(
        distinct(tables["article_pages"]), lambda row: row["fetched_at"].date()
    ).items():
        pages = [
            parse_cards(capture) for capture in captures if capture["html"] is not None
        ]
        valid_cards = [card for page in pages for card in page if not card["reason"]]
        expected.append(
            {
                "fetch_date": day,
                "captures": len(captures),
                "failed_captures": len(captures) - len(pages),
            }
            | {
                "cardless_captures": pages.count([]),
                "broken_cards": sum(map(len, pages)) - len(valid_cards),
            }
            | {"sound_cards": len(valid_cards)}
        )
        for metric, (column, label) in coverage_fields.items():
            expected[-1][metric] = sum(
                card[column] != f"{label} Not Found" for card in valid_cards
            )
    assert_same_rows(tables.result(crawl.extraction_coverage_by_day), expected)


def test_link_reachability(tables):
    raw_listings = tables["raw_listings"]
    edges = set()
    for listing in raw_listings:
        for link in filter(None, listing["embedded_links"] or []):
            url = re.split("[#?]", link["url"] or "")[0]
            url = ROOT + url if url.startswith("/") else url
            if url.startswith(f"{ROOT}/") and "/maps/" in url:
                edges.add((listing["source_url"], url))
    hops = {link["article_url"]: 0 for link in plain_pages.extract_crawl_links(tables)}
    while frontier := {
        target for source, target in edges if source in hops and target not in hops
    }:
        hops |= dict.fromkeys(frontier, max(hops.values()) + 1)
    scraped_urls = {listing["source_url"] for listing in raw_listings}
    expected = [
        {"article_url": url, "hops": count, "scraped": url in scraped_urls}
        for url, count in hops.items()
    ]
    assert_same_rows(tables.result(crawl.article_link_reach), expected)


def test_page_links(tables):
    expected = []
    for page in tables["pages"]:
        origin_match = re.match(r"(?i)https?://[^/?#]+", page["url"] or "")
        for position, link in enumerate(parse(page["html"]).find_all("a"), 1):
            href = link.get("href", "")
            url = (
                href
                if href.startswith("http")
                else origin_match and origin_match[0] + href
            )
            expected.append(
                {
                    "page_id": page["page_id"],
                    "link_pos": position,
                    "link_text": link.text.strip(),
                }
                | {"href": href, "link_url": url}
            )
    assert_same_rows(tables.result(crawl.page_links), expected)
