"""Test venue entity resolution and fuzzy matching against exhaustive reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support.plain_listings import (
    parse_address,
    normalize_text,
    group_by,
    is_missing,
)
from tests.support.tables import assert_same_rows, create_df, rows_of
from venuemill.matching import misspelled, similar
from venuemill.matching.identity import VOTED_COLUMNS
from venuemill.queries import analytics_sql, learning


def get_match_keys(row: dict) -> list[tuple]:
    keys = [
        (column, row[column])
        for column in ("venue_id", "google_maps_link")
        if not is_missing(row[column])
    ]
    if not is_missing(row["restaurant_name"]) and not is_missing(row["address"]):
        keys.append(
            (
                "place",
                normalize_text(row["restaurant_name"]),
                normalize_text(row["address"]),
            )
        )
    return keys


def reference_clusters(raw_listings: list[dict]) -> dict[int, list[dict]]:
    key_index = group_by(
        ((key, row) for row in raw_listings for key in get_match_keys(row)),
        lambda pair: pair[0],
    )
    clusters, visited = {}, set()
    for start in sorted(raw_listings, key=lambda row: row["listing_id"]):
        stack = [start]
        while stack:
            row = stack.pop()
            if row["listing_id"] not in visited:
                visited.add(row["listing_id"])
                clusters.setdefault(start["listing_id"], []).append(row)
                stack += [
                    neighbor
                    for key in get_match_keys(row)
                    for _, neighbor in key_index.pop(key, [])
                ]
    return clusters


def test_venue_clusters(tables):
    expected = [
        {
            "listing_id": row["listing_id"],
            "cluster_id": cluster_id,
            "cluster_size": len(rows),
        }
        for cluster_id, rows in reference_clusters(tables["raw_listings"]).items()
        for row in rows
    ]
    assert_same_rows(tables.result(learning.venue_identity_clusters), expected)


def test_golden_records(tables):
    expected = []
    for cluster_id, rows in reference_clusters(tables["raw_listings"]).items():
        record = {"cluster_id": cluster_id, "cluster_size": len(rows)}
        latest_first = sorted(rows, key=lambda row: -row["listing_id"])
        for column in VOTED_COLUMNS:
            votes = Counter(
                row[column] for row in latest_first if not is_missing(row[column])
            )
            record[column] = max(votes, key=votes.get, default=None)
        last_seen = max(
            (row["scraped_at"] for row in rows if row["scraped_at"]), default=None
        )
        expected.append(
            record | parse_address(record["address"]) | {"last_seen": last_seen}
        )
    assert_same_rows(tables.result(learning.venue_golden_records), expected)


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (char_a != char_b),
                )
            )
    return costs[-1]


def find_misspelled_pairs(
    restaurants: list[dict], zip_by_id: dict[int, str | None]
) -> list[dict]:
    rows_with_zip = sorted(
        (row for row in restaurants if zip_by_id[row["id"]]), key=lambda row: row["id"]
    )
    return [
        {
            "left_id": a["id"],
            "right_id": b["id"],
            "zip5": zip5,
            "edit_distance": distance,
        }
        for (_, zip5), rows in group_by(
            rows_with_zip,
            lambda row: (normalize_text(row["cleaned_address"]), zip_by_id[row["id"]]),
        ).items()
        for a, b in combinations(rows, 2)
        if (
            distance := edit_distance(
                normalize_text(a["restaurant_name"]),
                normalize_text(b["restaurant_name"]),
            )
        )
        <= 2
    ]


def test_misspelled_names(tables):
    zip_by_id = {row["id"]: row["zip5"] for row in tables.sql(analytics_sql.ZIP_REPAIR)}
    assert_same_rows(
        tables.result(learning.misspelled_name_pairs),
        find_misspelled_pairs(tables["restaurants"], zip_by_id),
    )


def test_indexing_skewed_address_finds_all_misspelled_pairs(spark, monkeypatch):
    monkeypatch.setattr(misspelled, "MAX_ADDRESS_ROWS", 5)
    rng = random.Random(3)
    # Synthetic names that are either very short or near the length limit for variant indexing.
    names = [
        prefix + "".join(rng.choices("ab🍽", k=rng.randrange(7)))
        for prefix in ("", "long name " * 6) * 40
    ]
    rows = [
        {
            "id": i,
            "restaurant_name": name,
            "cleaned_address": "1 Mall Rd",
            "zip": "12180",
        }
        for i, name in enumerate(names)
    ]
    expected = find_misspelled_pairs(rows, dict.fromkeys(range(len(rows)), "12180"))
    assert_same_rows(
        misspelled.misspelled_pairs(create_df(spark, "restaurants", rows)), expected
    )


def find_similar_pairs(raw_listings: list[dict]) -> dict[tuple[int, int], float]:
    id_by_text = {}
    for row in sorted(raw_listings, key=lambda row: row["listing_id"]):
        if not is_missing(row["restaurant_name"]) and not is_missing(row["address"]):
            id_by_text.setdefault(
                normalize_text(f"{row['restaurant_name']} {row['address']}"),
                row["listing_id"],
            )
    trigrams_by_id = {
        listing_id: {text[i : i + 3] for i in range(len(text) - 2)}
        for text, listing_id in id_by_text.items()
    }
    inverted_index = group_by(
        (
            (gram, listing_id)
            for listing_id, grams in trigrams_by_id.items()
            for gram in grams
        ),
        lambda pair: pair[0],
    )
    pairs = {}
    for listing_id, grams in trigrams_by_id.items():
        # Prefix filtering: a match lacks at most 20% of these trigrams, so it must overlap any larger subset.
        rarest_grams = sorted(grams, key=lambda gram: len(inverted_index[gram]))[
            : len(grams) // 5 + 1
        ]
        for other_id in {
            other_id
            for gram in rarest_grams
            for _, other_id in inverted_index[gram]
            if other_id > listing_id
        }:
            overlap = len(grams & trigrams_by_id[other_id])
            if (
                similarity := overlap
                / (len(grams) + len(trigrams_by_id[other_id]) - overlap)
            ) >= 0.8:
                pairs[listing_id, other_id] = similarity
    return pairs


def assert_precision_and_recall(rows: list[dict], raw_listings: list[dict]) -> None:
    expected = find_similar_pairs(raw_listings)
    actual = {(row["left_id"], row["right_id"]): row["similarity"] for row in rows}
    assert len(actual) == len(rows)
    assert actual == pytest.approx({pair: expected.get(pair) for pair in actual})
    assert len(actual) >= math.floor(0.95 * len(expected))


def test_similar_listings(tables):
    assert_precision_and_recall(
        tables.result(learning.similar_listing_pairs), tables["raw_listings"]
    )


def test_splitting_oversized_buckets_preserves_similar_pairs(spark, monkeypatch):
    chain_listings = [
        {
            "listing_id": i,
            "restaurant_name": "Quick Griddle",
            "address": f"{i * 37} Elm St, Troy, NY 12180",
        }
        for i in range(150)
    ]
    raw_df = create_df(spark, "raw_listings", chain_listings)
    baseline_pairs = rows_of(similar.similar_listings(raw_df))
    monkeypatch.setattr(similar, "MAX_BUCKET_TEXTS", 4)
    split_bucket_pairs = rows_of(similar.similar_listings(raw_df))
    assert len(baseline_pairs) > 50
    assert_same_rows(split_bucket_pairs, baseline_pairs)
    assert_precision_and_recall(split_bucket_pairs, chain_listings)
