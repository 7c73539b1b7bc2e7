"""Row-by-row Python reference implementations of listing cleaning, enhancement and loading."""

import re
from collections import defaultdict
from urllib.parse import quote

from tests.support.tables import select_fields
from venuemill.functions.states import STATE_CODES
from venuemill.queries import AS_OF_TIMESTAMP
from venuemill.schemas import (
    BUSINESS_COLUMNS,
    CLEANED_COLUMNS,
    DETAIL_COLUMNS,
    TEXT_COLUMNS,
)

ZIP_PATTERN = r"\d{5}(?:-\d{4})?"
STATE_PATTERNS = [
    (re.compile(rf"(?i)\b{name}\b"), code) for name, code in STATE_CODES.items()
]


def collapse_whitespace(text: str) -> str:
    return " ".join(text.split())


def normalize_text(text: str) -> str:
    return collapse_whitespace(text).lower()


def is_missing(text: str | None) -> bool:
    return (
        not (text or "").strip()
        or text == "Not available"
        or text.endswith(" Not Found")
    )


def sighting(row: dict) -> tuple[str, str]:
    return row["restaurant_name"] or "", row["address"] or ""


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _parse_state_and_zip(part: str) -> tuple[str, str]:
    if match := re.fullmatch(rf"(D\.C\.|[A-Z][A-Z])\s*({ZIP_PATTERN})", part):
        return match[1].replace(".", ""), match[2]
    zip_code = "".join(re.findall(rf"\b{ZIP_PATTERN}\b", part)[:1])
    remainder = part.replace(zip_code, "").strip()
    return (remainder if len(remainder) == 2 and remainder.isupper() else ""), zip_code


def parse_address(address: str | None) -> dict:
    text = address or ""
    for pattern, code in STATE_PATTERNS:
        text = pattern.sub(code, text)
    parts = list(filter(None, map(str.strip, text.split(","))))
    state, zip_code = _parse_state_and_zip("".join(parts[-1:]))
    rest = parts[:-1] if state or zip_code else parts
    street_parts, city = (
        (rest[:-1], rest[-1]) if rest[1:] else (rest, "WA" if state == "DC" else "")
    )
    street = re.sub(r"(\d+)\s*&\s*(\d+[A-Za-z]?)", r"\1-\2", ", ".join(street_parts))
    cleaned_address = re.sub(r"(?i)\b(floor|fl|ste|suite|#)\s*(\d+)", r"#\2", street)
    return {
        "cleaned_address": cleaned_address,
        "city": city,
        "state": state,
        "zip": zip_code,
    }


def standardize_addresses(rows: list[dict]) -> list[dict]:
    return [row | parse_address(row["address"]) for row in rows]


def refill_cities(rows: list[dict], *, needs_state: bool = True) -> list[dict]:
    cities_by_area = defaultdict(set)
    for row in rows:
        if row["city"] and row["zip"] and (row["state"] or not needs_state):
            cities_by_area[row["state"], row["zip"]].add(row["city"])
    unambiguous_cities = {
        area: min(cities) for area, cities in cities_by_area.items() if len(cities) == 1
    }
    return [
        row | {"city": unambiguous_cities.get((row["state"], row["zip"]), row["city"])}
        for row in rows
    ]


def cleaned(rows: list[dict], *, require_zip: bool) -> list[dict]:
    """Clean and deduplicate raw listings. Rows must be in arrival order, which is preserved."""
    rows = standardize_addresses(rows)
    if require_zip:
        rows = refill_cities([row for row in rows if row["zip"]], needs_state=False)
    retained_indices = range(len(rows))
    for key_column, sort_columns in (
        ("cleaned_address", ("city", "zip")),
        ("city", ("cleaned_address",)),
        ("zip", ("city",)),
    ):
        groups = group_by(
            retained_indices,
            lambda index: (rows[index]["restaurant_name"], rows[index][key_column]),
        )
        retained_indices = [
            min(group, key=lambda index: [rows[index][name] for name in sort_columns])
            for group in groups.values()
        ]
    return [rows[index] for index in sorted(retained_indices)]


def lookup_url(listing: dict) -> str:
    if listing["google_maps_link"] not in (None, "", "Google Maps Link Not Found"):
        return listing["google_maps_link"]
    search_terms = [
        listing[name] or "" for name in ("restaurant_name", "address", "city", "state")
    ]
    return "https://maps.example/maps/search/" + quote(" ".join(search_terms))


def enhanced(listings: list[dict], details_by_url: dict[str, dict]) -> list[dict]:
    default_details = dict.fromkeys(DETAIL_COLUMNS, "") | {"capture_id": None}
    return [
        {"row_id": listing.get("row_id"), "lookup_url": lookup_url(listing)}
        | select_fields(listing, *CLEANED_COLUMNS)
        | select_fields(
            details_by_url.get(lookup_url(listing), default_details), *default_details
        )
        for listing in listings
    ]


def upsert_restaurants(existing_rows: list[dict], log_rows: list[dict]) -> list[dict]:
    """Return the restaurants table after upserting log rows in order. Inserted restaurants have a null ID."""
    latest_by_key = {}
    for row in log_rows:
        null_columns = [
            name
            for name in TEXT_COLUMNS
            if not (row[name] or "").strip() or row[name] == "Not available"
        ]
        if (
            "restaurant_name" not in null_columns
            and "cleaned_address" not in null_columns
        ):
            latest_by_key[row["restaurant_name"], row["cleaned_address"]] = (
                select_fields(row, *BUSINESS_COLUMNS) | dict.fromkeys(null_columns)
            )
    existing_by_key = group_by(
        existing_rows, lambda row: (row["restaurant_name"], row["cleaned_address"])
    )
    insert_defaults = {
        "id": None,
        "created_at": AS_OF_TIMESTAMP,
        "updated_at": AS_OF_TIMESTAMP,
        "action": "inserted",
    }
    return [
        *(
            insert_defaults | values
            for key, values in latest_by_key.items()
            if key not in existing_by_key
        ),
        *(
            row
            | latest_by_key.get(key, {})
            | {"action": "updated" if key in latest_by_key else "kept"}
            for key, rows in existing_by_key.items()
            for row in rows
        ),
    ]


def mask_new_ids(rows: list[dict], existing_rows: list[dict]) -> list[dict]:
    """Assert that IDs are unique and non-null, then set those above the highest existing ID to None."""
    assert len({row["id"] for row in rows} - {None}) == len(rows)
    max_existing_id = max((row["id"] for row in existing_rows), default=0)
    return [row | {"id": None} if row["id"] > max_existing_id else row for row in rows]
