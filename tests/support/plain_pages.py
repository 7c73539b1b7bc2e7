"""Page-by-page Python reference implementations of page extraction and crawl replay."""

import re

from tests.support.dom import Element, parse
from tests.support.plain_listings import collapse_whitespace, sighting
from tests.support.tables import select_fields
from venuemill.schemas import LISTING_COLUMNS, OPTION_COLUMNS

ROOT = "https://guide.example"


def distinct(captures: list[dict]) -> list[dict]:
    by_id = {capture["capture_id"]: capture for capture in captures}
    return [by_id[capture_id] for capture_id in sorted(by_id)]


def is_loaded(capture: dict) -> bool:
    return (
        capture["http_status"] is not None
        and capture["http_status"] < 400
        and capture["html"] is not None
    )


def extract_entry_urls(html: str) -> list[str | None]:
    hrefs = [
        entry.find("a").get("href")
        for entry in parse(html).find_all("div", "c-compact-river__entry")
    ]
    return [
        href if href is None or href.startswith("http") else ROOT + href
        for href in hrefs
    ]


def replay_crawl(crawl: dict, captures: list[dict]) -> tuple[list[dict], dict]:
    """Return a crawl's article links and its outcome (stop reason, stop page and pages read)."""
    links = []
    outcome = {"stop_reason": "range_end", "stop_page": None, "pages_read": 0}
    for page in range(crawl["start_page"], crawl["end_page"] + 1):
        url = crawl["base_url"] + (f"?page={page}" if page > 1 else "")
        attempts = distinct(
            [
                row
                for row in captures
                if (row["crawl_id"], row["url"]) == (crawl["crawl_id"], url)
            ]
        )
        successful_attempts = [row for row in attempts if is_loaded(row)]
        urls = (
            extract_entry_urls(successful_attempts[0]["html"])
            if successful_attempts
            else []
        )
        if not urls:
            reason = (
                "empty_page"
                if successful_attempts
                else "fetch_failed" if attempts else "not_captured"
            )
            return links, outcome | {"stop_reason": reason, "stop_page": page}
        outcome["pages_read"] += 1
        links += [
            {
                "crawl_id": crawl["crawl_id"],
                "page_number": page,
                "entry_pos": position,
                "article_url": article_url,
            }
            for position, article_url in enumerate(urls, 1)
            if article_url is not None
        ]
    return links, outcome


def extract_crawl_links(tables) -> list[dict]:
    captures = tables["archive_pages"]
    crawls = sorted(tables["crawl_runs"], key=lambda crawl: crawl["crawl_id"])
    return [link for crawl in crawls for link in replay_crawl(crawl, captures)[0]]


def _parse_card(section: Element) -> dict:
    heading = section.find("h1")
    info = section.find("div", "c-mapstack__info")
    description_div = section.find(
        "div", where=lambda div: div.get("class") == "c-entry-content venu-card"
    )
    address = info.find("div", "c-mapstack__address")
    description = "".join(
        paragraph.text.strip() for paragraph in description_div.find_all("p")
    )
    card = {
        "restaurant_name": heading.text.strip() if heading else "Name Not Found",
        "address": address.text.strip() if address else "Address Not Found",
        "restaurant_description": (
            description if description_div else "Description Not Found"
        ),
        "phone": "Phone Not Found",
        "website": "Website Not Found",
        "google_maps_link": (
            address.find("a").get("href") if address else "Google Maps Link Not Found"
        ),
        "embedded_links": [
            {"text": link.text.strip(), "url": link.get("href", "")}
            for paragraph in description_div.find_all("p")
            for link in paragraph.find_all("a")
        ],
        "venue_id": section.find("div", "c-mapstack__card-hed").get(
            "data-venue-id", "Venue ID Not Found"
        ),
    }
    errors = ["address_link"] if card["google_maps_link"] is None else []
    for contact in info.find_all("div", "info"):
        icon = (
            contact.find("div", "info-icon").find("svg").find("use").get("xlink:href")
        )
        if icon is None:
            errors.append("icon")
        elif "#icon-phone" in icon:
            link = contact.find("div", "c-mapstack__phone-url").find("a")
            card["phone"] = link.text.strip()
            errors += [] if link else ["phone_link"]
        elif "#icon-world" in icon:
            card["website"] = contact.find("a").get("href")
            errors += ["website_link"] if card["website"] is None else []
    return card | {"reason": errors[0] if errors else None}


def parse_cards(capture: dict) -> list[dict]:
    """Parse all cards in a capture. Malformed cards have a non-null ``reason``."""
    sections = parse(capture["html"]).find_all("section", "c-mapstack__card")
    metadata = select_fields(capture, "capture_id", "url", "fetched_at")
    return [
        metadata
        | {"card_pos": position, "cards_after": len(sections) - position}
        | _parse_card(section)
        for position, section in enumerate(sections, 1)
    ]


def is_listing(card: dict) -> bool:
    return (
        not card["reason"]
        and card["restaurant_name"] != "Name Not Found"
        and card["address"] != "Address Not Found"
    )


def select_best_captures(captures: list[dict], url_column: str) -> dict[str, dict]:
    sorted_captures = sorted(
        captures,
        key=lambda row: (row["html"] is not None, row["fetched_at"], row["capture_id"]),
    )
    return {capture[url_column]: capture for capture in sorted_captures}


def collect_new_cards(capture: dict, seen_keys: set) -> list[dict]:
    """Return the unseen listings before the first malformed card, adding their keys to ``seen_keys``."""
    new_cards = []
    for card in parse_cards(capture):
        if card["reason"]:
            break
        if is_listing(card) and sighting(card) not in seen_keys:
            seen_keys.add(sighting(card))
            new_cards.append(card)
    return new_cards


def collect_listings(tables) -> list[dict]:
    """Return the listings that the crawls append, in visit order."""
    seen_keys = set(map(sighting, tables["raw_listings"]))
    captures = select_best_captures(tables["article_pages"], "url")
    return [
        select_fields(link, "crawl_id", "article_url")
        | select_fields(card, "card_pos", *LISTING_COLUMNS)
        for link in extract_crawl_links(tables)
        if link["article_url"] in captures
        for card in collect_new_cards(captures[link["article_url"]], seen_keys)
    ]


def _find_sections_block(page: Element) -> Element:
    return page.find("div", "m6QErb", where=lambda div: div.get("role") == "region")


def parse_place_basics(capture: dict) -> dict:
    page = parse(capture["html"])
    optional_fields = (
        "star_rating",
        "number_of_reviews",
        "restaurant_category",
        "latitude",
        "longitude",
    )
    basics = dict.fromkeys(optional_fields, "Not available") | {
        "price_range": "",
        "has_sections": bool(_find_sections_block(page)),
    }
    for element in page.find_all("div", "F7nice"):
        for rating in re.findall(r"[0-9]+\.[0-9]+", element.text)[:1]:
            basics["star_rating"] = rating
        for review_count in re.findall(r"\(([0-9,]+)\)", element.text)[:1]:
            basics["number_of_reviews"] = review_count.replace(",", "")
    for element in page.find_all(
        "button", "DkEaL", where=lambda button: "category" in button.get("jsaction", "")
    ):
        basics["restaurant_category"] = collapse_whitespace(element.text)
    for element in page.find_all(
        "span", where=lambda span: "Price" in span.get("aria-label", "")
    ):
        basics["price_range"] = collapse_whitespace(element.text)
    coordinates = re.findall(
        r"@(-?[0-9]+\.[0-9]+),(-?[0-9]+\.[0-9]+)", capture["final_url"] or ""
    )
    if coordinates and basics["has_sections"]:
        basics["latitude"], basics["longitude"] = coordinates[0]
    return basics


def parse_place_options(capture: dict) -> list[dict]:
    rows = []
    for section_pos, section in enumerate(
        _find_sections_block(parse(capture["html"])).find_all(
            "div", "iP2t7d", "LBgpqf"
        ),
        1,
    ):
        title = section.find("h2", "iL3Qke")
        for option_pos, option in enumerate(
            section.find_all("div", "iNvpkb", "Rz1y8b"), 1
        ):
            label = option.find(
                "span", where=lambda span: "aria-label" in span.attributes
            ).get("aria-label")
            if title and label is not None:
                unavailable_markers = [
                    re.search("XJynsc|wmQCje", option.get("class")),
                    option.find("span", "OazX1c"),
                    re.match("No |Doesn't ", label),
                    re.search("not available", label, re.IGNORECASE),
                ]
                rows.append(
                    {
                        "capture_id": capture["capture_id"],
                        "section_pos": section_pos,
                        "option_pos": option_pos,
                        "section_title": collapse_whitespace(title.text),
                        "option_text": re.sub(
                            "^(Has|Serves|No|Doesn't) ", "", collapse_whitespace(label)
                        ),
                        "available": not any(unavailable_markers),
                    }
                )
    return rows


def parse_place_details(capture: dict) -> dict:
    details = parse_place_basics(capture)
    options = parse_place_options(capture)
    del details["has_sections"]
    for column in OPTION_COLUMNS:
        title = column.replace("_", " ").capitalize()
        available_options = [
            option
            for option in options
            if option["available"] and option["section_title"] == title
        ]
        texts = [
            option["option_text"]
            for option in available_options
            if option["section_pos"] == available_options[-1]["section_pos"]
        ]
        details[column] = ", ".join(texts) if texts else "Not available"
    return details | {
        "doesnt_offer": ", ".join(
            option["option_text"] for option in options if not option["available"]
        )
    }


def extract_details_by_url(captures: list[dict]) -> dict[str, dict]:
    return {
        url: select_fields(capture, "lookup_url", "capture_id", "fetched_at")
        | parse_place_details(capture)
        for url, capture in select_best_captures(captures, "lookup_url").items()
    }
