"""Extract cards from article pages. Each card describes one restaurant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    flatten,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from venuemill.functions.html import (
    TEXT,
    Tag,
    attribute,
    find_all,
    first,
    from_html,
    record,
)
from venuemill.functions.text import NOT_FOUND, or_default, strip
from venuemill.operators.balance import (
    with_columns_evaluated_once,
    repartition_if_small,
)
from venuemill.schemas import LINKS_COLUMN, LINKS_TYPE, LISTING_COLUMNS

# Selectors for the card fields in the restaurant guide's HTML.
CARD = Tag("section", "c-mapstack__card")
_LINK = Tag("a")
_FIRST_HREF = first(_LINK, attribute("href"))
_PARAGRAPH = record(
    text=TEXT, links=find_all(_LINK, record(text=TEXT, href=attribute("href")))
)
_CONTACT = record(
    icon=first(
        Tag("div", "info-icon"),
        first(Tag("svg"), first(Tag("use"), attribute("xlink:href"))),
    ),
    phone=first(Tag("div", "c-mapstack__phone-url"), first(_LINK, TEXT)),
    href=_FIRST_HREF,
)
_CARD_FIELDS = record(
    heading=first(Tag("h1"), TEXT),
    venue_id=first(Tag("div", "c-mapstack__card-hed"), attribute("data-venue-id")),
    paragraphs=first(
        Tag("div", equal={"class": "c-entry-content venu-card"}),
        find_all(Tag("p"), _PARAGRAPH),
    ),
    info=first(
        Tag("div", "c-mapstack__info"),
        record(
            address=first(
                Tag("div", "c-mapstack__address"), record(text=TEXT, href=_FIRST_HREF)
            ),
            contacts=find_all(Tag("div", "info"), _CONTACT),
        ),
    ),
)
_PHONE_ICON, _WEBSITE_ICON = "#icon-phone", "#icon-world"


def _is_phone(contact: Column) -> Column:
    return contact["icon"].contains(_PHONE_ICON)


def _is_website(contact: Column) -> Column:
    return ~_is_phone(contact) & contact["icon"].contains(_WEBSITE_ICON)


def _contact_error(contact: Column) -> Column:
    return (
        when(contact["icon"].isNull(), "icon")
        .when(_is_phone(contact) & contact["phone"].isNull(), "phone_link")
        .when(_is_website(contact) & contact["href"].isNull(), "website_link")
    )


def _build_link_struct(link: Column) -> Column:
    return struct(
        strip(link["text"]).alias("text"), or_default(link["href"]).alias("url")
    )


def _card(parts: Column) -> Column:
    address = parts["info"]["address"]
    contacts = parts["info"]["contacts"]
    paragraphs = parts["paragraphs"]
    extracted = {
        "restaurant_name": strip(parts["heading"]),
        "address": strip(address["text"]),
        "restaurant_description": array_join(transform(paragraphs["text"], strip), ""),
        "phone": strip(try_element_at(F.filter(contacts, _is_phone), lit(-1))["phone"]),
        "website": try_element_at(F.filter(contacts, _is_website), lit(-1))["href"],
        "google_maps_link": address["href"],
        "venue_id": parts["venue_id"],
    }
    fields = {
        name: or_default(value, NOT_FOUND[name]) for name, value in extracted.items()
    }
    fields[LINKS_COLUMN] = coalesce(
        transform(flatten(paragraphs["links"]), _build_link_struct),
        array().cast(LINKS_TYPE),
    )
    first_error = when(
        address.isNotNull() & address["href"].isNull(), "address_link"
    ).otherwise(get(array_compact(transform(contacts, _contact_error)), 0))
    return struct(
        *[fields[name].alias(name) for name in LISTING_COLUMNS],
        first_error.alias("fault"),
    )


def with_cards(captures: DataFrame) -> DataFrame:
    """Replace ``html`` with ``cards``: each card's listing columns and first error (``fault``, null if valid)."""
    pages = repartition_if_small(captures, "capture_id").withColumn(
        "loaded", col("html").isNotNull()
    )
    pages = pages.withColumn(
        "cards", from_html(col("html"), find_all(CARD, _CARD_FIELDS))
    ).drop("html")
    return with_columns_evaluated_once(pages, cards=transform("cards", _card))


def explode_cards(pages: DataFrame) -> DataFrame:
    """Explode ``with_cards`` output into card rows. ``reachable`` flags those before a page's first malformed card."""
    first_malformed_pos = array_position(transform("cards.fault", isnotnull), True)
    annotated_pages = pages.withColumns(
        {"_cards": size("cards"), "_first_broken": first_malformed_pos}
    )
    cards = annotated_pages.select("*", posexplode("cards").alias("_index", "_card"))
    position = col("_index") + 1
    return cards.select(
        *[name for name in pages.columns if name != "cards"],
        position.alias("card_pos"),
        "_card.*",
        (col("_cards") - position).alias("cards_after"),
        (~col("_first_broken").between(1, position)).alias("reachable"),
    )


def is_listing(card: Column | DataFrame) -> Column:
    """Check whether a card is valid and has both a name and an address. Empty strings count as present."""
    has_name = card["restaurant_name"] != NOT_FOUND["restaurant_name"]
    return card["fault"].isNull() & has_name & (card["address"] != NOT_FOUND["address"])


def sound_cards(pages: DataFrame) -> DataFrame:
    """Return the listing columns of every valid card, deduplicating pages by ``capture_id``."""
    cards = explode_cards(pages.dropDuplicates(["capture_id"])).filter("fault IS NULL")
    return cards.select("capture_id", "card_pos", *LISTING_COLUMNS)


def broken_cards(pages: DataFrame) -> DataFrame:
    """Return each malformed card once per capture, with the error reason and the number of cards after it."""
    cards = explode_cards(pages).filter("fault IS NOT NULL")
    return cards.selectExpr(
        "capture_id", "url", "card_pos", "fault AS reason", "cards_after"
    ).distinct()
