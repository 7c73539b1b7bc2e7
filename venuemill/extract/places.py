"""Extract the rating, category, price, coordinates and option sections from the map site's place pages."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    flatten,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from venuemill.functions.html import (
    PARSE_ERROR,
    TEXT,
    Extractor,
    Tag,
    attribute,
    find_all,
    first,
    from_html,
    record,
)
from venuemill.functions.text import (
    NOT_AVAILABLE,
    collapse_whitespace,
    extract_or_null,
    or_default,
)
from venuemill.operators.balance import repartition_if_small
from venuemill.operators.grouping import keep_first
from venuemill.schemas import BASIC_COLUMNS, OPTION_COLUMNS
from venuemill.sources.formats import display_name

# Selectors and patterns for place details, option labels and availability markers in the map site's HTML.
_SECTIONS_BLOCK = Tag("div", "m6QErb", equal={"role": "region"})
_HEADER_FIELDS = {
    "ratings": find_all(Tag("div", "F7nice"), TEXT),
    "categories": find_all(
        Tag("button", "DkEaL", containing={"jsaction": "category"}), TEXT
    ),
    "prices": find_all(Tag("span", containing={"aria-label": "Price"}), TEXT),
    "sections_role": first(_SECTIONS_BLOCK, attribute("role")),
}
_OPTION = record(
    label=first(Tag("span", containing={"aria-label": ""}), attribute("aria-label")),
    classes=attribute("class"),
    cross=first(Tag("span", "OazX1c"), attribute("class")),
)
_SECTION = record(
    title=first(Tag("h2", "iL3Qke"), TEXT),
    options=find_all(Tag("div", "iNvpkb", "Rz1y8b"), _OPTION),
)
_SECTIONS = first(_SECTIONS_BLOCK, find_all(Tag("div", "iP2t7d", "LBgpqf"), _SECTION))
_UNAVAILABLE_CLASSES = ("XJynsc", "wmQCje")
_UNAVAILABLE_LABEL_PATTERN = r"\A(?:No|Doesn't) |(?i:not available)"
_LABEL_PREFIX_PATTERN = r"\A(?:Has|Serves|No|Doesn't) "
_RATING_PATTERN = r"([0-9]+\.[0-9]+)"
_REVIEW_COUNT_PATTERN = r"\(([0-9,]+)\)"
_COORDINATES_PATTERN = r"@(-?[0-9]+\.[0-9]+),(-?[0-9]+\.[0-9]+)"


def select_best_captures(pages: DataFrame) -> DataFrame:
    """Deduplicate parsed captures by ``lookup_url``, preferring successfully loaded pages, then the latest."""
    return keep_first(
        pages, ["lookup_url"], [desc("loaded"), desc("fetched_at"), desc("capture_id")]
    )


def _parse_captures(captures: DataFrame, extractor: Extractor) -> DataFrame:
    pages = repartition_if_small(captures, "capture_id").withColumn(
        "loaded", col("html").isNotNull()
    )
    return pages.withColumn("page", from_html(col("html"), extractor)).drop("html")


def _last_element(values: Column | str) -> Column:
    return try_element_at(values, lit(-1))


def _build_basic_columns() -> dict[str, Column]:
    def extract_from_ratings(pattern: str) -> Column:
        return regexp_extract(
            _last_element(F.filter("page.ratings", lambda text: text.rlike(pattern))),
            pattern,
            1,
        )

    has_sections = col("page.sections_role").isNotNull()
    # Missing sections mean the browser never reached a place page, so the URL's coordinates are just the map centre.
    place_url = when(has_sections, col("final_url"))
    extracted = {
        "star_rating": extract_from_ratings(_RATING_PATTERN),
        "number_of_reviews": replace(
            extract_from_ratings(_REVIEW_COUNT_PATTERN), lit(",")
        ),
        "restaurant_category": collapse_whitespace(_last_element("page.categories")),
        "price_range": or_default(collapse_whitespace(_last_element("page.prices"))),
        "latitude": extract_or_null(place_url, _COORDINATES_PATTERN, 1),
        "longitude": extract_or_null(place_url, _COORDINATES_PATTERN, 2),
    }
    return {
        name: or_default(extracted[name], NOT_AVAILABLE) for name in BASIC_COLUMNS
    } | {"has_sections": has_sections}


def _is_offered(option: Column) -> Column:
    is_marked_unavailable = reduce(
        or_,
        map(option["classes"].contains, _UNAVAILABLE_CLASSES),
        option["cross"].isNotNull(),
    )
    return ~(is_marked_unavailable | option["label"].rlike(_UNAVAILABLE_LABEL_PATTERN))


def _option_text(option: Column) -> Column:
    return regexp_replace(
        collapse_whitespace(option["label"]), _LABEL_PREFIX_PATTERN, ""
    )


def with_basics(captures: DataFrame) -> DataFrame:
    """Replace ``html`` with rating, review count, category, price, coordinates, ``loaded`` and ``has_sections``."""
    return (
        _parse_captures(captures, record(**_HEADER_FIELDS))
        .withColumns(_build_basic_columns())
        .drop("page")
    )


def options(captures: DataFrame) -> DataFrame:
    """Return one row per labelled option in each titled section, deduplicating pages by ``capture_id``."""
    pages = (
        _parse_captures(captures, _SECTIONS)
        .select("capture_id", "page")
        .dropDuplicates(["capture_id"])
    )
    sections = pages.select(
        "capture_id", posexplode("page").alias("section_index", "section")
    )
    titled_sections = sections.filter("section.title IS NOT NULL").withColumn(
        "section_title", collapse_whitespace("section.title")
    )
    exploded_options = titled_sections.select(
        "*", posexplode("section.options").alias("option_index", "option")
    )
    return exploded_options.filter("option.label IS NOT NULL").select(
        "capture_id",
        (col("section_index") + 1).alias("section_pos"),
        (col("option_index") + 1).alias("option_pos"),
        "section_title",
        _option_text(col("option")).alias("option_text"),
        _is_offered(col("option")).alias("available"),
    )


def _classify_section_options(section: Column) -> Column:
    classified_options = transform(
        F.filter(section["options"], lambda option: option["label"].isNotNull()),
        lambda option: struct(
            _option_text(option).alias("text"), _is_offered(option).alias("offered")
        ),
    )
    return struct(
        collapse_whitespace(section["title"]).alias("title"),
        classified_options.alias("options"),
    )


def _filter_offered_options(section: Column) -> Column:
    offered_options = F.filter(section["options"], lambda option: option["offered"])
    return struct(
        section["title"].alias("title"), offered_options["text"].alias("texts")
    )


def with_details(captures: DataFrame) -> DataFrame:
    """Replace ``html`` with the detail columns, plus ``loaded``, ``has_sections``, ``skipped_sections`` and ``fault``.

    Options are pivoted into columns within each page's row, which avoids a shuffle. Fields missing from a failed or
    partial page are filled with their placeholders.
    """
    titled_sections = F.filter(
        "page.sections", lambda section: section["title"].isNotNull()
    )
    pages = _parse_captures(
        captures, record(**_HEADER_FIELDS, sections=_SECTIONS, fault=PARSE_ERROR)
    )
    pages = pages.withColumn(
        "sections", transform(titled_sections, _classify_section_options)
    )
    # Reverse the array so that a lookup on a duplicate title returns the last matching section.
    offered_sections = reverse(
        F.filter(
            transform("sections", _filter_offered_options),
            lambda section: size(section["texts"]) > 0,
        )
    )
    option_columns = {
        name: expr(
            f"coalesce(array_join(get(offers, int(array_position(offers.title, '{display_name(name)}')) - 1).texts,"
            f" ', '), '{NOT_AVAILABLE}')"
        )
        for name in OPTION_COLUMNS
    }
    unavailable_options = F.filter(
        flatten("sections.options"), lambda option: ~option["offered"]
    )
    extra_columns = {
        "doesnt_offer": concat_ws(", ", unavailable_options["text"]),
        "fault": col("page.fault"),
        "skipped_sections": coalesce(
            array_size("page.sections") - array_size("sections"), lit(0)
        ),
    }
    details = pages.withColumn("offers", offered_sections).withColumns(
        _build_basic_columns() | option_columns | extra_columns
    )
    return details.drop("page", "sections", "offers")
