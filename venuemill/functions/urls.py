"""URL helpers for the dining guide and the map site."""

from urllib.parse import urlsplit

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    url_encode,
    when,
)

from venuemill.functions.text import NOT_FOUND, extract_or_null, or_default

# Spark config keys for the base URLs of the two sites.
GUIDE_ROOT_KEY = "spark.venuemill.guideRoot"
MAP_SEARCH_ROOT_KEY = "spark.venuemill.mapSearchRoot"

# Spark's ``url_encode`` applies form encoding. These replacements convert its output to URL path encoding.
_FORM_TO_PATH_ENCODING = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def get_guide_root() -> str:
    """Return the base URL for the guide's root-relative links."""
    return SparkSession.active().conf.get(GUIDE_ROOT_KEY, "https://guide.example")


def get_map_search_root() -> str:
    """Return the base URL for search queries on the map site."""
    return SparkSession.active().conf.get(
        MAP_SEARCH_ROOT_KEY, "https://maps.example/maps/search/"
    )


def absolute_url(href: Column, root: Column | None = None) -> Column:
    """Prefix ``href`` with ``root`` (the guide's by default), unless it already starts with ``http``."""
    root = lit(get_guide_root()) if root is None else root
    return when(href.startswith("http"), href).otherwise(concat(root, href))


def site_root(url: Column) -> Column:
    """Return the scheme and authority of an HTTP(S) URL, or null for anything else."""
    return extract_or_null(url, r"(?i)\Ahttps?://[^/?#]+", 0)


def link_host(url: Column) -> Column:
    """Return a link's target host without ``www.``, or null for fragments, mailto links and similar."""
    guide_host = urlsplit(get_guide_root()).hostname.removeprefix("www.")
    host = regexp_replace(
        lower(extract_or_null(url, r"(?i)\Ahttps?://([^/?#:]+)")), r"\Awww\.", ""
    )
    return when(url.startswith("/") & ~url.startswith("//"), guide_host).otherwise(host)


def archive_page_url(base_url: Column, page_number: Column) -> Column:
    paginated_url = concat(base_url, lit("?page="), page_number.cast("string"))
    return when(page_number <= 1, base_url).otherwise(paginated_url)


def percent_encode(text: Column) -> Column:
    """Percent-encode every UTF-8 byte other than letters, digits and ``_ . - ~ /``."""
    encoded = url_encode(text)
    for form_token, path_token in _FORM_TO_PATH_ENCODING.items():
        encoded = replace(encoded, lit(form_token), lit(path_token))
    return encoded


def is_map_link_missing() -> Column:
    return or_default("google_maps_link").isin("", NOT_FOUND["google_maps_link"])


def lookup_url() -> Column:
    """Return a cleaned listing's details lookup URL: its map link, falling back to a search by name and address."""
    query = concat_ws(
        " ", *map(or_default, ("restaurant_name", "address", "city", "state"))
    )
    search_url = concat(lit(get_map_search_root()), percent_encode(query))
    return when(is_map_link_missing(), search_url).otherwise(col("google_maps_link"))
