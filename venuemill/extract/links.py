"""Extract links from arbitrary web pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from venuemill.functions.html import TEXT, Tag, attribute, find_all, from_html, record
from venuemill.functions.text import or_default, strip
from venuemill.functions.urls import absolute_url, site_root
from venuemill.operators.balance import repartition_if_small

_LINKS = find_all(Tag("a"), record(text=TEXT, href=attribute("href")))


def extract_links(pages: DataFrame) -> DataFrame:
    """Return one row per ``a`` element on each page, with its text, href and absolute URL."""
    pages_with_root = repartition_if_small(pages, "page_id").withColumn(
        "root", site_root(col("url"))
    )
    links = pages_with_root.select(
        "page_id", "root", from_html(col("html"), _LINKS).alias("links")
    )
    href = or_default("link.href")
    return links.select(
        "page_id", "root", posexplode("links").alias("index", "link")
    ).select(
        "page_id",
        (col("index") + 1).alias("link_pos"),
        strip("link.text").alias("link_text"),
        href.alias("href"),
        absolute_url(href, col("root")).alias("link_url"),
    )
