"""Recovery of listings from articles with redesigned markup, using wrapper induction.

Redesigned articles still feature restaurants that are already known. Markup paths that contain known names, addresses
and description words are assumed to hold the same fields for unknown restaurants.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    last,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    when,
)

from venuemill.extract.articles import CARD
from venuemill.functions.html import TEXT_BLOCKS, from_html, null_if_present
from venuemill.functions.text import NOT_FOUND, fold, is_missing, strip, unless_missing
from venuemill.operators.balance import repartition_if_small
from venuemill.operators.grouping import keep_first
from venuemill.operators.joins import lookup_join, prefilter_by_batch_keys
from venuemill.schemas import LISTING_KEY
from venuemill.session import materialize

# Minimum count and fraction of a path's distinct texts that must match known values for a name or address path.
MIN_KNOWN_TEXTS, MIN_KNOWN_SHARE = 2, 0.05
# A description path needs varying texts with this average word count and this fraction of known description words.
MIN_DESCRIPTION_WORDS = 4
MIN_KNOWN_WORD_SHARE = 0.3


def _extract_text_blocks(captures: DataFrame) -> DataFrame:
    """Extract text blocks and their page positions from loaded articles that have no standard card."""
    loaded = repartition_if_small(captures.filter("html IS NOT NULL"), "capture_id")
    pages = loaded.select(
        "capture_id",
        "url",
        from_html(col("html"), null_if_present(CARD, TEXT_BLOCKS)).alias("blocks"),
    )
    pages = pages.filter("blocks IS NOT NULL").dropDuplicates(["capture_id"])
    blocks = pages.select(
        "capture_id", "url", posexplode("blocks").alias("block_pos", "block")
    )
    blocks = blocks.select("capture_id", "url", "block_pos", "block.*")
    return materialize(
        blocks.withColumns({"text": strip("text"), "folded": fold("text")})
    )


def _words(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)


def learn_field_paths(blocks: DataFrame, raw: DataFrame) -> DataFrame:
    """Infer which field each markup path holds and return ``(path, field, support)``.

    ``support`` is the fraction of the path's content that matches known values of that field.
    """
    texts = blocks.select("path", "folded").distinct()
    known_values = raw.unpivot(
        ["listing_id", "restaurant_description"], list(LISTING_KEY), "field", "value"
    )
    known_values = known_values.filter(~is_missing("value")).withColumn(
        "folded", fold("value")
    )
    known_values = materialize(
        lookup_join(
            known_values,
            texts.select("folded"),
            ["folded"],
            "left_semi",
            salt_by="listing_id",
        )
    )

    match_counts = (
        texts.join(known_values.select("folded", "field").distinct(), "folded")
        .groupBy("path", "field")
        .count()
    )
    text_counts = texts.groupBy("path").agg(count("*").alias("texts"))
    key_paths = match_counts.join(text_counts, "path").filter(
        col("count") >= MIN_KNOWN_TEXTS
    )
    key_paths = key_paths.selectExpr(
        "path", "field", "count / texts AS support"
    ).filter(col("support") >= MIN_KNOWN_SHARE)

    known_words = known_values.select(
        explode(_words(unless_missing("restaurant_description"))).alias("word")
    ).distinct()
    word_counts = (
        texts.select("path", explode(_words("folded")).alias("word"))
        .groupBy("path", "word")
        .count()
    )
    known_share = F.sum(when(col("is_known"), col("count")).otherwise(0)) / F.sum(
        "count"
    )
    description_paths = (
        lookup_join(
            word_counts, known_words.withColumn("is_known", lit(True)), ["word"]
        )
        .groupBy("path")
        .agg(F.sum("count").alias("words"), known_share.alias("support"))
        .join(text_counts, "path")
        .filter(
            (col("texts") >= MIN_KNOWN_TEXTS)
            & (col("words") >= MIN_DESCRIPTION_WORDS * col("texts"))
        )
        .filter(col("support") >= MIN_KNOWN_WORD_SHARE)
        .selectExpr("path", "'restaurant_description' AS field", "support")
    )
    return keep_first(
        key_paths.union(description_paths),
        ["path"],
        [col("field") == "restaurant_description", desc("support"), "field"],
    )


def _assemble_cards(field_blocks: DataFrame) -> DataFrame:
    """Group blocks into cards, assigning each to the preceding or following name with more shared DOM ancestors."""
    name_block = when(col("field") == "restaurant_name", struct("block_pos", "lineage"))

    def score_nearest_name(sort_order: Column) -> Column:
        nearest_name = last(name_block, ignorenulls=True).over(
            Window.partitionBy("capture_id").orderBy(sort_order)
        )
        shared_ancestor_count = array_size(
            array_intersect("lineage", nearest_name["lineage"])
        )
        return struct(
            shared_ancestor_count.alias("shared"),
            (-nearest_name["block_pos"]).alias("earliness"),
        )

    assigned = field_blocks.withColumn(
        "owner",
        greatest(
            score_nearest_name(asc("block_pos")), score_nearest_name(desc("block_pos"))
        ),
    )
    assigned = assigned.withColumn("name_pos", -col("owner.earliness")).filter(
        "name_pos IS NOT NULL"
    )
    # Drop blocks from unnamed cards: they share fewer ancestors with a neighboring card's name than its own blocks do.
    max_shared_ancestors = F.max("owner.shared").over(
        Window.partitionBy("capture_id", "path")
    )
    assigned = assigned.withColumn("usual", max_shared_ancestors).filter(
        "owner.shared = usual"
    )

    def collect_texts(field: str) -> Column:
        return sort_array(
            collect_list(when(col("field") == field, struct("block_pos", "text")))
        )["text"]

    return assigned.groupBy("capture_id", "url", "name_pos").agg(
        *[get(collect_texts(field), 0).alias(field) for field in LISTING_KEY],
        nullif(array_join(collect_texts("restaurant_description"), ""), lit("")).alias(
            "restaurant_description"
        ),
        F.min("support").alias("support"),
    )


def recover_cards(captures: DataFrame, raw: DataFrame) -> DataFrame:
    """Extract each restaurant's name, address and description from articles that have no standard card.

    ``support`` is the minimum over the paths used, and ``is_new`` flags restaurants missing from the raw listings.
    Names with neither an address nor a description, such as sidebar entries, are dropped.
    """
    blocks = _extract_text_blocks(captures)
    cards = _assemble_cards(
        lookup_join(
            blocks,
            materialize(learn_field_paths(blocks, raw)),
            ["path"],
            "inner",
            salt_by="capture_id",
        )
    )
    cards = cards.dropna("all", subset=["address", "restaurant_description"])
    cards = cards.withColumn(
        "card_pos",
        row_number().over(Window.partitionBy("capture_id").orderBy("name_pos")),
    )
    fields = (*LISTING_KEY, "restaurant_description")
    cards = materialize(cards.fillna({field: NOT_FOUND[field] for field in fields}))
    existing_keys = (
        prefilter_by_batch_keys(raw, cards, LISTING_KEY)
        .selectExpr(*LISTING_KEY, "false AS is_new")
        .distinct()
    )
    flagged = lookup_join(
        cards, existing_keys, LISTING_KEY, salt_by="capture_id"
    ).fillna(True, ["is_new"])
    return flagged.select("capture_id", "url", "card_pos", *fields, "support", "is_new")
