"""A statistical parser for addresses that the rule-based parser gets wrong: comma-less, foreign or reordered ones.

No manual labels are needed. A hidden Markov model is trained on unambiguous comma-delimited addresses whose city
appears in the cleaned listings. It learns the words and word shapes of each component and the transitions between
components. Commas are only a soft signal, so the model also parses addresses that lack them.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    lower,
    ltrim,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from venuemill.functions.states import STATE_CODES, abbreviate_states
from venuemill.functions.text import collapse_whitespace, fold, unless_missing
from venuemill.functions.viterbi import MarkovModel, viterbi_decode
from venuemill.listings.addresses import (
    STORED_KEY_RULES,
    TAIL_STATE_RULES,
    normalize_address_parts,
    standardize_addresses,
)
from venuemill.models.common import SCORE_DIGITS
from venuemill.operators.balance import (
    with_columns_evaluated_once,
    repartition_if_small,
)
from venuemill.operators.joins import lookup_join
from venuemill.session import materialize

COMPONENTS = ("street", "unit", "city", "state", "zip", "country")
# Component positions in address order. A zip may appear before or after the state.
SLOTS = ("street", "unit", "city", "zip", "state", "zip", "country")
# Each tag is a tuple of (slot index, is first token of the slot, is last token of the slot).
TAGS = tuple(product(range(len(SLOTS)), (False, True), (False, True)))

# A token is a word, a hash sign, or the letter prefix of a number as in STE12 or TX78701, plus its leading separator.
_TOKEN_PATTERN = r"[ ,]?(?:#|\p{L}{2,}(?=[0-9]{1,5}\b)|[^ ,#]+)"
_ZIP_PATTERN = r"[0-9]{5}(?:-[0-9]{4})?"
_STATE_PATTERN = "|".join([*STATE_CODES, *STATE_CODES.values(), r"D\.C\."])
_UNIT_PATTERN = r"(?:(?:suite|ste|floor|fl|unit|apt|room)\.?|#) ?[0-9]{1,4}[a-z]?"
_FOREIGN_POSTCODE_PATTERN = rf"(?<=,)(?!{_UNIT_PATTERN},)(?=[^ ,]*[0-9])[a-z0-9]{{2,6}}(?:[ -][a-z0-9]{{2,4}})?(?=,)"
# Matches an unambiguous comma-delimited address, with one capture group per slot.
_STANDARD_ADDRESS_PATTERN = (
    rf"(?i)\A([0-9][^,]*?)(?:[ ,]({_UNIT_PATTERN}))?(?=,)(?:,(?!(?:{_STATE_PATTERN})\z)([^,0-9]++))?"
    rf"(?:,(?:(?:({_ZIP_PATTERN}) )?({_STATE_PATTERN}))? ?({_ZIP_PATTERN}|{_FOREIGN_POSTCODE_PATTERN})?)?(?:(?<=[0-9][a-z]{{0,2}}),([^,0-9]+))?\z"
)
# Probability of a comma within a component and between components, and the pseudocount for unseen observations.
_COMMA_INSIDE = 1e-4
_COMMA_BETWEEN = 0.5
_UNSEEN = 0.01


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _normalize_digits(text: Column | str) -> Column:
    return translate(text, "012345678", "9" * 9)


def _token_features(text: Column) -> Column:
    """Extract a token's features: its word, its word shape, and whether a comma precedes it."""
    word = lower(ltrim(text, lit(", ")))
    shape = regexp_replace(
        regexp_replace(word, r"[\p{L}\p{M}]{3,}", "*"), r"[\p{L}\p{M}]", "a"
    )
    return struct(
        word.alias("word"),
        concat(lit("like "), shape).alias("shape"),
        text.startswith(",").alias("after_break"),
    )


def _tag_slot_tokens(texts: Column, slot: Column) -> Column:
    """Label each token of one slot with its index in ``TAGS``."""

    def get_tag_index(position: Column) -> Column:
        return (
            4 * slot
            + 2 * (position == 0).cast("int")
            + (position == size(texts) - 1).cast("int")
        )

    return transform(
        texts,
        lambda text, position: struct(
            text.alias("text"), get_tag_index(position).alias("tag")
        ),
    )


def _token_counts(addresses: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count the words of standard-format addresses by ``tag``, ``previous`` tag and whether they end the address."""
    replacement = "\n".join(f"${index + 1}" for index in range(len(SLOTS)))
    parsed = with_columns_evaluated_once(
        addresses,
        slots=split(
            regexp_replace("text", _STANDARD_ADDRESS_PATTERN, replacement), "\n"
        ),
    )
    # Apply the stored-key rules so that the city matches its spelling in the cleaned listings.
    city = fold(
        abbreviate_states(
            get("slots", SLOTS.index("city")), STORED_KEY_RULES.state_names
        )
    )
    standard_addresses = with_columns_evaluated_once(
        parsed.filter("size(slots) > 1"), city=city
    )
    known_cities = cleaned.select(
        fold("city").alias("city"), lit(True).alias("is_known")
    ).distinct()
    train = lookup_join(
        standard_addresses, known_cities, ["city"], salt_by="text"
    ).filter("is_known OR city = ''")

    sequences = with_columns_evaluated_once(
        train,
        tokens=flatten(transform(transform("slots", _tokenize), _tag_slot_tokens)),
    )
    tokens = sequences.select(
        col("tokens.tag").alias("tags"), posexplode("tokens").alias("at", "token")
    )
    tokens = tokens.selectExpr(
        "token.*", "get(tags, at - 1) AS previous", "at = size(tags) - 1 AS is_last"
    )
    counts = (
        tokens.groupBy(*tokens.columns)
        .count()
        .withColumn("token", _token_features(col("text")))
    )
    return materialize(
        counts.select(
            "token.word", "token.shape", "tag", "previous", "is_last", "count"
        )
    )


def _estimate_transitions(
    token_counts: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # The extra last row and column represent the start and end states.
    boundary = len(TAGS)
    counts = np.zeros((boundary + 1, boundary + 1))
    for previous_tag, tag, is_last, count in (
        token_counts.groupBy("previous", "tag", "is_last").sum("count").collect()
    ):
        counts[boundary if previous_tag is None else previous_tag, tag] += count
        counts[tag, boundary] += count * is_last
    slot, is_start, is_end = map(np.array, zip(*TAGS, (len(SLOTS), True, True)))
    previous_slot = np.append(slot[:boundary], -1)[:, None]
    between_slots = is_end[:, None] & is_start & (previous_slot < slot)
    within_slot = ~is_end[:, None] & ~is_start & (previous_slot == slot)
    counts = (counts + 1) * (between_slots | within_slot)
    probs = counts / counts.sum(axis=1, keepdims=True)
    comma_probs = np.where(between_slots, _COMMA_BETWEEN, _COMMA_INSIDE)
    transitions = np.stack([probs * (1 - comma_probs), probs * comma_probs])[
        :, :boundary, :boundary
    ]
    return probs[boundary, :boundary], transitions, probs[:boundary, boundary]


def _estimate_emissions(token_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Estimate per-tag ``emissions`` for each ``(word, shape)``, backing off to the shape for unseen words.

    Uses Witten-Bell smoothing: the more distinct words a tag has for a shape, the more mass it gives to unseen ones.
    """
    word_counts = token_counts.groupBy("shape", "word", "tag").agg(
        F.sum("count").alias("count")
    )
    totals = np.ones(len(TAGS))
    for tag, total in word_counts.groupBy("tag").agg(F.sum(col("count") + 1)).collect():
        totals[tag] += total
    totals = lit(np.maximum(totals, totals.mean() / len(TAGS)).tolist())

    counts_by_tag = map_from_entries(collect_list(struct("tag", "count")))
    shapes = word_counts.groupBy("shape", "tag").count().groupBy("shape")
    shapes = shapes.agg(counts_by_tag.alias("kinds"), F.sum("count").alias("all_kinds"))
    words = vocabulary.join(
        word_counts.groupBy("word").agg(counts_by_tag.alias("uses")), "word", "left"
    )

    def compute_emission(total: Column, tag: Column) -> Column:
        unseen_weight = _UNSEEN + zeroifnull(try_element_at("kinds", tag))
        # A known word may be unseen for this tag, but it shares the backoff mass with all other words of its shape.
        seen_weight = unseen_weight / (
            col("all_kinds") + _UNSEEN * len(TAGS) + 1
        ) + zeroifnull(try_element_at("uses", tag))
        return (
            when(col("uses").isNull(), unseen_weight).otherwise(seen_weight) / total
        ).cast("float")

    words = lookup_join(
        words, shapes, ["shape"], salt_by="word", sample_from=vocabulary
    )
    return words.select("word", transform(totals, compute_emission).alias("emissions"))


def tag_addresses(addresses: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Train on distinct, normalized address ``text`` rows and return the ``tagging`` of each one that has tokens.

    Only tag-level counts are collected to the driver. Word emissions stay distributed and are joined to the tokens.
    """
    token_counts = _token_counts(addresses, cleaned)
    tokens = addresses.select(
        "text", posexplode(_tokenize(col("text"))).alias("at", "token")
    )
    tokens = materialize(
        tokens.withColumn("token", _token_features(col("token"))).select(
            "text", "at", "token.*"
        )
    )
    emissions = _estimate_emissions(
        token_counts, tokens.select("word", "shape").distinct()
    )
    sorted_tokens = sort_array(collect_list(struct("at", "after_break", "emissions")))
    sequences = lookup_join(tokens, emissions, ["word"], "inner", salt_by="text")
    sequences = sequences.groupBy("text").agg(sorted_tokens.alias("tokens"))
    tagging = viterbi_decode(
        col("tokens"), MarkovModel(*_estimate_transitions(token_counts))
    )
    return sequences.select("text", tagging.alias("tagging"))


def split_addresses(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Parse each raw listing's address into components (``''`` if absent) and add the model's ``confidence``.

    ``differs_from_rules`` flags listings whose city, state or zip differs from the rule-based result.
    """
    text = collapse_whitespace(normalize_address_parts(unless_missing("address")))
    listings = repartition_if_small(
        raw.select("listing_id", "address"), "listing_id"
    ).withColumn("text", text)
    listings = materialize(listings.withColumn("pattern", _normalize_digits("text")))
    taggings = tag_addresses(
        repartition_if_small(listings.selectExpr("pattern AS text").distinct(), "text"),
        cleaned,
    )

    standardized = standardize_addresses(listings, TAIL_STATE_RULES).withColumn(
        "by_rules", struct("city", "state", "zip")
    )
    standardized = with_columns_evaluated_once(
        standardized, texts=_tokenize(col("text"))
    )
    listings = lookup_join(
        standardized,
        taggings.toDF("pattern", "tagging"),
        ["pattern"],
        salt_by="listing_id",
        sample_from=listings,
    )
    empty_tagging = struct(
        array().cast("array<int>").alias("tags"), lit(0.0).alias("confidence")
    )
    listings = listings.withColumn("tagging", coalesce("tagging", empty_tagging))

    def extract_component(name: str) -> Column:
        component_tags = [
            index for index, (slot, _, _) in enumerate(TAGS) if SLOTS[slot] == name
        ]
        texts = zip_with(
            "texts",
            "tagging.tags",
            lambda text, tag: when(tag.isin(component_tags), text),
        )
        return replace(ltrim(array_join(texts, ""), lit(", ")), lit(","), lit(", "))

    listings = listings.withColumns(
        {name: extract_component(name) for name in COMPONENTS}
    )
    listings = listings.withColumn(
        "state", upper(replace(abbreviate_states(col("state")), lit(".")))
    )
    return listings.select(
        "listing_id",
        "address",
        *COMPONENTS,
        F.round("tagging.confidence", SCORE_DIGITS).alias("confidence"),
        (struct("city", "state", "zip") != col("by_rules")).alias("differs_from_rules"),
    )
