"""Streaming jobs that collect and clean listings. Files may arrive out of order.

Listings are deduplicated against the output table rather than Spark's state store, because that history never expires
and batch jobs also add to it. A late-arriving listing replaces the stored one if it sorts earlier.
"""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, window

from venuemill.extract.articles import broken_cards, with_cards
from venuemill.functions.times import to_utc
from venuemill.listings.addresses import standardize_addresses
from venuemill.listings.cities import recompute_city_fills
from venuemill.listings.collecting import to_raw_listings, extract_reachable_listings
from venuemill.listings.dedupe import find_new_or_earlier_records
from venuemill.operators.balance import repartition_if_small
from venuemill.operators.joins import prefilter_by_batch_keys, anti_join
from venuemill.plans.clean import append_cleaned
from venuemill.plans.collect import append_cards
from venuemill.plans.result import JobResult, finish_job
from venuemill.reports.quality import build_progress_aggregates
from venuemill.schemas import (
    CLEANED_COLUMNS,
    ID,
    LISTING_COLUMNS,
    TABLES,
    extend_schema,
)
from venuemill.session import materialize
from venuemill.sources.changes import ChangeSet
from venuemill.sources.dataset import Dataset, create_empty_df
from venuemill.sources.warehouse import Warehouse
from venuemill.streaming.runner import CATCH_UP_CONFIG, Pace, run_change_stream

REFILL_SECONDS = 300.0
PROGRESS_WINDOW = "5 minutes"
_CARD_ORDER = ("capture_id", "card_pos")


def _upsert_earliest_records(
    table: Dataset, incoming_df: DataFrame, label: str
) -> DataFrame:
    """Upsert the replacements in materialized ``find_new_or_earlier_records`` output, and return the new records."""
    replacements_df = incoming_df.filter("replaces IS NOT NULL")
    if not replacements_df.isEmpty():
        table.upsert(
            replacements_df.withColumn(*table.key, col("replaces")), f"{label}-earlier"
        )
    return incoming_df.filter("replaces IS NULL")


def ingest_articles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = CATCH_UP_CONFIG,
) -> JobResult:
    """Append new listings from incoming article captures to the raw listings, and quarantine malformed cards."""
    warehouse = Warehouse(spark, source, target)
    raw_table = warehouse.writable("raw_listings")

    def process_batch(changes: ChangeSet, label: str) -> None:
        pages_df = materialize(with_cards(changes.rows))
        malformed_df = broken_cards(pages_df)
        quarantine_table = warehouse.output(
            "quarantine/streamed_cards", malformed_df.schema
        )
        quarantined_df = prefilter_by_batch_keys(
            quarantine_table.read(), pages_df, ["capture_id"]
        )
        quarantine_table.append(
            anti_join(malformed_df, quarantined_df, ["capture_id"]), label
        )
        cards_df = find_new_or_earlier_records(
            extract_reachable_listings(pages_df),
            raw_table.traced.read(),
            _CARD_ORDER,
            "listing_id",
        )
        append_cards(
            raw_table,
            _upsert_earliest_records(
                raw_table, materialize(to_raw_listings(cards_df)), label
            ),
            _CARD_ORDER,
            label,
        )

    run_change_stream(warehouse, "article_pages", "articles", process_batch, pace)
    extracted_df = raw_table.traced.read().filter("capture_id IS NOT NULL")
    return finish_job(
        "stream-articles", extracted_df.select(*_CARD_ORDER, *LISTING_COLUMNS)
    )


def pass_first_arrivals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = CATCH_UP_CONFIG,
) -> JobResult:
    """Deduplicate the raw listings by name and address, keeping the first occurrence."""
    warehouse = Warehouse(spark, source, target)
    deduped_table = replace(
        warehouse.output(
            "first_arrivals", extend_schema(TABLES["raw_listings"], slot=ID)
        ),
        key=["slot"],
    )

    def process_batch(changes: ChangeSet, label: str) -> None:
        incoming_df = materialize(
            find_new_or_earlier_records(
                changes.rows,
                deduped_table.read(),
                ["listing_id"],
                "slot",
                revisions=True,
            )
        )
        deduped_table.append(
            _upsert_earliest_records(deduped_table, incoming_df, label).withColumn(
                "slot", col("listing_id")
            ),
            label,
        )

    run_change_stream(warehouse, "raw_listings", "arrivals", process_batch, pace)
    return finish_job("stream-first-arrivals", deduped_table.read().drop("slot"))


def clean_on_arrival(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = CATCH_UP_CONFIG,
    refill_seconds: float = REFILL_SECONDS,
) -> JobResult:
    """Append new raw listings with a ZIP code to the cleaned listings, backfilling cities periodically and on exit.

    A backfill writes only the rows whose city changes, and reverts earlier fills that have become ambiguous. A pending
    backfill also runs while the stream is idle, and the final one runs even if the stream fails or is interrupted.
    """
    warehouse = Warehouse(spark, source, target)
    cleaned_table = warehouse.writable("cleaned_listings", inherit=False)
    last_backfill_time, needs_backfill = time.monotonic(), True

    def backfill_cities(min_interval_seconds: float = refill_seconds) -> None:
        nonlocal last_backfill_time, needs_backfill
        if (
            needs_backfill
            and time.monotonic() - last_backfill_time >= min_interval_seconds
        ):
            cleaned_table.upsert(recompute_city_fills(cleaned_table.traced.read()))
            last_backfill_time, needs_backfill = time.monotonic(), False

    def process_batch(changes: ChangeSet, label: str) -> None:
        nonlocal needs_backfill
        needs_backfill = True
        incoming_df = find_new_or_earlier_records(
            changes.rows,
            cleaned_table.traced.read(),
            ["listing_id"],
            "row_id",
            revisions=True,
        )
        valid_df = materialize(
            standardize_addresses(
                repartition_if_small(
                    incoming_df, "listing_id", sized_like=changes.added
                )
            ).filter("zip <> ''")
        )
        valid_df = valid_df.withColumns(
            {"city_filled": lit(False), "written_at": lit(to_utc(None))}
        )
        append_cleaned(
            cleaned_table,
            _upsert_earliest_records(cleaned_table, valid_df, label),
            None,
            label,
        )

    try:
        run_change_stream(
            warehouse, "raw_listings", "cleaning", process_batch, pace, backfill_cities
        )
    finally:
        backfill_cities(min_interval_seconds=0)
    return finish_job(
        "stream-clean",
        cleaned_table.traced.read().select(
            "listing_id", *CLEANED_COLUMNS, "city_filled"
        ),
    )


def watch_progress(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = CATCH_UP_CONFIG,
) -> JobResult:
    """Maintain cleaning progress counts in five-minute tumbling windows.

    Late rows are always counted in their event-time window, and backfilled or replaced rows are recounted.
    """
    warehouse = Warehouse(spark, source, target)

    def count_by_window(listings_df: DataFrame) -> DataFrame:
        window_start = window("written_at", PROGRESS_WINDOW)["start"].alias(
            "window_start"
        )
        return listings_df.groupBy(window_start).agg(*build_progress_aggregates())

    schema = count_by_window(create_empty_df(spark, TABLES["cleaned_listings"])).schema
    progress_table = replace(
        warehouse.output("cleaning_progress", schema), key=["window_start"]
    )
    metric_columns = schema.names[1:]

    def process_batch(changes: ChangeSet, label: str) -> None:
        delta_df = count_by_window(changes.added)
        if changes.removed is not None:
            delta_df = delta_df.union(
                count_by_window(changes.removed).select(
                    "window_start", *[-col(name) for name in metric_columns]
                )
            )
        delta_df = materialize(delta_df)
        existing_df = progress_table.read().join(delta_df, "window_start", "left_semi")
        progress_table.upsert(
            delta_df.union(existing_df)
            .groupBy("window_start")
            .sum(*metric_columns)
            .toDF(*schema.names),
            label,
        )

    run_change_stream(warehouse, "cleaned_listings", "progress", process_batch, pace)
    return finish_job(
        "stream-progress", progress_table.read().filter("total_entries > 0")
    )
