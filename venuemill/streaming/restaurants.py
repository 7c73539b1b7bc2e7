"""Streaming jobs that enhance listings and keep the restaurants table up to date. Rows may arrive out of order."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from venuemill.extract.places import select_best_captures
from venuemill.functions.times import to_utc
from venuemill.listings import loading
from venuemill.listings.enhancing import (
    ENHANCED_COLUMNS,
    extract_details_by_url,
    with_lookup_url,
)
from venuemill.operators.joins import prefilter_by_batch_keys
from venuemill.plans.enhance import append_enhanced
from venuemill.plans.result import JobResult, finish_job
from venuemill.schemas import RESTAURANT_KEY
from venuemill.session import materialize, scratch_scope
from venuemill.sources.changes import ChangeSet
from venuemill.sources.warehouse import Warehouse
from venuemill.streaming.runner import CATCH_UP_CONFIG, Pace, run_change_stream


@scratch_scope()
def enhance_on_arrival(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = CATCH_UP_CONFIG
) -> JobResult:
    """Enrich incoming cleaned listings with place page details and append them to the enhanced log.

    Place pages are parsed once, when the stream starts. A listing that changes after enrichment, for example in a city
    backfill, is appended again, and its latest row takes precedence when the log is loaded.
    """
    warehouse = Warehouse(spark, source, target)
    details_df = materialize(extract_details_by_url(warehouse.read("place_pages")))
    log_table = warehouse.writable("enhanced_listings", inherit=False)

    def process_batch(changes: ChangeSet, label: str) -> None:
        listings_df = changes.rows
        append_enhanced(
            log_table,
            listings_df,
            prefilter_by_batch_keys(
                details_df, with_lookup_url(listings_df), ["lookup_url"]
            ),
            label=label,
        )

    run_change_stream(warehouse, "cleaned_listings", "enhancing", process_batch, pace)
    return finish_job(
        "stream-enhance", log_table.traced.read().selectExpr(*ENHANCED_COLUMNS)
    )


def track_place_details(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = CATCH_UP_CONFIG
) -> JobResult:
    """Upsert the best available details for each lookup URL. A failed or older capture never replaces a better one."""
    warehouse = Warehouse(spark, source, target)
    table = warehouse.writable("latest_place_details")

    def process_batch(changes: ChangeSet, label: str) -> None:
        captures_df = changes.rows
        existing_df = table.read(about=captures_df.select("lookup_url"))
        table.upsert(
            select_best_captures(
                extract_details_by_url(captures_df).unionByName(existing_df)
            ),
            label,
        )

    run_change_stream(warehouse, "place_pages", "places", process_batch, pace)
    return finish_job("stream-places", table.read().drop("loaded"))


def load_on_arrival(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = CATCH_UP_CONFIG,
    now: datetime | None = None
) -> JobResult:
    """Incrementally upsert the enhanced log into the restaurants table, writing only the restaurants in each batch.

    Each restaurant stores its source ``log_id``, so older rows that arrive late are ignored. It also stores an
    ``action`` describing its change relative to the table at the start of the stream.
    """
    warehouse = Warehouse(spark, source, target)
    table = warehouse.writable("restaurants").traced

    def process_batch(changes: ChangeSet, label: str) -> None:
        log_df = changes.rows
        rejected_df = loading.get_rejected_rows(log_df)
        warehouse.output("quarantine/streamed_log_rows", rejected_df.schema).append(
            rejected_df, label
        )
        existing_df = table.read(
            about=log_df.select(*RESTAURANT_KEY)
        ).withColumnRenamed("log_id", "stored_log_id")
        upserts_df = loading.build_overwrite_changes(
            loading.get_latest_rows(log_df), existing_df, "stored_log_id", "action"
        )
        upserts_df = upserts_df.filter(
            "stored_log_id IS NULL OR stored_log_id < log_id"
        )
        upserts_df = upserts_df.withColumn(
            "action", expr("nvl(action, if(id IS NULL, 'inserted', 'updated'))")
        )
        table.upsert(
            loading.assign_surrogate_keys(upserts_df, table.highest("id"), to_utc(now)),
            label,
        )

    run_change_stream(warehouse, "enhanced_listings", "loading", process_batch, pace)
    return finish_job(
        "stream-load", table.read().drop("run_id", "log_id").fillna("kept", ["action"])
    )
