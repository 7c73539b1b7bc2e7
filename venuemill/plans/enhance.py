"""Jobs that enrich listings with details from captured place pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from venuemill.extract.places import with_details
from venuemill.functions.times import to_utc
from venuemill.listings import enhancing
from venuemill.listings.dedupe import find_new_records
from venuemill.operators.grouping import count_by_condition
from venuemill.operators.ordering import with_next_ids
from venuemill.plans.result import JobResult, finish_job
from venuemill.schemas import CLEANED_COLUMNS, DETAIL_COLUMNS
from venuemill.session import materialize, scratch_scope
from venuemill.sources.dataset import Dataset
from venuemill.sources.warehouse import Warehouse


def append_enhanced(
    log_table: Dataset,
    listings: DataFrame,
    details: DataFrame,
    *,
    keep_unmatched: bool = True,
    now: datetime | None = None,
    label: str | None = None,
) -> DataFrame:
    """Enrich listings and append them to the log as a new run, in row id order, each with its source capture."""
    max_log_id, max_run_id = log_table.highest_of("log_id", "run_id")
    numbered = with_next_ids(listings, "row_id", "log_id", after=max_log_id)
    rows = enhancing.enhance(
        numbered, details, keep_unmatched=keep_unmatched, carried=["log_id"]
    )
    return log_table.append(
        rows.withColumns(
            {"run_id": lit(max_run_id + 1), "enhanced_at": lit(to_utc(now))}
        ),
        label,
    )


@scratch_scope()
def enhance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    resume: bool = False,
    matched_only: bool = False,
    now: datetime | None = None,
    label: str | None = None,
) -> JobResult:
    """Add place details to the cleaned listings and append them to the enhanced log.

    ``resume`` processes only the first listing for each name and address not yet in the log, which makes the job
    idempotent. ``matched_only`` defers listings whose URL was never captured to a later run.
    """
    warehouse = Warehouse(spark, source, target)
    listings = warehouse.read("cleaned_listings")
    log_table = warehouse.writable("enhanced_listings")
    log_table.create()
    if resume:
        listings = materialize(find_new_records(listings, log_table.read(), ["row_id"]))
    details = enhancing.extract_details_by_url(
        warehouse.read("place_pages"), needed_by=listings
    )
    appended = append_enhanced(
        log_table,
        listings,
        details,
        keep_unmatched=not matched_only,
        now=now,
        label=label,
    )

    if matched_only:
        lookups = enhancing.with_lookup_url(listings).select("row_id", "lookup_url")
        lookups = lookups.join(
            appended.select("row_id", "capture_id", "loaded"), "row_id", "left"
        )
    else:
        lookups = appended
    failures = lookups.filter("loaded IS NOT TRUE").select(
        "row_id", "lookup_url", "capture_id"
    )
    failures = warehouse.publish("reports/failed_lookups", failures)
    was_captured = col("capture_id").isNotNull()
    counts = count_by_condition(
        failures, never_fetched=~was_captured, load_failed=was_captured
    )
    rows = appended.selectExpr(*enhancing.ENHANCED_COLUMNS)
    return finish_job("enhance", rows, appended=log_table.rows_written(label), **counts)


def extract_places(
    spark: SparkSession, source: str, target: str | None = None
) -> JobResult:
    """Write the details of every place capture, flagging unreadable pages and missing sections or section titles."""
    warehouse = Warehouse(spark, source, target)
    pages = warehouse.publish(
        "place_details",
        with_details(warehouse.read("place_pages")).dropDuplicates(["capture_id"]),
    )
    counts = count_by_condition(
        pages,
        captures=True,
        load_failed=~col("loaded"),
        read_in_part=col("fault").isNotNull(),
        without_sections=col("loaded") & ~col("has_sections"),
        with_skipped_sections=col("skipped_sections") > 0,
    )
    return finish_job(
        "extract-places",
        pages.selectExpr("capture_id", "lookup_url", *DETAIL_COLUMNS),
        **counts,
    )


def queue_places(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None,
) -> JobResult:
    """Write the queue of lookup URLs whose place page is missing, failed, incomplete or stale."""
    warehouse = Warehouse(spark, source, target)
    queue = enhancing.build_fetch_queue(
        warehouse.read("cleaned_listings"), warehouse.read_or_empty("place_pages"), now
    )
    rows = warehouse.publish("place_fetch_queue", queue)
    return finish_job("queue-places", rows, queued=rows.count())


def report_missing(
    spark: SparkSession, source: str, target: str | None = None
) -> JobResult:
    """Export the cleaned listings whose name is missing from the enhanced log to CSV, and count them."""
    warehouse = Warehouse(spark, source, target)
    missing = enhancing.find_missing_by_name(
        warehouse.read("cleaned_listings"), warehouse.read_or_empty("enhanced_listings")
    )
    # Materialize the result separately because the CSV export cannot distinguish nulls from empty strings.
    rows = materialize(missing.select("row_id", *CLEANED_COLUMNS))
    warehouse.export("missing_listings", rows)
    return finish_job("report-missing", rows, missing=rows.count())
