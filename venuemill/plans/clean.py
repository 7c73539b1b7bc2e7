"""Jobs that write and monitor the cleaned listings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from venuemill.functions.times import to_utc
from venuemill.listings import cleaning
from venuemill.listings.cities import refill_cities
from venuemill.operators.ordering import with_next_ids
from venuemill.plans.result import JobResult, finish_job
from venuemill.reports.quality import build_progress_aggregates
from venuemill.schemas import CLEANED_COLUMNS
from venuemill.session import scratch_scope
from venuemill.sources.dataset import Dataset
from venuemill.sources.warehouse import Warehouse


def append_cleaned(
    cleaned_table: Dataset,
    listings: DataFrame,
    now: datetime | None,
    label: str | None = None,
) -> DataFrame:
    """Append standardized raw listings, assigning row ids above the current maximum in listing id order."""
    numbered = with_next_ids(
        listings, "listing_id", "row_id", after=cleaned_table.highest("row_id")
    )
    return cleaned_table.append(
        numbered.withColumn("written_at", lit(to_utc(now))), label
    )


@scratch_scope()
def clean(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    require_zip: bool = True,
    sort_by_city: bool = True,
    now: datetime | None = None,
) -> JobResult:
    """Standardize and deduplicate the raw listings, and overwrite the cleaned listings with the result.

    The listing id is used as the row id, so a rerun writes the same rows.
    """
    warehouse = Warehouse(spark, source, target)
    deduplicated = cleaning.clean_listings(
        warehouse.read("raw_listings"), require_zip=require_zip
    )
    if sort_by_city:
        # Including the id in the sort key lets a large city span several range partitions.
        deduplicated = deduplicated.orderBy("city", "listing_id")
    rows = deduplicated.withColumns(
        {"row_id": col("listing_id"), "written_at": lit(to_utc(now))}
    )
    cleaned_table = warehouse.writable("cleaned_listings", inherit=False)
    written = cleaned_table.overwrite(rows).selectExpr(
        "row_id AS listing_id", *CLEANED_COLUMNS
    )
    return finish_job("clean", written, cleaned=cleaned_table.rows_written())


def refill(spark: SparkSession, source: str, target: str | None = None) -> JobResult:
    """Fill missing cities from listings with the same state and zip, and overwrite the cleaned listings in place."""
    cleaned_table = Warehouse(spark, source, target).writable("cleaned_listings")
    rows = cleaned_table.overwrite(refill_cities(cleaned_table.traced.read())).select(
        *cleaned_table.schema.names, "city_filled"
    )
    return finish_job("refill", rows, filled=rows.filter("city_filled").count())


def report_progress(
    spark: SparkSession, source: str, target: str | None = None
) -> JobResult:
    """Log the number of cleaned listings in total, with a missing city, and with a complete location."""
    listings = Warehouse(spark, source, target).read_or_empty("cleaned_listings")
    totals = listings.agg(*build_progress_aggregates())
    return finish_job("report-progress", totals, **totals.first().asDict())
