"""Jobs that run multiple pipeline stages.

Stages that overwrite a table or skip existing rows are idempotent. The append to the enhanced log is not, so it uses a
label that advances only after a completed load. A run interrupted at any point can resume without duplicating rows.
"""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from venuemill.plans.clean import clean
from venuemill.plans.collect import crawl
from venuemill.plans.enhance import enhance
from venuemill.plans.load import load
from venuemill.plans.result import JobResult, finish_job, stop_job
from venuemill.sources.warehouse import Warehouse


def enhance_and_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None
) -> JobResult:
    """Enrich all cleaned listings, append them to the enhanced log, and load the log into the restaurants table."""
    warehouse = Warehouse(spark, source, target)
    if warehouse.find("cleaned_listings") is None:
        unchanged = warehouse.read_or_empty("restaurants").withColumn(
            "action", lit("kept")
        )
        return stop_job(
            "enhance-and-load", unchanged, "There are no cleaned listings to enhance."
        )
    label = warehouse.writable("restaurants").next_label("run")
    enhance_result = enhance(spark, source, target, now=now, label=label)
    load_result = load(spark, source, target, now=now, label=label)
    return finish_job(
        "enhance-and-load",
        load_result.rows,
        enhanced=enhance_result.counts["appended"],
        **load_result.counts
    )


def run_all(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None
) -> JobResult:
    """Run the full pipeline from captured pages to the restaurants table: crawl, clean, enhance and load."""
    crawl_result = crawl(spark, source, target)
    clean_result = clean(
        spark, source, target, require_zip=False, sort_by_city=False, now=now
    )
    load_result = enhance_and_load(spark, source, target, now=now)
    return finish_job(
        "run-all",
        load_result.rows,
        collected=crawl_result.counts["appended"],
        **clean_result.counts,
        **load_result.counts
    )
