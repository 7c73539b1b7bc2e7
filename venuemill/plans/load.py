"""Jobs that load the enhanced log into the restaurants table."""

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from venuemill.functions.times import to_utc
from venuemill.listings import loading
from venuemill.operators.grouping import count_by_condition
from venuemill.plans.result import JobResult, finish_job, stop_job
from venuemill.sources.dataset import create_empty_df
from venuemill.sources.warehouse import Warehouse

LoadPolicy = Literal["overwrite", "strict", "keep-known"]


def _quarantine(
    warehouse: Warehouse, enhanced_log: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    rejected = warehouse.publish(
        "quarantine/log_rows", loading.get_rejected_rows(enhanced_log)
    )
    return rejected, count_by_condition(
        rejected, dropped=~col("fails_run"), set_aside=col("fails_run")
    )


def load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    policy: LoadPolicy = "overwrite",
    now: datetime | None = None,
    label: str | None = None,
) -> JobResult:
    """Atomically upsert the enhanced log into the restaurants table, keyed by name and cleaned address.

    * ``overwrite``: a restaurant's latest log row replaces all its values, even with nulls.
    * ``strict``: like ``overwrite``, but an entire run is rolled back if any of its rows violates a table constraint.
    * ``keep-known``: each column takes its latest non-null value, and only changed restaurants get a new timestamp.

    Only inserted and updated rows are written. The result is the full table with each row's ``action``.
    """
    warehouse = Warehouse(spark, source, target)
    load_time = to_utc(now)
    enhanced_log = warehouse.read_or_empty("enhanced_listings")
    table = warehouse.writable("restaurants")
    existing = table.read()
    log_row_count = enhanced_log.count()
    passthrough_columns = ["run_id"] if policy == "strict" else []
    # A labeled load proceeds even with an empty log, because publishing the label marks its run as complete.
    if not log_row_count and not label:
        unchanged = loading.apply_changes_with_actions(
            existing,
            create_empty_df(spark, table.traced.schema),
            0,
            passthrough_columns,
        )
        return stop_job("load", unchanged, "The enhanced log is absent or empty.")

    table.create()
    _, counts = _quarantine(warehouse, enhanced_log)
    counts["valid"] = log_row_count - counts["dropped"] - counts["set_aside"]
    match policy:
        case "overwrite":
            changes = loading.build_overwrite_changes(
                loading.get_latest_rows(enhanced_log), existing
            )
        case "strict":
            run_statuses = warehouse.publish(
                "reports/run_verdicts", loading.validate_runs(enhanced_log)
            )
            is_committed = col("verdict") == "committed"
            counts |= count_by_condition(
                run_statuses,
                committed_runs=is_committed,
                rolled_back_runs=~is_committed,
            )
            latest = loading.get_latest_rows(
                loading.get_committed_rows(enhanced_log, run_statuses),
                ["run_id", "log_id"],
            )
            changes = loading.build_overwrite_changes(latest, existing)
        case "keep-known":
            changes = loading.build_merge_changes(enhanced_log, existing, load_time)
        case _:
            raise ValueError(f"Unknown load policy: {policy}")
    max_existing_id = table.highest("id")
    upserted = table.upsert(
        loading.assign_surrogate_keys(changes, max_existing_id, load_time), label
    )
    rows = loading.apply_changes_with_actions(
        existing, upserted, max_existing_id, passthrough_columns
    )
    return finish_job("load", rows, **counts, upserted=table.rows_written(label))


def set_up(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None,
) -> JobResult:
    """Create the restaurants table if missing, load it from the enhanced log if empty, and check key constraints."""
    table = Warehouse(spark, source, target).writable("restaurants", inherit=False)
    table.create()
    counts = (
        load(spark, source, target, now=now).counts if table.read().isEmpty() else {}
    )
    rows = table.read()
    loading.check_key_constraints(rows)
    return finish_job("set-up", rows, **counts)


def quarantine_log_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> JobResult:
    """Quarantine invalid log rows without running a load."""
    warehouse = Warehouse(spark, source, target)
    rejected, counts = _quarantine(warehouse, warehouse.read("enhanced_listings"))
    rows = rejected.select(
        "log_id",
        "run_id",
        "restaurant_name",
        "address",
        "cleaned_address",
        "reason",
        "fails_run",
    )
    return finish_job("quarantine-log-rows", rows, **counts)
