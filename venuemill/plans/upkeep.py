"""Jobs that maintain the restaurants table and publish tables derived from it and its inputs."""

import re
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, struct

from venuemill.functions.times import to_utc
from venuemill.listings.loading import check_key_constraints
from venuemill.matching.identity import golden_records
from venuemill.operators.grouping import count_by_condition
from venuemill.plans.result import JobResult, finish_job, stop_job
from venuemill.reports.history import build_rating_history
from venuemill.reports.restaurants import (
    TYPED_COLUMNS,
    get_sample_record,
    with_numeric_columns,
)
from venuemill.schemas import BUSINESS_COLUMNS, TABLES
from venuemill.session import scratch_scope
from venuemill.sources.storage import Location
from venuemill.sources.warehouse import Warehouse

_BACKUP_NAME = re.compile(r"restaurants_backup_[0-9]{8}_[0-9]{6}")
_COMPLETION_MARKER = "_SUCCESS"


class NoBackupError(FileNotFoundError):
    """Raised when there is no complete backup to restore."""


def _backup_root(warehouse: Warehouse, backup_root: str | None) -> Location:
    return Location(warehouse.spark, backup_root or f"{warehouse.target}/backups")


def back_up(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    backup_root: str | None = None,
    now: datetime | None = None,
) -> JobResult:
    """Copy the restaurants table to a new, timestamped folder of plain Parquet, by default under ``backups``.

    Fails rather than overwriting an existing backup of the same name. A ``_SUCCESS`` file marks the backup as complete.
    """
    warehouse = Warehouse(spark, source, target)
    backup_name = f"restaurants_backup_{to_utc(now):%Y%m%d_%H%M%S}"
    backup_folder = _backup_root(warehouse, backup_root) / backup_name
    warehouse.read("restaurants").write.parquet(backup_folder.uri, mode="errorifexists")
    if not (backup_folder / _COMPLETION_MARKER).exists():
        (backup_folder / _COMPLETION_MARKER).create_file()
    backup_df = spark.read.schema(TABLES["restaurants"]).parquet(backup_folder.uri)
    return finish_job(
        "back-up",
        backup_df.select(lit(backup_name).alias("backup_name"), "*"),
        copied=backup_df.count(),
    )


def restore(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    backup_root: str | None = None,
    backup: str | None = None,
) -> JobResult:
    """Restore the restaurants table from the latest complete backup, or from the name or path given in ``backup``.

    Incomplete backups are skipped; requesting one explicitly raises ``NoBackupError``. The result's ``reverted``
    column flags rows whose business columns were changed by the restore.
    """
    warehouse = Warehouse(spark, source, target)
    root = _backup_root(warehouse, backup_root)
    if backup:
        candidates = [Location(spark, backup) if "/" in backup else root / backup]
    else:
        candidates = [
            root / name
            for name in sorted(
                filter(_BACKUP_NAME.fullmatch, root.names()), reverse=True
            )
        ]
    backup_folder = next(
        (folder for folder in candidates if (folder / _COMPLETION_MARKER).exists()),
        None,
    )
    if backup_folder is None:
        raise NoBackupError(f"There is no complete backup at {backup or root.uri}.")

    backup_df = spark.read.schema(TABLES["restaurants"]).parquet(backup_folder.uri)
    check_key_constraints(backup_df)
    table = warehouse.writable("restaurants")
    business_values = struct(*BUSINESS_COLUMNS)
    before_df = table.read().select("id", business_values.alias("before"))
    comparison_df = table.overwrite(backup_df).join(before_df, "id", "full")
    comparison_df = comparison_df.withColumn(
        "reverted", ~business_values.eqNullSafe(col("before"))
    )
    is_restored = col("restaurant_name").isNotNull()
    counts = count_by_condition(
        comparison_df,
        restored=is_restored,
        removed=~is_restored,
        reverted=is_restored & col("reverted"),
    )
    backup_name_col = lit(backup_folder.uri.rpartition("/")[2]).alias("backup_name")
    return finish_job(
        "restore",
        comparison_df.filter(is_restored).select(
            backup_name_col, *backup_df.columns, "reverted"
        ),
        **counts,
    )


def check_table(
    spark: SparkSession, source: str, target: str | None = None
) -> JobResult:
    """Report the restaurants table's row count and the populated fields of one sample record."""
    warehouse = Warehouse(spark, source, target)
    restaurants_df = warehouse.read_or_empty("restaurants")
    row_count = restaurants_df.count()
    report_df = get_sample_record(restaurants_df).select(
        lit(row_count).cast("bigint").alias("total_records"), "*"
    )
    if warehouse.find("restaurants") is None:
        return stop_job(
            "check-table", report_df, f"There is no restaurants table in {source}."
        )
    return finish_job("check-table", report_df, total_records=row_count)


def compact(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    table: str = "restaurants",
) -> JobResult:
    """Compact a table's appends and upserts into one folder of plain Parquet."""
    compacted_df = Warehouse(spark, source, target).writable(table).compact()
    return finish_job("compact", compacted_df, rows_written=compacted_df.count())


def list_superseded(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    table: str = "restaurants",
) -> JobResult:
    """List folders unused by a table's current version. They can be deleted once no stream or trial run reads them."""
    folders = (
        Warehouse(spark, source, target)
        .output(table, TABLES[table])
        .superseded_folders()
    )
    folders_df = spark.createDataFrame(
        [(folder,) for folder in folders], "folder string"
    )
    return finish_job("list-superseded", folders_df, folders=len(folders))


def publish_typed(
    spark: SparkSession, source: str, target: str | None = None
) -> JobResult:
    """Publish restaurants with validated numeric rating, review count, price level and coordinates."""
    warehouse = Warehouse(spark, source, target)
    typed_df = with_numeric_columns(warehouse.read("restaurants")).select(
        *TYPED_COLUMNS
    )
    return finish_job("publish-typed", warehouse.publish("restaurants_typed", typed_df))


@scratch_scope()
def publish_history(
    spark: SparkSession, source: str, target: str | None = None
) -> JobResult:
    """Publish the SCD Type 2 history of each restaurant's rating, price and category."""
    warehouse = Warehouse(spark, source, target)
    history_df = build_rating_history(warehouse.read("enhanced_listings"))
    return finish_job(
        "publish-history", warehouse.publish("rating_history", history_df)
    )


@scratch_scope()
def publish_venues(
    spark: SparkSession, source: str, target: str | None = None
) -> JobResult:
    """Publish one golden record per venue, merged from the raw listings."""
    warehouse = Warehouse(spark, source, target)
    return finish_job(
        "publish-venues",
        warehouse.publish("venues", golden_records(warehouse.read("raw_listings"))),
    )
