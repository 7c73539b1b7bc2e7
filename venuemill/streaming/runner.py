"""Micro-batch runner for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame

from venuemill.session import scratch_scope
from venuemill.sources.changes import ChangeSet
from venuemill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger settings: run every ``interval_seconds`` until stopped, or by default until available data is processed.

    A micro-batch reads up to ``files_per_batch`` input files if set, or else about ``bytes_per_batch`` bytes, which
    limits reprocessing after a restart. A single write published by a job is never split across micro-batches.
    """

    interval_seconds: float | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 64 * 2**30


CATCH_UP_CONFIG = Pace()
_MAINTENANCE_INTERVAL_SECONDS = 1


def run_change_stream(
    warehouse: Warehouse,
    table_name: str,
    stream_name: str,
    process_batch: Callable[[ChangeSet, str], object],
    config: Pace,
    run_maintenance: Callable[[], object] = lambda: None,
) -> None:
    """Call ``process_batch(changes, label)`` for each micro-batch of a source table. Replays reuse the same label.

    ``run_maintenance`` is called after each batch and every second between batches, but never concurrently with one.
    """
    checkpoint_dir = f"{warehouse.target}/_checkpoints/{stream_name}"
    lock = Lock()
    feed = warehouse.feed(table_name, checkpoint_dir)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so include the query ID to keep labels unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with lock, scratch_scope():
            process_batch(
                feed.changes(batch_df, batch_id), f"{stream_name}-{query_id}-{batch_id}"
            )
            run_maintenance()

    if config.files_per_batch:
        writer = feed.stream(maxFilesPerTrigger=config.files_per_batch).writeStream
    else:
        writer = feed.stream(maxBytesPerTrigger=config.bytes_per_batch).writeStream
    if config.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{config.interval_seconds} seconds")
    query = writer.foreachBatch(handle_batch).start(checkpointLocation=checkpoint_dir)
    try:
        while not query.awaitTermination(_MAINTENANCE_INTERVAL_SECONDS):
            with lock:
                run_maintenance()
    finally:
        query.stop()
        # Wait for any batch interrupted by stop() to finish cleaning up.
        with lock:
            pass
