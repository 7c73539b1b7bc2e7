"""Spark session setup, and shared scratch storage for truncating lineage in long-running jobs."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from venuemill.sources.storage import Location, TemporaryFolder

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Captured pages are large values, so use smaller batches for Parquet decoding and Arrow transfer to Python.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    ARROW_BATCH_BYTES: "4m",
    # Recording a Python call site for every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect job results."""
    builder = SparkSession.builder.appName("venuemill").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    batch_bytes = spark.conf.get(ARROW_BATCH_BYTES, SESSION_SETTINGS[ARROW_BATCH_BYTES])
    return session_settings(spark, {ARROW_BATCH_BYTES: batch_bytes})


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="venuemill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application or ``scratch_scope``."""
    folder = TemporaryFolder(Location(spark, _get_checkpoint_dir(spark)))
    if (scoped_folders := _scoped_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or function on exit. Returned values must not depend on them."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    The result survives executor loss, supports column pruning, and gives Spark accurate size statistics for choosing
    join strategies.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with limit_arrow_batch_size(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
