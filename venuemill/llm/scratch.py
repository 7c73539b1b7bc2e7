"""Materialize intermediate results that can be as large as the corpus."""

from pyspark.sql import DataFrame

from venuemill.session import create_scratch_folder, session_settings

# A single value can be several megabytes, so keep row groups small and check their size starting at the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
}


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new folder, by default under ``spark.checkpoint.dir``, and read them back.

    What is stored survives lost executors. The shuffle files behind it are therefore released at once, so that a chain
    of steps needs disk for its largest shuffle rather than for all of them.
    """
    spark = df.sparkSession
    path = path or f"{create_scratch_folder(spark)}/rows"
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
