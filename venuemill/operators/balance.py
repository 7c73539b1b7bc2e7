"""Partitioning and skew detection helpers for balancing work across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, struct, xxhash64

from venuemill.jvm import estimated_bytes

# Keys whose row count exceeds this setting are hot keys, and their rows are split across several tasks.
MAX_GROUP_ROWS_KEY = "spark.venuemill.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MIN_BYTES_PER_ROW = 16
_SPREAD_BYTES_PER_CORE = 32 * 2**20
_COSTLY_BYTES_PER_TASK = 2**20


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def repartition_if_small(
    df: DataFrame, *id_columns: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input large enough to be scanned by all cores is returned unchanged, with no shuffle. The size of a join cannot
    be estimated, so pass its dominant table as ``sized_like`` to use that table's size instead.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimated_bytes(df if sized_like is None else sized_like)
        > num_cores * _SPREAD_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_cores, *id_columns)


def compute_partition_count(df: DataFrame) -> int:
    """Return the partition count for compute-heavy work on a materialized DataFrame, at least one per core."""
    spark = df.sparkSession
    partitions_by_size = min(
        estimated_bytes(df) // _COSTLY_BYTES_PER_TASK, shuffle_partitions(spark)
    )
    return max(spark.sparkContext.defaultParallelism, partitions_by_size)


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], sample_by: str
) -> Column | None:
    """Return a predicate on ``keys`` that matches the hot keys of ``df``, or None if there are none.

    Hot keys are detected by hash sampling on ``sample_by``, a column that varies within a key, so that Spark can push
    the sampling down to the scan. The predicate only affects how work is distributed, never the results.
    """
    row_limit = max_group_rows(df.sparkSession)
    if df.isStreaming or estimated_bytes(df) < row_limit * _MIN_BYTES_PER_ROW:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / row_limit)
    key_hash = xxhash64(*keys)
    sample = df.filter(F.hash(sample_by) < (fraction - 0.5) * 2**32)
    key_counts = sample.groupBy(key_hash.alias("key_hash")).count()
    hot_keys = (
        key_counts.filter(col("count") > row_limit * fraction)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator, so that filter pushdown does not recompute them."""
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns], inline(array(values))
    )
