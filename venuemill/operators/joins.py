"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, when

from venuemill.jvm import get_broadcast_threshold, estimated_bytes
from venuemill.operators.balance import build_hot_key_predicate, shuffle_partitions

_SALTS_PER_PARTITION = 4
# Below this size, a full scan of the history is faster than building a pushdown filter.
MIN_PROBED_BYTES = 256 * 2**20
_MAX_PUSHDOWN_VALUES = 5000


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    salt_by: str | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one or a few rows per key, using null-safe equality.

    If ``salt_by`` names a column that varies within a key, hot keys are salted across many tasks and the matching
    lookup rows are replicated for each salt. Detecting hot keys requires sampling the keys first. If ``df`` is
    expensive to compute, pass the materialized DataFrame its keys come from as ``sample_from``.

    With or without salting, each side is shuffled directly before the join, even if ``table`` was just aggregated by
    the same keys. Adaptive query execution needs this to split a skewed partition. Neither side is broadcast unless
    Spark considers it small enough.
    """
    keys = list(keys)
    if (
        salt_by
        and (
            is_hot_key := build_hot_key_predicate(
                df if sample_from is None else sample_from, keys, salt_by
            )
        )
        is not None
    ):
        num_salts = when(
            is_hot_key, _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
        ).otherwise(1)
        df = df.withColumn("_salt", pmod(F.hash(salt_by), num_salts))
        table = table.withColumns(
            {key: col(key).cast(df.schema[key].dataType) for key in keys}
        )
        table = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        keys.append("_salt")
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(
            f"`{left_key}` <=> `{right_key}`"
            for left_key, right_key in key_aliases.items()
        )
    )
    return df.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        "_salt", *key_aliases.values()
    )


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, salt_by: str | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose key does not occur in ``other``."""
    return lookup_join(
        df, other.select(*keys).distinct(), keys, "left_anti", salt_by=salt_by
    )


def prefilter_by_batch_values(
    history: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Return a superset of the ``history`` rows whose ``column`` value occurs in ``batch``.

    For a small batch and a large history, the batch's values are pushed down to the scan, so Parquet statistics and
    Bloom filters can skip row groups without a match. Null and ``''`` are treated as equal.
    """
    if estimated_bytes(history) < MIN_PROBED_BYTES:
        return history
    values = [
        value
        for (value,) in batch.select(column).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(values) > _MAX_PUSHDOWN_VALUES:
        return history
    predicate = col(column).isin([value for value in values if value is not None])
    if None in values or "" in values:
        predicate |= col(column).isNull() | (col(column).cast("string") == "")
    return history.filter(predicate)


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], *, probe: bool = True
) -> DataFrame:
    """Return a superset of the ``history`` rows whose key occurs in ``batch``.

    If the batch's keys are small enough to broadcast, a semi join filters the history map-side, so a subsequent outer
    or anti join does not shuffle all of it. With ``probe``, ``prefilter_by_batch_values`` is also applied to the last
    key column. If the keys are too large to broadcast, the history is returned unfiltered.
    """
    batch_keys = batch.select(*keys)
    if estimated_bytes(batch_keys) > get_broadcast_threshold(history.sparkSession):
        return history
    return lookup_join(
        prefilter_by_batch_values(history, batch_keys, keys[-1]) if probe else history,
        batch_keys,
        keys,
        "left_semi",
    )
