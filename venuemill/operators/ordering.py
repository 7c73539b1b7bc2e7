"""Row numbering and id assignment without moving an entire table or hot key to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from venuemill.operators.balance import build_hot_key_predicate, shuffle_partitions
from venuemill.operators.joins import lookup_join
from venuemill.session import materialize

# ``monotonically_increasing_id`` is documented to store the row index in these low bits and the partition id above.
_ROW_BITS = 33
_ID_BUCKETS_PER_PARTITION = 4
_MAX_MEAN_GAP = 1000


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    *,
    after: int = 0,
) -> DataFrame:
    """Add consecutive row numbers according to ``order_by``, starting at ``after + 1``.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition sizes are collected,
    to compute the offsets that turn local row numbers into global ones.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=after + 1,
    )
    partition_offset = expr(
        "array({})".format(", ".join(f"{offset}L" for offset in offsets))
    )[partition_id]
    return indexed.withColumn(
        output_column,
        partition_offset + col(output_column).bitwiseAND(2**_ROW_BITS - 1),
    )


def with_next_ids(
    df: DataFrame, id_column: str, output_column: str, *, after: int
) -> DataFrame:
    """Add new ids greater than ``after``, preserving the order of the unique ``id_column``.

    Reasonably dense ids are offset by a constant, which keeps their gaps and avoids a shuffle. Sparse ids, such as
    hashes, are mapped to consecutive row numbers.
    """
    min_id, max_id, row_count = df.agg(
        F.min(id_column), F.max(id_column), count("*")
    ).first()
    if not row_count or max_id - min_id <= _MAX_MEAN_GAP * row_count:
        return df.withColumn(
            output_column, col(id_column) - (min_id or 0) + (after + 1)
        )
    return df.drop(output_column).join(
        with_global_row_number(
            df.select(id_column), [id_column], output_column, after=after
        ),
        id_column,
    )


def fill_missing_ids(
    df: DataFrame, id_column: str, keys: Sequence[str], *, after: int
) -> DataFrame:
    """Replace null ids with unique ids greater than ``after``, leaving only small gaps.

    Rows are hashed by their unique ``keys`` into n buckets, and bucket i assigns offsets i, i + n, i + 2n and so on.
    This needs no coordination between tasks and is deterministic on retry. Rows that have an id are not shuffled.
    """
    num_buckets = _ID_BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    numbered = df.filter(isnull(id_column)).withColumn(
        id_column, (row_number - 1) * num_buckets + bucket + (after + 1)
    )
    return df.filter(isnotnull(id_column)).union(numbered)


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, the ``group_size``, and lag and lead columns.

    ``order_by`` must end with the name of a column that is unique within a group. The lag of column ``x`` is named
    ``previous_x`` and its lead ``following_x``. Regular groups use a window, while hot keys are sorted across many
    tasks. ``df`` is evaluated more than once, so it should be cheap to compute.
    """
    lag_lead_specs = {"previous": (previous, -1), "following": (following, 1)}
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_columns = {
        "position": F.row_number().over(window).cast("bigint"),
        "group_size": count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    for prefix, (columns, offset) in lag_lead_specs.items():
        window_columns |= {
            f"{prefix}_{name}": lead(name, offset).over(window) for name in columns
        }
    is_hot_key = build_hot_key_predicate(df, keys, order_by[-1])
    if is_hot_key is None:
        return df.withColumns(window_columns)

    skewed = numbered = with_global_row_number(
        df.filter(is_hot_key), [*keys, *order_by], "_line"
    )
    for prefix, (columns, offset) in lag_lead_specs.items():
        if columns:
            values = [col(name).alias(f"{prefix}_{name}") for name in columns]
            skewed = lookup_join(
                skewed,
                numbered.select((col("_line") - offset).alias("_line"), *keys, *values),
                ["_line", *keys],
            )
    group_stats = numbered.groupBy(*keys).agg(
        F.min("_line").alias("_first_line"), count("*").alias("group_size")
    )
    skewed = lookup_join(
        skewed, group_stats, keys, salt_by="_line", sample_from=numbered
    )
    skewed = skewed.withColumn("position", col("_line") - col("_first_line") + 1)
    return (
        df.filter(~is_hot_key)
        .withColumns(window_columns)
        .unionByName(skewed.drop("_line", "_first_line"))
    )
