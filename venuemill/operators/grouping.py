"""Per-group row selection and conditional counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``. Null keys form a group.

    Spark also applies the limit before the shuffle (a partial ``WindowGroupLimit``), so each task shuffles at most
    ``n`` rows per group, even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row of each group according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def count_by_condition(df: DataFrame, **conditions: Column | bool) -> dict[str, int]:
    """Count the rows that match each condition in a single pass."""
    counts = [
        count_if(lit(condition)).alias(name) for name, condition in conditions.items()
    ]
    return df.agg(*counts).first().asDict()
