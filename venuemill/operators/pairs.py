"""Blocking and candidate pair generation for record matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from venuemill.operators.balance import compute_partition_count
from venuemill.operators.joins import lookup_join
from venuemill.session import materialize

TILE_ROWS = 500


def materialize_candidate_blocks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the rows that share ``keys`` with another row, adding ``block_size``. Requires an ``id`` column."""
    block_sizes = (
        df.groupBy(*keys).agg(count("*").alias("block_size")).filter("block_size > 1")
    )
    return materialize(lookup_join(df, block_sizes, keys, "inner", salt_by="id"))


def generate_block_pairs(
    candidates: DataFrame,
    keys: Sequence[str],
    condition: Column | bool = True,
    *,
    symmetric: bool = False,
) -> DataFrame:
    """Return the pairs within each block that match ``condition``, as structs ``a`` and ``b`` with ``a.id < b.id``.

    ``candidates`` is the output of ``materialize_candidate_blocks``. Large blocks are split into tiles, and each
    unordered pair of tiles is a join key, which distributes a block's comparisons across many tasks. The condition is
    evaluated inside the join, so rejected pairs are never emitted. If it is declared ``symmetric`` in ``a`` and ``b``,
    it is evaluated before the pair is ordered by id, which is cheaper.
    """
    num_tiles = ceil(col("block_size") / TILE_ROWS)
    tile = pmod(xxhash64("id"), num_tiles)
    record = struct(
        *[name for name in candidates.columns if name not in (*keys, "block_size")]
    )
    block_key = struct(*keys).alias("block")
    join_keys = ["block", "tile_a", "tile_b"]

    def build_join_side(side: str, other_side: str, paired_tiles: Column) -> DataFrame:
        other_tile = explode(paired_tiles).alias(f"tile_{other_side}")
        replicated = candidates.select(
            block_key, record.alias(side), tile.alias(f"tile_{side}"), other_tile
        )
        # Use a fixed partition count because input size is a poor estimate of the comparison cost.
        return replicated.repartition(compute_partition_count(candidates), *join_keys)

    left = build_join_side("a", "b", sequence(tile, num_tiles - 1))
    right = build_join_side("b", "a", sequence(lit(0), tile))
    pairs = left.join(right.hint("merge"), join_keys).filter(
        "tile_a < tile_b OR a.id < b.id"
    )
    ordered_pair_exprs = [
        "block.*",
        "if(a.id < b.id, a, b) AS a",
        "if(a.id < b.id, b, a) AS b",
    ]
    if symmetric:
        return pairs.filter(lit(condition)).selectExpr(*ordered_pair_exprs)
    return pairs.selectExpr(*ordered_pair_exprs).filter(lit(condition))
