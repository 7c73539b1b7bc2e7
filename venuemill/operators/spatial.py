"""Exact neighbor searches over points with ``lat`` and ``lon``.

Points are indexed in an Earth-centered 3D grid, so the poles and the antimeridian need no special handling. Each
cell's points are sorted along a Z-order curve and split into leaves of bounded size. A search pairs the bounding boxes
of runs of consecutive leaves, prunes the pairs that cannot affect the result, and repeats with shorter runs. Points
are compared only for the remaining leaf pairs, so the work stays close to linear and evenly distributed even if a
large share of all points lies in one city block.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from venuemill.functions.geo import to_cartesian, chord_length_m, distance_m
from venuemill.operators.balance import repartition_if_small
from venuemill.operators.graph import connected_components
from venuemill.operators.grouping import keep_first, top_n_per_group
from venuemill.operators.joins import lookup_join
from venuemill.session import materialize

POINT_COLUMNS = ("lat", "lon")
LEAF_POINTS = 64
FAN_OUT = 8

_AXES = "xyz"
_BLOCK_COLUMNS = tuple(f"block_{axis}" for axis in _AXES)
_CELLS_PER_BLOCK = 4
_Z_ORDER_STEPS = 2**20
# Allows for floating-point error in Earth-scale coordinates.
_TOLERANCE_M = 1e-6


def _format_per_axis(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(axis) for axis in _AXES)


def _vector_norm_sql(component: str) -> str:
    """Build SQL for a vector's Euclidean norm from a ``component`` template, where ``{0}`` is the axis."""
    return f"sqrt({_format_per_axis(f'pow({component}, 2)', ' + ')})"


def _with_cell(points: DataFrame, cell_size_m: float) -> DataFrame:
    cell = expr(
        f"struct({_format_per_axis(f'floor({{0}} / {cell_size_m!r}D) AS {{0}}')})"
    )
    return points.withColumns(to_cartesian(*POINT_COLUMNS)).withColumn("cell", cell)


def _block_coordinates(position: str, block_size_m: float) -> dict[str, Column]:
    """Return the grid block coordinates for the column name template ``position``, where ``{}`` is the axis."""
    return {
        block_column: floor(col(position.format(axis)) / block_size_m)
        for block_column, axis in zip(_BLOCK_COLUMNS, _AXES)
    }


def _replicate_to_blocks(
    df: DataFrame,
    min_template: str,
    max_template: str,
    buffer_m: float,
    block_size_m: float,
) -> DataFrame:
    """Replicate each row to every grid block that overlaps its bounding box expanded by ``buffer_m``."""
    for block_column, axis in zip(_BLOCK_COLUMNS, _AXES):
        lower = col(min_template.format(axis)) - buffer_m
        upper = col(max_template.format(axis)) + buffer_m
        df = df.withColumn(
            block_column,
            explode(sequence(floor(lower / block_size_m), floor(upper / block_size_m))),
        )
    return df


def _build_leaves(points: DataFrame, cell_size_m: float, *group_keys: str) -> DataFrame:
    """Split the points of each cell and group into numbered leaves with a ``size``, bounding box and ``points``."""
    # Parsing binary digits as octal spaces them three bits apart, ready to be interleaved.
    spread_bits_sql = f"bigint(conv(bin(floor(({{0}} / {cell_size_m!r}D - cell.{{0}}) * {_Z_ORDER_STEPS})), 8, 10))"
    z_order = expr(
        " + ".join(
            f"{weight} * {spread_bits_sql.format(axis)}"
            for weight, axis in zip((4, 2, 1), _AXES)
        )
    )
    point = struct(
        *[name for name in points.columns if name not in ("cell", *group_keys)]
    )
    order_by = [*group_keys, "cell", "z_order", "point"]
    sorted_points = points.select(
        *group_keys, "cell", z_order.alias("z_order"), point.alias("point")
    )
    sorted_points = sorted_points.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by
    )
    indexed_points = sorted_points.withColumn(
        "leaf", expr(f"monotonically_increasing_id() div {LEAF_POINTS}")
    )
    bounds = [
        expr(f"{agg}(point.{axis}) AS {agg}_{axis}")
        for axis in _AXES
        for agg in ("min", "max")
    ]
    leaves = indexed_points.groupBy(*group_keys, "cell", "leaf")
    return materialize(
        leaves.agg(
            count("*").alias("size"), *bounds, collect_list("point").alias("points")
        )
    )


def _run_key(run_length: int, name: str) -> Column:
    return expr(f"struct(cell, leaf div {run_length} AS number) AS {name}")


def _build_leaf_runs(leaves: DataFrame, run_length: int, name: str) -> DataFrame:
    """Group each cell's leaves into runs of up to ``run_length``, each with a size, bounding box and parent run."""
    keys = [
        _run_key(run_length * FAN_OUT, f"{name}_parent"),
        _run_key(run_length, f"{name}_run"),
    ]
    if run_length == 1:
        return leaves.select(
            *keys,
            expr(f"struct(size, {_format_per_axis('min_{0}, max_{0}')}) AS {name}"),
        )
    bounds_sql = _format_per_axis("min(min_{0}) AS min_{0}, max(max_{0}) AS max_{0}")
    return leaves.groupBy(*keys).agg(
        expr(f"struct(sum(size) AS size, {bounds_sql}) AS {name}")
    )


def _leaf_points(leaves: DataFrame, name: str) -> DataFrame:
    return leaves.select(
        _run_key(1, f"{name}_run"), col("points").alias(f"{name}_points")
    )


def _find_leaf_pairs(
    a_leaves: DataFrame,
    b_leaves: DataFrame,
    cell_size_m: float,
    radius_m: float,
    prune: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find the leaf pairs ``(a_run, b_run)`` within the radius, excluding those whose ancestor runs ``prune`` drops.

    ``near`` and ``far`` are lower and upper bounds on the Euclidean distance between a pair's points. ``prune`` may
    also reduce a pair's ``reach``, the distance beyond which its child pairs are dropped.
    """
    max_leaves_per_cell = (
        b_leaves.groupBy("cell").count().agg(F.max("count")).first()[0] or 1
    )
    run_length = 1
    while run_length * FAN_OUT < max_leaves_per_cell:
        run_length *= FAN_OUT

    max_distance_m = chord_length_m(radius_m) + _TOLERANCE_M
    block_size_m = cell_size_m * _CELLS_PER_BLOCK
    probes = _build_leaf_runs(a_leaves, run_length, "a").withColumn(
        "reach", lit(max_distance_m)
    )
    probes = _replicate_to_blocks(
        probes, "a.min_{}", "a.max_{}", max_distance_m, block_size_m
    )
    pairs = lookup_join(
        probes,
        _build_leaf_runs(b_leaves, run_length, "b").withColumns(
            _block_coordinates("b.min_{}", block_size_m)
        ),
        _BLOCK_COLUMNS,
        "inner",
    )

    min_distance_sql = _vector_norm_sql(
        "greatest(a.min_{0} - b.max_{0}, b.min_{0} - a.max_{0}, 0)"
    )
    max_distance_sql = _vector_norm_sql(
        "greatest(a.max_{0} - b.min_{0}, b.max_{0} - a.min_{0})"
    )
    metric_exprs = (
        "b.size AS b_size",
        f"{min_distance_sql} AS near",
        f"{max_distance_sql} + {_TOLERANCE_M} AS far",
    )
    while True:
        pairs = materialize(
            pairs.selectExpr("a_run", "b_run", "reach", *metric_exprs).filter(
                "near <= reach"
            )
        )
        if run_length == 1:
            return pairs
        run_length //= FAN_OUT
        pairs = prune(pairs).selectExpr(
            "a_run AS a_parent", "b_run AS b_parent", "reach"
        )
        for name, leaves in (("a", a_leaves), ("b", b_leaves)):
            pairs = lookup_join(
                pairs,
                _build_leaf_runs(leaves, run_length, name),
                [f"{name}_parent"],
                "inner",
            )


def _find_bounding_runs(pairs: DataFrame, k: int) -> DataFrame:
    """For each ``a_run``, find the closest run with at least ``k`` points, which bounds the k-NN distance."""
    eligible_runs = pairs.filter(col("b_size") >= k).selectExpr(
        "a_run", "b_run AS guide_run", "far AS guide_far"
    )
    return keep_first(eligible_runs, ["a_run"], ["guide_far", "guide_run"])


def _find_knn_candidates(
    a_leaves: DataFrame,
    b_leaves: DataFrame,
    cell_size_m: float,
    k: int,
    radius_m: float,
) -> DataFrame:
    """Pair each point ``a`` with a small superset of its ``k`` nearest points ``b`` within the radius."""

    def prune(pairs: DataFrame) -> DataFrame:
        bounded_pairs = lookup_join(
            pairs, _find_bounding_runs(pairs, k), ["a_run"]
        ).withColumn("reach", least("reach", "guide_far"))
        return bounded_pairs.filter("near <= reach")

    pairs = _find_leaf_pairs(a_leaves, b_leaves, cell_size_m, radius_m, prune)
    # A point's k-th smallest distance to the bounding run's points is a much tighter bound than the boxes give.
    distance_sql = _vector_norm_sql("a.{0} - b.{0}")
    bound_sql = f"nvl(sort_array(transform(guide_points, b -> {distance_sql}))[{k - 1}], {chord_length_m(radius_m)!r}D) + {_TOLERANCE_M}"
    bounding_runs = lookup_join(
        _find_bounding_runs(pairs, k), _leaf_points(b_leaves, "guide"), ["guide_run"]
    )
    origins = lookup_join(
        repartition_if_small(_leaf_points(a_leaves, "a"), "a_run"),
        bounding_runs,
        ["a_run"],
    )
    origins = origins.selectExpr(
        "a_run",
        f"transform(a_points, a -> named_struct('a', a, 'bound', {bound_sql})) AS origins",
    )
    candidates = lookup_join(origins, pairs, ["a_run"], "inner").filter(
        "near <= array_max(origins.bound)"
    )
    candidates = repartition_if_small(
        lookup_join(candidates, _leaf_points(b_leaves, "b"), ["b_run"]),
        "a_run",
        "b_run",
        sized_like=b_leaves,
    )
    candidates = candidates.select(inline("origins"), "near", "b_points").filter(
        "near <= bound"
    )
    return candidates.select("a", "bound", explode("b_points").alias("b")).filter(
        f"{distance_sql} <= bound"
    )


def find_nearest_neighbors(
    origins: DataFrame, targets: DataFrame, k: int, radius_m: float
) -> DataFrame:
    """Find the ``k`` nearest ``targets`` within ``radius_m`` of each distinct point in ``origins``.

    Returns ``lat``, ``lon`` and ``neighbors``, an array of structs with ``distance_m`` and the target columns, sorted
    by distance and then ``id``. Points without a neighbor are omitted.
    """
    target_columns = ["id", *(name for name in targets.columns if name != "id")]
    # Ties are broken by id, so only the k lowest ids at identical coordinates can be nearest neighbors.
    targets = top_n_per_group(targets, POINT_COLUMNS, ["id"], k, "_rank").selectExpr(
        *target_columns, "true AS is_target"
    )
    origins = origins.selectExpr(*POINT_COLUMNS, "false AS is_target").distinct()
    cell_size_m = radius_m / 2
    leaves = _build_leaves(
        _with_cell(targets.unionByName(origins, allowMissingColumns=True), cell_size_m),
        cell_size_m,
        "is_target",
    )
    candidates = _find_knn_candidates(
        leaves.filter("NOT is_target"),
        leaves.filter("is_target"),
        cell_size_m,
        k,
        radius_m,
    )

    distance = distance_m("a.lat", "a.lon", "b.lat", "b.lon")
    neighbor = struct(
        distance.alias("distance_m"), *[f"b.{name}" for name in target_columns]
    ).alias("neighbor")
    within_radius = candidates.filter(distance <= radius_m).select(
        "a.lat", "a.lon", neighbor
    )
    nearest = top_n_per_group(
        within_radius, POINT_COLUMNS, ["neighbor.distance_m", "neighbor.id"], k, "_rank"
    )
    return nearest.groupBy(*POINT_COLUMNS).agg(
        sort_array(collect_list("neighbor")).alias("neighbors")
    )


def _find_connected_cells(
    leaves: DataFrame, cell_size_m: float, radius_m: float
) -> DataFrame:
    """Find the cell pairs ``(source, target)`` that have points at most ``radius_m`` apart."""
    edge_columns = {"source": col("a_run.cell"), "target": col("b_run.cell")}

    def prune(pairs: DataFrame) -> DataFrame:
        """Keep a single witness pair of runs for cells whose distance bounds already prove they are connected."""
        pairs = pairs.withColumns(edge_columns).filter("source < target")
        run_pair = struct("a_run", "b_run")
        witnesses = (
            pairs.filter(col("far") <= chord_length_m(radius_m))
            .groupBy(*edge_columns)
            .agg(F.min(run_pair).alias("proof"))
        )
        return lookup_join(pairs, witnesses, list(edge_columns)).filter(
            col("proof").isNull() | (col("proof") == run_pair)
        )

    def has_neighbor(a: Column) -> Column:
        return exists(
            "b_points",
            lambda b: distance_m(a["lat"], a["lon"], b["lat"], b["lon"]) <= radius_m,
        )

    pairs = (
        _find_leaf_pairs(leaves, leaves, cell_size_m, radius_m, prune)
        .withColumns(edge_columns)
        .filter("source < target")
    )
    for name in "ab":
        pairs = lookup_join(pairs, _leaf_points(leaves, name), [f"{name}_run"])
    return pairs.filter(exists("a_points", has_neighbor)).select(*edge_columns)


def _join_centers_within_radius(
    centers: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Join each point to every ``center`` within the radius. Centers must be sparse to limit the join's fan-out."""
    block_size_m = 2 * radius_m
    probes = centers.selectExpr("struct(id, lat, lon, x, y, z) AS center")
    probes = _replicate_to_blocks(
        probes, "center.{}", "center.{}", radius_m + _TOLERANCE_M, block_size_m
    )
    candidates = lookup_join(
        points.withColumns(_block_coordinates("{}", block_size_m)),
        probes,
        _BLOCK_COLUMNS,
        "inner",
        salt_by="id",
    )
    return candidates.filter(
        distance_m("center.lat", "center.lon", "lat", "lon") <= radius_m
    )


def dbscan(points: DataFrame, radius_m: float, min_neighbors: int) -> DataFrame:
    """Run exact grid-based DBSCAN (Gan and Tao, 2015) and return ``(id, role, cluster_id)`` for every point.

    A ``core`` point has at least ``min_neighbors`` other points within the radius. Connected core points form a
    cluster, identified by its lowest core id. A ``border`` point takes the lowest cluster id among its core neighbors,
    and the rest are ``isolated``. Cells are small enough that all points in a cell are neighbors, so clusters are built
    from cells rather than from pairs of points.
    """
    cell_size_m = (chord_length_m(radius_m) - _TOLERANCE_M) / math.sqrt(3)
    points = materialize(_with_cell(points.select("id", *POINT_COLUMNS), cell_size_m))
    sparse_cells = points.groupBy("cell").count().filter(col("count") <= min_neighbors)
    sparse_cell_points = lookup_join(
        points, sparse_cells, ["cell"], "left_semi", salt_by="id"
    )
    # Each count includes the point itself.
    neighbor_counts = (
        _join_centers_within_radius(sparse_cell_points, points, radius_m)
        .groupBy("center")
        .count()
    )
    non_core_points = materialize(
        neighbor_counts.filter(col("count") <= min_neighbors).select("center.*")
    )
    core_points = materialize(points.join(non_core_points, "id", "left_anti"))

    cell_nodes = core_points.groupBy("cell").agg(F.min("id").alias("node"))
    edges = _find_connected_cells(
        _build_leaves(core_points.drop("id").distinct(), cell_size_m),
        cell_size_m,
        radius_m,
    )
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges, cell_nodes.toDF(endpoint, f"{endpoint}_node"), [endpoint]
        )
    components = connected_components(
        edges.selectExpr("source_node AS source", "target_node AS target")
    )
    clusters = cell_nodes.join(components, "node", "left").selectExpr(
        "cell", "nvl(component, node) AS cluster_id"
    )
    core_points = materialize(
        lookup_join(core_points, clusters, ["cell"], salt_by="id")
    )

    border_points = (
        _join_centers_within_radius(non_core_points, core_points, radius_m)
        .groupBy("center.id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    non_core_roles = non_core_points.join(border_points, "id", "left").selectExpr(
        "id", "nvl2(cluster_id, 'border', 'isolated')", "cluster_id"
    )
    return core_points.selectExpr("id", "'core' AS role", "cluster_id").union(
        non_core_roles
    )
