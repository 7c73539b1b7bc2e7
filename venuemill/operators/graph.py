"""Graph algorithms over ``(source, target)`` edges.

Each iteration is materialized, so losing an executor requires recomputing at most one iteration.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from venuemill.operators.balance import (
    build_hot_key_predicate,
    max_group_rows,
    shuffle_partitions,
)
from venuemill.operators.joins import lookup_join, anti_join
from venuemill.session import materialize

_MAX_SEPARATE_LAYERS = 8


def _contract_neighbors(graph: DataFrame, iteration: int) -> DataFrame:
    """Return ``(node, leader)``, where the leader is the node or neighbor with the lowest hash in this iteration."""

    def hash_node(node_column: str) -> Column:
        return xxhash64(lit(iteration), node_column)

    leader = when(hash_node("source") < hash_node("target"), col("source")).otherwise(
        col("target")
    )
    candidates = graph.select(
        explode(array("source", "target")).alias("node"), leader.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )


def _resolve_remaining_components(graph: DataFrame) -> DataFrame:
    """Run union-find in a single task and return ``(node, leader)`` with one leader per component.

    The graph is expected to have at most ``max_group_rows`` edges.
    """

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parent
            return node

        for batch in batches:
            for source, target in zip(*batch.to_pydict().values()):
                parents[find_root(source)] = find_root(target)
        yield pa.record_batch(
            {"node": list(parents), "leader": list(map(find_root, parents))}
        )

    return graph.coalesce(1).mapInArrow(union_find, "node bigint, leader bigint")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each integer node linked to another. A component's id is its lowest node id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). The graph shrinks by a constant factor per
    iteration regardless of diameter, completed components drop out, and the neighbors of a high-degree node are only
    aggregated, never collected. Once at most ``max_group_rows`` edges remain, union-find resolves the rest to avoid
    many small final iterations.
    """

    def normalize_edges(graph: DataFrame) -> DataFrame:
        canonical_edges = graph.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        return materialize(canonical_edges.filter("source <> target").distinct())

    contractions, graph = [], normalize_edges(edges)
    while True:
        contractions.append(materialize(_contract_neighbors(graph, len(contractions))))
        contracted = graph
        for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
            leaders = contractions[-1].toDF(endpoint, f"{endpoint}_leader")
            contracted = lookup_join(
                contracted,
                leaders,
                [endpoint],
                "inner",
                salt_by=other_endpoint,
                sample_from=graph,
            )
        graph = normalize_edges(
            contracted.selectExpr("source_leader AS source", "target_leader AS target")
        )
        if (num_edges := graph.count()) <= max_group_rows(edges.sparkSession):
            break

    leaders = _resolve_remaining_components(graph) if num_edges else contractions.pop()
    for contraction in reversed(contractions):
        resolved = lookup_join(
            contraction,
            leaders.toDF("leader", "last_leader"),
            ["leader"],
            salt_by="node",
        )
        leaders = resolved.select(
            "node", coalesce("last_leader", "leader").alias("leader")
        )
    leaders = materialize(leaders)
    component_ids = leaders.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup_join(leaders, component_ids, ["leader"], salt_by="node").select(
        "node", "component"
    )


def hop_counts(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search over directed edges and return ``(node, hops)`` for the seeds and all reachable nodes.

    The edges are salted and partitioned once and then cached, so each hop shuffles only its frontier. Every few hops,
    edges that lead to visited nodes are pruned.
    """
    edges = materialize(
        edges.filter("source <> target").select("source", "target").distinct()
    )
    is_hot_key = build_hot_key_predicate(edges, ["source"], "target")
    num_salts = (
        lit(1)
        if is_hot_key is None
        else when(is_hot_key, shuffle_partitions(edges.sparkSession)).otherwise(1)
    )

    def partition_and_cache(df: DataFrame) -> DataFrame:
        salted = df.withColumn("salt", pmod(F.hash("target"), num_salts))
        return (
            salted.repartition("source", "salt")
            .sortWithinPartitions("source", "salt")
            .persist()
        )

    frontier = materialize(seeds.toDF("node").distinct().withColumn("hops", lit(0)))
    layers = [frontier]
    cached_edges = partition_and_cache(edges)
    try:
        for hops in count(1):
            visited = reduce(DataFrame.union, layers)
            if len(layers) > _MAX_SEPARATE_LAYERS:
                layers = [visited := materialize(visited)]
                edges = materialize(
                    anti_join(
                        edges,
                        visited.toDF("target", "hops"),
                        ["target"],
                        salt_by="source",
                    )
                )
                cached_edges.unpersist()
                cached_edges = partition_and_cache(edges)
            sources = frontier.select(
                col("node").cast(edges.schema["source"].dataType).alias("source")
            )
            sources = sources.withColumn(
                "salt", explode(sequence(lit(0), num_salts - 1))
            )
            targets = (
                cached_edges.join(sources, ["source", "salt"], "left_semi")
                .selectExpr("target AS node")
                .distinct()
            )
            frontier = materialize(
                targets.join(visited, "node", "left_anti").withColumn("hops", lit(hops))
            )
            if frontier.isEmpty():
                return visited
            layers.append(frontier)
    finally:
        cached_edges.unpersist()
