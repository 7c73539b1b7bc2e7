"""Test operators against brute-force implementations, including skewed keys and dense spatial clusters."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tests.support.plain_listings import group_by
from tests.support.tables import CLUSTER_LIKE_CONF, assert_same_rows, rows_of
from venuemill.operators import pairs, spatial
from venuemill.operators.balance import MAX_GROUP_ROWS_KEY
from venuemill.operators.graph import connected_components, hop_counts
from venuemill.operators.joins import lookup_join, prefilter_by_batch_keys, anti_join
from venuemill.operators.ordering import (
    fill_missing_ids,
    with_sequence_columns,
    with_global_row_number,
)
from venuemill.session import session_settings


def create_inferred_df(spark, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture
def skewed_rows() -> list[dict]:
    rng = random.Random(1)
    keys = ["hot"] * 40 + [None] * 20 + [f"k{i}" for i in range(60)]
    return [
        {"id": i, "key": rng.choice(keys), "value": rng.randrange(9)}
        for i in range(150)
    ]


def test_lookup_and_anti_joins_are_null_safe(spark, any_scale, skewed_rows):
    names = {"hot": "a", None: "b", "k1": "c", "absent": "d"}
    df = create_inferred_df(spark, skewed_rows)
    lookup_df = create_inferred_df(
        spark, [{"key": key, "name": name} for key, name in names.items()]
    )
    expected = [row | {"name": names.get(row["key"])} for row in skewed_rows]
    assert_same_rows(lookup_join(df, lookup_df, ["key"], salt_by="id"), expected)
    unmatched_rows = [row for row in skewed_rows if row["key"] not in names]
    assert_same_rows(
        anti_join(df, lookup_df.union(lookup_df), ["key"], salt_by="id"), unmatched_rows
    )


def test_history_is_prefiltered_only_when_no_shuffle_is_needed(spark, skewed_rows):
    history_df = create_inferred_df(spark, skewed_rows)
    batch_df = create_inferred_df(
        spark, [{"key": key} for key in ("hot", "hot", None, "absent")]
    )
    assert_same_rows(
        prefilter_by_batch_keys(history_df, batch_df, ["key"]),
        [row for row in skewed_rows if row["key"] in ("hot", None)],
    )
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assert prefilter_by_batch_keys(history_df, batch_df, ["key"]) is history_df


def largest_partition_share(df) -> float:
    sizes = [
        row["count"]
        for row in df.groupBy(spark_partition_id())
        .agg(F.count("name").alias("count"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_skewed_key_is_split_across_partitions(spark):
    df = spark.range(90_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = df.groupBy("key").agg(F.min("id").alias("name"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(
        spark,
        CLUSTER_LIKE_CONF
        | {MAX_GROUP_ROWS_KEY: "1000", "spark.sql.shuffle.partitions": "32"},
    ):
        assert largest_partition_share(lookup_join(df, lookup_df, ["key"])) > 0.33
        assert (
            largest_partition_share(lookup_join(df, lookup_df, ["key"], salt_by="id"))
            < 0.1
        )
        assert (
            largest_partition_share(
                with_sequence_columns(df, ["key"], ["id"]).withColumnRenamed(
                    "position", "name"
                )
            )
            < 0.1
        )
        with session_settings(spark, skew_join_conf):
            joined_df = lookup_join(
                df.withColumn("payload", expr("md5(string(id))")), lookup_df, ["key"]
            )
            joined_df.collect()
            assert (
                "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
            )


def test_global_row_numbers_are_contiguous(spark, any_scale, skewed_rows):
    sorted_rows = sorted(skewed_rows, key=lambda row: (-row["value"], row["id"]))
    numbered_df = with_global_row_number(
        create_inferred_df(spark, skewed_rows), [desc("value"), "id"], "line", after=10
    )
    assert_same_rows(
        numbered_df,
        [row | {"line": row_number} for row_number, row in enumerate(sorted_rows, 11)],
    )


def test_new_ids_are_unique_compact_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id AS key", "if(id < 1000, id, NULL) AS id")
    ids = dict(fill_missing_ids(df, "id", ["key"], after=2000).collect())
    assert ids == dict(
        fill_missing_ids(df.repartition(3), "id", ["key"], after=2000).collect()
    )
    assert len(set(ids.values())) == 5000
    assert all(
        row_id == key if key < 1000 else 2000 < row_id < 7000
        for key, row_id in ids.items()
    )


def test_sequence_columns_include_position_group_size_lag_and_lead(
    spark, any_scale, skewed_rows
):
    expected = []
    for rows in group_by(
        sorted(skewed_rows, key=lambda row: row["value"]), lambda row: row["key"]
    ).values():
        ids = [None, *(row["id"] for row in rows), None]
        expected += [
            row
            | {
                "position": pos,
                "group_size": len(rows),
                "previous_id": ids[pos - 1],
                "following_id": ids[pos + 1],
            }
            for pos, row in enumerate(rows, 1)
        ]
    result_df = with_sequence_columns(
        create_inferred_df(spark, skewed_rows),
        ["key"],
        ["value", "id"],
        previous=["id"],
        following=["id"],
    )
    assert_same_rows(result_df, expected)


def test_tiled_blocks_generate_each_pair_once(spark, skewed_rows, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_ROWS", 7)
    blocks = pairs.materialize_candidate_blocks(
        create_inferred_df(spark, skewed_rows), ["key"]
    )
    actual = (
        pairs.generate_block_pairs(blocks, ["key"], col("a.value") <= col("b.value"))
        .select("a.id", "b.id")
        .collect()
    )
    expected = [
        (a["id"], b["id"])
        for a, b in combinations(skewed_rows, 2)
        if a["key"] == b["key"] and a["value"] <= b["value"]
    ]
    assert sorted(map(tuple, actual)) == expected


def test_symmetric_condition_generates_same_ordered_pairs(
    spark, skewed_rows, monkeypatch
):
    monkeypatch.setattr(pairs, "TILE_ROWS", 7)
    blocks = pairs.materialize_candidate_blocks(
        create_inferred_df(spark, skewed_rows), ["key"]
    )
    pairs_df = pairs.generate_block_pairs(
        blocks, ["key"], expr("a.value = b.value"), symmetric=True
    ).select("a.id", "b.id")
    expected = [
        (a["id"], b["id"])
        for a, b in combinations(skewed_rows, 2)
        if a["key"] == b["key"] and a["value"] == b["value"]
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_connected_components_handles_long_chain_star_and_self_loops(spark, any_scale):
    nodes = random.Random(2).sample(range(-1000, 9000), 900)
    chain = nodes[:400]
    star = nodes[400:800]
    paired_nodes = nodes[800:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(paired_nodes[::2], paired_nodes[1::2]),
    ] * 2
    edges_df = create_inferred_df(
        spark,
        [
            {"source": source, "target": target}
            for source, target in [*edges, (9999, 9999)]
        ],
    )
    components = [chain, star, *zip(paired_nodes[::2], paired_nodes[1::2])]
    expected = [
        {"node": node, "component": min(component)}
        for component in components
        for node in component
    ]
    assert_same_rows(connected_components(edges_df), expected)
    assert connected_components(edges_df.limit(0)).isEmpty()


def test_hop_counts_follow_shortest_directed_paths(spark):
    edges = [*((node, node + 1) for node in range(14)), (0, 3), (9, 2), (5, 5), (20, 0)]
    edges_df = create_inferred_df(
        spark, [{"source": source, "target": target} for source, target in edges]
    )
    hops_df = hop_counts(
        create_inferred_df(spark, [{"node": 0}, {"node": 0}, {"node": 30}]), edges_df
    )
    assert sorted(hops_df.collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        *((node, node - 2) for node in range(3, 15)),
        (30, 0),
    ]


@pytest.fixture
def points() -> list[dict]:
    """Return synthetic points: sparse, clustered, duplicated, collinear, across the antimeridian and near a pole."""
    rng = random.Random(4)

    def sample_near(lat: float, lon: float, spread: float, count: int) -> list[tuple]:
        return [
            (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
            for _ in range(count)
        ]

    coordinates = [
        *sample_near(40, -74, 0.008, 120),
        *sample_near(40, -74, 0.0002, 150),
        *[(40.001, -74.001)] * 30,
        # Dense clusters whose closest points are just under, and just over, 150 metres apart.
        *sample_near(0, 10, 0.00005, 40)
        + sample_near(0, 10.00143, 0.00005, 40)
        + sample_near(0, 10.002879, 0.00005, 40),
        *[(20 + 0.0006 * step, 20.0) for step in range(40)],
        *[
            (lat, (lon + 180) % 360 - 180)
            for lat, lon in sample_near(5, 180, 0.002, 30)
        ],
        *[(90 - rng.uniform(0, 0.002), rng.uniform(-180, 180)) for _ in range(30)],
    ]
    rng.shuffle(coordinates)
    return [
        {"id": point_id, "lat": lat, "lon": lon}
        for point_id, (lat, lon) in enumerate(coordinates)
    ]


def pairwise_distances(points: list[dict]) -> np.ndarray:
    lat, lon = (np.array([point[axis] for point in points]) for axis in ("lat", "lon"))
    hav_lat, hav_lon = (
        np.sin(np.radians(axis - axis[:, None]) / 2) ** 2 for axis in (lat, lon)
    )
    return (
        2
        * 6_371_000
        * np.arcsin(
            np.sqrt(
                hav_lat
                + np.cos(np.radians(lat)) * np.cos(np.radians(lat[:, None])) * hav_lon
            )
        )
    )


@pytest.mark.parametrize(("leaf_points", "fan_out"), [(6, 3), (64, 8)])
def test_nearest_neighbors_match_brute_force(
    spark, points, monkeypatch, leaf_points, fan_out
):
    monkeypatch.setattr(spatial, "LEAF_POINTS", leaf_points)
    monkeypatch.setattr(spatial, "FAN_OUT", fan_out)
    distances = pairwise_distances(points)
    targets = range(100, len(points))
    rows = rows_of(
        spatial.find_nearest_neighbors(
            create_inferred_df(spark, points[:300]),
            create_inferred_df(spark, points[100:]),
            5,
            500,
        )
    )
    neighbors_by_location = {(row["lat"], row["lon"]): row["neighbors"] for row in rows}
    assert len(neighbors_by_location) == len(rows)
    for origin in points[:300]:
        expected = sorted(
            distances[origin["id"], target]
            for target in targets
            if distances[origin["id"], target] <= 500
        )[:5]
        neighbors = neighbors_by_location.get((origin["lat"], origin["lon"]), [])
        assert [neighbor["distance_m"] for neighbor in neighbors] == pytest.approx(
            expected
        )
        assert len({neighbor["id"] for neighbor in neighbors}) == len(expected)
        assert all(
            math.isclose(
                distances[origin["id"], neighbor["id"]], neighbor["distance_m"]
            )
            for neighbor in neighbors
        )


@pytest.mark.parametrize(("leaf_points", "fan_out"), [(6, 3), (64, 8)])
def test_dbscan_matches_brute_force(spark, points, monkeypatch, leaf_points, fan_out):
    monkeypatch.setattr(spatial, "LEAF_POINTS", leaf_points)
    monkeypatch.setattr(spatial, "FAN_OUT", fan_out)
    is_neighbor = pairwise_distances(points) <= 150
    is_core = is_neighbor.sum(axis=1) > 4
    labels, previous_labels = np.where(is_core, np.arange(len(points)), np.inf), None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(is_neighbor & is_core, labels, np.inf).min(axis=1),
            labels,
        )
    expected = [
        (
            {"id": point_id, "role": "isolated", "cluster_id": None}
            if np.isinf(label)
            else {
                "id": point_id,
                "role": "core" if is_core[point_id] else "border",
                "cluster_id": int(label),
            }
        )
        for point_id, label in enumerate(labels)
    ]
    assert {row["role"] for row in expected} == {"core", "border", "isolated"}
    assert_same_rows(
        spatial.dbscan(create_inferred_df(spark, points), 150, 4), expected
    )
