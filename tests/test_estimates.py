"""Test sketch-based estimates against exact results."""

import math
from collections import Counter

from tests.support.plain_listings import group_by, sighting
from tests.support.tables import rows_of
from venuemill.queries import analytics, analytics_sql
from venuemill.reports import estimates


def test_distinct_counts_are_within_five_percent(tables):
    raw_rows = tables["raw_listings"]
    rows_by_period = group_by(
        raw_rows,
        lambda row: str(row["scraped_at"].date()) if row["scraped_at"] else "unknown",
    ) | {"all": raw_rows}
    result = tables.result(analytics.approx_distinct_listings)
    assert sorted(row["period"] for row in result) == sorted(rows_by_period)
    for row in result:
        listing_keys = set(map(sighting, rows_by_period[row["period"]]))
        assert row["row_count"] == len(rows_by_period[row["period"]])
        for column, exact_count in (
            ("approx_listings", len(listing_keys)),
            ("approx_names", len({name for name, _ in listing_keys})),
        ):
            assert abs(row[column] - exact_count) <= max(0.05 * exact_count, 3)


def assert_frequent_names(result: list[dict], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {name for name, count in exact_counts.items() if count >= 0.005 * total} <= {
        row["restaurant_name"] for row in result
    }
    for row in result:
        assert row["total_rows"] == total
        assert exact_counts[row["restaurant_name"]] >= 0.0025 * total
        assert abs(
            row["approx_count"] - exact_counts[row["restaurant_name"]]
        ) <= math.ceil(0.001 * total)


def test_frequent_names(tables):
    exact_counts = Counter(
        row["restaurant_name"]
        for row in tables["raw_listings"]
        if row["restaurant_name"] is not None
    )
    assert_frequent_names(tables.result(analytics.approx_frequent_names), exact_counts)


def test_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "concat('Café ', if(id % 2 = 0, id, -floor(pow(id % 5001, 0.5)))) AS restaurant_name"
    raw_df = spark.range(200_000, numPartitions=4).selectExpr(name_expr)
    exact_counts = Counter(row["restaurant_name"] for row in rows_of(raw_df))
    result = rows_of(estimates.estimate_frequent_names(raw_df))
    assert result
    assert_frequent_names(result, exact_counts)


def test_review_quantile_rank_error_is_within_half_a_percent(tables):
    reviewed_rows = [
        row
        for row in tables.sql(analytics_sql.RESTAURANTS_TYPED)
        if row["review_count"] is not None
    ]
    rows_by_category = group_by(
        reviewed_rows, lambda row: row["restaurant_category"] or ""
    )
    result = tables.result(analytics.approx_review_quantiles)
    assert sorted(row["category"] for row in result) == sorted(rows_by_category)
    for row in result:
        values = sorted(
            restaurant["review_count"]
            for restaurant in rows_by_category[row["category"]]
        )
        assert row["restaurant_count"] == len(values)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = math.floor((quantile - 0.005) * len(values))
            max_rank = math.ceil((quantile + 0.005) * len(values))
            assert row[column] in values[max(min_rank, 1) - 1 : max_rank]
