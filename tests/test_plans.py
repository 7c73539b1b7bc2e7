"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql.functions import col

from venuemill.extract import archives, articles, places
from venuemill.listings import dedupe, loading
from venuemill.listings.addresses import standardize_addresses
from venuemill.listings.collecting import VISIT_ORDER, get_visited_articles
from venuemill.listings.enhancing import extract_details_by_url, build_fetch_queue
from venuemill.operators import balance
from venuemill.queries import AS_OF_TIMESTAMP, analytics, cleaning
from venuemill.queries import places as place_queries
from venuemill.session import session_settings
from venuemill.sources.warehouse import read_table


@pytest.fixture
def folder(spark, data_root, monkeypatch):
    """Yield the sample data directory, with queries planned as if the tables were large."""
    monkeypatch.setattr(balance, "_SPREAD_BYTES_PER_CORE", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield str(data_root / "sf0.001")


@pytest.fixture
def table(spark, folder):
    return lambda name: read_table(spark, folder, name)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_zip_filter_does_not_reparse_addresses(table, plan_of):
    parsed_df = standardize_addresses(table("raw_listings"))
    assert plan_of(parsed_df.filter("zip <> ''")).count("regexp_") == plan_of(
        parsed_df
    ).count("regexp_")


def test_pages_are_parsed_once_and_before_any_shuffle(table, plan_of):
    for df in (
        archives.extract_entry_links(table("archive_pages")),
        articles.sound_cards(articles.with_cards(table("article_pages"))),
        places.options(table("place_pages")),
    ):
        downstream_plan, upstream_plan = plan_of(df).split("ArrowEvalPython")
        assert "Exchange" not in upstream_plan
        assert "html#" not in downstream_plan


def test_place_details_need_no_shuffle(table, plan_of):
    assert "Exchange" not in plan_of(places.with_details(table("place_pages")))


def test_deduplication_applies_window_group_limit_before_each_shuffle(table, plan_of):
    plan = plan_of(dedupe.select_survivors(table("cleaned_listings"), ["row_id"]))
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan))
        == 3
    )
    assert "restaurant_description" not in plan


def test_find_new_records_shuffles_each_side_once(table, plan_of):
    assert (
        plan_of(
            dedupe.find_new_records(
                table("cleaned_listings"), table("raw_listings"), ["row_id"]
            )
        ).count("Exchange")
        == 2
    )


def test_html_column_is_never_shuffled(table, plan_of):
    links_df = table("raw_listings").selectExpr(
        "source_url AS article_url", *[f"1 AS {name}" for name in VISIT_ORDER]
    )
    for df in (
        extract_details_by_url(table("place_pages"), table("cleaned_listings")),
        build_fetch_queue(table("cleaned_listings"), table("place_pages")),
        get_visited_articles(links_df, table("article_pages")),
    ):
        exchanges = re.findall(r"\) Exchange\nInput .*", plan_of(df, "formatted"))
        assert exchanges and not any("html#" in exchange for exchange in exchanges)


def test_small_listing_batch_prefilters_pages_before_parsing(spark, table, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = plan_of(
            extract_details_by_url(
                table("place_pages"), table("cleaned_listings").limit(5)
            )
        )
    assert re.search("BroadcastHashJoin.*LeftSemi", plan.split("ArrowEvalPython")[1])


def test_load_shuffles_updated_rows_once(table, plan_of):
    changes_df = loading.build_overwrite_changes(
        loading.get_latest_rows(table("enhanced_listings")), table("restaurants")
    )
    update_plan, _ = re.split(
        r"\n   \+- ",
        plan_of(loading.assign_surrogate_keys(changes_df, 0, AS_OF_TIMESTAMP)),
    )
    assert update_plan.count("Exchange") == update_plan.count("FileScan") == 2


def test_load_prunes_target_columns_to_keys_and_timestamps(table, plan_of):
    changes_df = loading.build_overwrite_changes(
        loading.get_latest_rows(table("enhanced_listings")), table("restaurants")
    )
    (read_schema,) = re.findall(
        "ReadSchema: struct<(id:.*)>", plan_of(changes_df, "formatted")
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "id",
        "created_at",
        "updated_at",
        "restaurant_name",
        "cleaned_address",
    ]


def test_filters_are_pushed_down_to_scan(table, plan_of):
    assert "LessThan(http_status,400)" in plan_of(
        archives.extract_entry_links(table("archive_pages")), "formatted"
    )
    filtered_df = standardize_addresses(table("raw_listings")).filter(
        col("listing_id") > 100
    )
    assert "GreaterThan(listing_id,100)" in plan_of(filtered_df, "formatted")


@pytest.mark.parametrize(
    "query",
    [
        analytics.nearby_restaurants,
        analytics.option_prevalence,
        analytics.top_rated_by_city,
        cleaning.address_validation,
        cleaning.fill_missing_city,
        cleaning.listing_dedupe_audit,
        place_queries.stage_reconciliation,
    ],
)
def test_query_does_not_force_broadcast_cartesian_join_or_single_partition(
    spark, folder, plan_of, query
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", plan_of(query(spark, folder))
    )
