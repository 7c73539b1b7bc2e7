"""Test queries that have a SQL equivalent against the result of running that SQL in DuckDB."""

import pytest

from tests.support.plain_listings import mask_new_ids
from tests.support.tables import assert_same_rows
from venuemill.queries import (
    crawl,
    loading,
    loading_sql,
    streams,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            loading.load_restaurants,
            loading_sql.LOADED_TABLE_WITHOUT_NEW_IDS,
            id="overwrite",
        ),
        pytest.param(
            streams.stream_load_restaurants,
            loading_sql.LOADED_TABLE_WITHOUT_NEW_IDS,
            id="stream",
        ),
        pytest.param(
            loading.load_runs_all_or_nothing,
            loading_sql.STRICTLY_LOADED_TABLE_WITHOUT_NEW_IDS,
            id="strict",
        ),
        pytest.param(
            loading.load_keep_known_values,
            loading_sql.MERGED_TABLE_WITHOUT_NEW_IDS,
            id="keep-known",
        ),
    ],
)
def test_load_matches_reference_sql_and_assigns_new_ids(tables, query, statement):
    actual = tables.result(query)
    assert_same_rows(mask_new_ids(actual, tables["restaurants"]), tables.sql(statement))


def test_initial_load_ignores_existing_table(tables):
    actual = tables.result(loading.restaurant_table_first_load)
    assert_same_rows(
        mask_new_ids(actual, []),
        tables.sql(loading_sql.FIRST_LOADED_TABLE_WITHOUT_NEW_IDS),
    )
