"""Streaming jobs produce the same final rows regardless of micro-batch boundaries, batch order and restarts."""

import os
import shutil
import threading
import time
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from tests.support.awkward import generate_edge_case_tables
from tests.support.plain_listings import mask_new_ids
from tests.support.stops import stop_at
from tests.support.tables import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    rows_of,
    write_tables,
)
from venuemill.plans import clean, collect
from venuemill.queries import AS_OF_TIMESTAMP, cleaning, places, streams
from venuemill.sources import dataset
from venuemill.sources.warehouse import Warehouse, read_table
from venuemill.streaming import listings, restaurants
from venuemill.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def append_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Add a Parquet file to a table, with a later modification time than the previously appended files."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"{file_index}.parquet"
    pq.write_table(create_arrow_table(table, rows), file_path)
    os.utime(file_path, (1e9 + file_index, 1e9 + file_index))


@pytest.mark.parametrize(
    ("job", "options", "table", "output", "kind"),
    [
        (listings.ingest_articles, {}, "article_pages", "raw_listings", "append"),
        (listings.pass_first_arrivals, {}, "raw_listings", "first_arrivals", "append"),
        (
            listings.clean_on_arrival,
            {"refill_seconds": 0},
            "raw_listings",
            "cleaned_listings",
            "append",
        ),
        (
            listings.watch_progress,
            {},
            "cleaned_listings",
            "cleaning_progress",
            "upsert",
        ),
        (
            restaurants.enhance_on_arrival,
            {},
            "cleaned_listings",
            "enhanced_listings",
            "append",
        ),
        (
            restaurants.track_place_details,
            {},
            "place_pages",
            "latest_place_details",
            "upsert",
        ),
        (
            restaurants.load_on_arrival,
            {"now": AS_OF_TIMESTAMP},
            "enhanced_listings",
            "restaurants",
            "upsert",
        ),
    ],
)
def test_output_is_independent_of_batching_and_restarts(
    spark, tmp_path, monkeypatch, job, options, table, output, kind
):
    monkeypatch.setattr(dataset, "MAX_PENDING_UPSERTS", 1)
    tables = generate_edge_case_tables()

    def collect_output_rows(result) -> list[dict]:
        rows = rows_of(result.rows)
        return (
            mask_new_ids(rows, tables["restaurants"])
            if output == "restaurants"
            else rows
        )

    expected = collect_output_rows(
        job(
            spark,
            write_tables(tmp_path / "whole", **tables),
            str(tmp_path / "once"),
            **options,
        )
    )

    rows = tables.pop(table)
    chunk_size = len(rows) // 3
    source = tmp_path / "source"
    job_args = (spark, write_tables(source, **tables), str(tmp_path / "target"))
    append_file(source, table, rows[:chunk_size])
    append_file(source, table, rows[chunk_size : 2 * chunk_size])
    for published in (False, True):
        with stop_at(output, kind, published=published):
            job(*job_args, pace=ONE_FILE_PER_BATCH, **options)
    job(*job_args, pace=ONE_FILE_PER_BATCH, **options)
    append_file(source, table, rows[2 * chunk_size :])
    assert_same_rows(
        collect_output_rows(job(*job_args, pace=ONE_FILE_PER_BATCH, **options)),
        expected,
    )


def listing(listing_id: int, address: str) -> dict:
    return {
        "listing_id": listing_id,
        "restaurant_name": f"Made-up diner {listing_id}",
        "address": address,
    }


def test_city_fill_is_reverted_when_conflicting_city_arrives(spark, tmp_path):
    def clean_and_get_city_fill() -> tuple:
        cleaned_df = listings.clean_on_arrival(spark, str(tmp_path)).rows
        return tuple(
            cleaned_df.filter("listing_id = 2").select("city", "city_filled").first()
        )

    append_file(
        tmp_path,
        "raw_listings",
        [listing(1, "1 Elm St, Troy, NY 12180"), listing(2, "2 Elm St, NY 12180")],
    )
    assert clean_and_get_city_fill() == ("Troy", True)
    append_file(tmp_path, "raw_listings", [listing(3, "3 Elm St, Utica, NY 12180")])
    assert clean_and_get_city_fill() == ("", False)


def test_chained_streams_preserve_restaurant_ids(spark, tmp_path):
    folder = write_tables(tmp_path, place_pages=[])
    ids_by_run = []
    for listing_id in (1, 2):
        append_file(
            tmp_path,
            "raw_listings",
            [listing(listing_id, f"{listing_id} Elm St, Troy, NY 12180")],
        )
        listings.clean_on_arrival(spark, folder)
        restaurants.enhance_on_arrival(spark, folder)
        ids_by_run.append(
            dict(
                restaurants.load_on_arrival(spark, folder)
                .rows.select("cleaned_address", "id")
                .collect()
            )
        )
    assert ids_by_run[0].items() < ids_by_run[1].items()
    assert ids_by_run[1]["2 Elm St"] > ids_by_run[1]["1 Elm St"] > 0


def test_upstream_failure_does_not_duplicate_downstream_rows(spark, tmp_path):
    folder = write_tables(
        tmp_path, place_pages=[], raw_listings=[listing(1, "1 Elm St, Troy, NY 12180")]
    )
    with stop_at("cleaned_listings", "append", published=False):
        listings.clean_on_arrival(spark, folder)
    listings.clean_on_arrival(spark, folder)
    assert restaurants.enhance_on_arrival(spark, folder).rows.count() == 1


def test_new_checkpoint_does_not_skip_batches(spark, tmp_path):
    old_target = tmp_path / "old"
    new_target = tmp_path / "new"
    append_file(tmp_path, "raw_listings", [listing(1, "1 Elm St")])
    listings.pass_first_arrivals(spark, str(tmp_path), str(old_target))
    shutil.copytree(old_target / "first_arrivals", new_target / "first_arrivals")
    append_file(tmp_path, "raw_listings", [listing(2, "2 Elm St")])
    assert (
        listings.pass_first_arrivals(spark, str(tmp_path), str(new_target)).rows.count()
        == 2
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    append_file(tmp_path, "raw_listings", [listing(1, "1 Elm St")])

    def stop_when_idle() -> None:
        while not spark.streams.active:
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        query.stop()

    threading.Thread(target=stop_when_idle, daemon=True).start()
    assert (
        listings.pass_first_arrivals(
            spark, str(tmp_path), pace=Pace(interval_seconds=0.2)
        ).rows.count()
        == 1
    )


def assert_cleaned_streams_match_batch(spark, folder: str) -> None:
    assert_same_rows(
        streams.stream_enhance_listings(spark, folder),
        rows_of(places.enhance_listings(spark, folder)),
    )
    progress = listings.watch_progress(spark, folder).rows.groupBy().sum().first()
    assert tuple(progress) == tuple(
        cleaning.cleaning_progress_report(spark, folder).first()
    )


def test_stream_reads_all_rows_of_forked_table(spark, tmp_path):
    target = str(tmp_path / "fork")
    assert collect.crawl(
        spark, write_tables(tmp_path / "source", **generate_edge_case_tables()), target
    ).counts["appended"]
    expected = rows_of(cleaning.listing_first_arrivals(spark, target).drop("arrivals"))
    assert_same_rows(streams.stream_first_arrivals(spark, target), expected)


def test_streams_read_refills_and_overwrites_but_ignore_failed_appends(spark, tmp_path):
    folder = write_tables(tmp_path, place_pages=[])
    append_file(tmp_path, "raw_listings", [listing(2, "2 Elm St, NY 12180")])
    listings.clean_on_arrival(spark, folder)
    assert listings.watch_progress(spark, folder).rows.first().missing_cities == 1
    append_file(
        tmp_path,
        "raw_listings",
        [listing(1, "1 Elm St, Troy, NY 12180"), listing(3, "3 Elm St, Troy")],
    )
    listings.clean_on_arrival(spark, folder)
    assert_cleaned_streams_match_batch(spark, folder)

    clean.clean(spark, folder, require_zip=False, now=AS_OF_TIMESTAMP)
    cleaned_table = Warehouse(spark, folder).writable("cleaned_listings")
    extra_df = create_df(
        spark, "cleaned_listings", [{"row_id": 9, "written_at": AS_OF_TIMESTAMP}]
    )
    with stop_at("cleaned_listings", "append", published=False):
        cleaned_table.append(extra_df)
    cleaned_table.append(extra_df)
    cleaned_table.compact()
    assert_cleaned_streams_match_batch(spark, folder)


def test_upserts_to_source_files_are_counted_once(spark, tmp_path):
    base_row = {"state": "NY", "zip": "12180", "written_at": AS_OF_TIMESTAMP}
    folder = write_tables(
        tmp_path,
        place_pages=[],
        cleaned_listings=[base_row | {"row_id": 1}, base_row | {"row_id": 2}],
    )
    listings.watch_progress(spark, folder)
    updates_df = create_df(
        spark, "cleaned_listings", [base_row | {"row_id": 1, "city": "Troy"}]
    )
    Warehouse(spark, folder).writable("cleaned_listings").upsert(updates_df)
    assert_cleaned_streams_match_batch(spark, folder)


@pytest.mark.parametrize("is_due_while_idle", [False, True])
def test_cities_are_refilled_while_idle_and_on_interruption(
    spark, tmp_path, monkeypatch, is_due_while_idle
):
    append_file(
        tmp_path,
        "raw_listings",
        [listing(1, "1 Elm St, Troy, NY 12180"), listing(2, "2 Elm St, NY 12180")],
    )
    fake_clock = SimpleNamespace(monotonic=lambda: 0)
    refilled_before_interrupt = []
    monkeypatch.setattr(listings, "time", fake_clock)

    def is_refilled() -> bool:
        return (
            read_table(spark, str(tmp_path), "cleaned_listings")
            .filter("city = ''")
            .isEmpty()
        )

    def interrupt_when_idle() -> None:
        while not spark.streams.active:
            time.sleep(0.1)
        spark.streams.active[0].processAllAvailable()
        fake_clock.monotonic, deadline = (
            lambda: listings.REFILL_SECONDS * is_due_while_idle,
            time.monotonic() + 60,
        )
        while is_due_while_idle and not is_refilled() and time.monotonic() < deadline:
            time.sleep(0.5)
        refilled_before_interrupt.append(is_refilled())

    def await_or_interrupt(query, timeout) -> bool:
        if refilled_before_interrupt:
            raise KeyboardInterrupt
        return original_await_termination(query, timeout)

    original_await_termination = StreamingQuery.awaitTermination
    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_or_interrupt)
    threading.Thread(target=interrupt_when_idle, daemon=True).start()
    with pytest.raises(KeyboardInterrupt):
        listings.clean_on_arrival(spark, str(tmp_path), pace=Pace(interval_seconds=0.2))
    assert refilled_before_interrupt == [is_due_while_idle] and is_refilled()
