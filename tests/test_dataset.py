"""Test that dataset writes are atomic, idempotent per label, and never modify existing files."""

import csv
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit, raise_error, when

from tests.support.tables import assert_same_rows
from venuemill.jvm import observed_values
from venuemill.listings.dedupe import find_new_records
from venuemill.operators import joins
from venuemill.schemas import ID, INTERCHANGE_COLUMNS, TEXT, build_table_schema
from venuemill.session import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    session_settings,
)
from venuemill.sources import dataset as dataset_module
from venuemill.sources.dataset import ConcurrentWriteError, Dataset, create_empty_df
from venuemill.sources.formats import CSV, ParquetFormat, column_name

SCHEMA = build_table_schema(key=ID, value=TEXT)


@pytest.fixture
def table(spark, tmp_path) -> Dataset:
    return Dataset(spark, str(tmp_path / "table"), SCHEMA, key=["key"])


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {str(list(values.items()))[1:-1]} AS rows(key, value)"
    )


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_missing_dataset_reads_as_empty_and_can_be_created(table):
    assert not table.exists()
    assert table.read().schema == SCHEMA
    assert table.highest("key") == 0
    table.create()
    assert table.exists()
    assert table.spark.read.parquet(*table.folders()).schema == SCHEMA


def test_append_upsert_and_overwrite_create_readable_versions(table, rows):
    table.append(rows({1: "a", 2: "b"}))
    table.create()
    table.upsert(rows({2: "c", 3: "d"}))
    table.append(rows({4: "e"}))
    table.upsert(rows({3: "f"}))
    table.overwrite(table.read().filter("key > 2"))
    assert collect_sorted_rows(table.read(2)) == [(1, "a"), (2, "c"), (3, "d")]
    assert collect_sorted_rows(table.read(4)) == [
        (1, "a"),
        (2, "c"),
        (3, "f"),
        (4, "e"),
    ]
    assert collect_sorted_rows(table.read()) == [(3, "f"), (4, "e")]


def test_many_upserts_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(dataset_module, "MAX_PENDING_UPSERTS", 2)
    for key in range(3):
        table.upsert(rows({key: "own", 9: f"last {key}"}))
    assert len(table.folders()) == 1
    assert table.history()[-1].is_compaction
    assert collect_sorted_rows(table.spark.read.parquet(*table.folders())) == [
        (0, "own"),
        (1, "own"),
        (2, "own"),
        (9, "last 2"),
    ]


def test_many_appends_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(dataset_module, "MAX_FOLDERS", 2)
    for key in range(4):
        table.append(rows({key: "a"}))
    assert len(table.folders()) == 2
    assert collect_sorted_rows(table.read()) == [(key, "a") for key in range(4)]


def test_small_upserts_do_not_rewrite_a_large_table(spark, table, rows, monkeypatch):
    monkeypatch.setattr(dataset_module, "MAX_PENDING_UPSERTS", 0)
    table.append(spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value"))
    table.upsert(rows({1: "new"}))
    assert len(table.folders()) == 2


def test_compacting_small_writes_does_not_rewrite_large_folder(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(dataset_module, "MAX_FOLDERS", 2)
    table.append(
        spark.range(10, 5000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    (large_folder,) = table.folders()
    for key in range(3):
        table.append(rows({key: "a"}))
        table.upsert(rows({0: f"last {key}"}))
    assert table.folders()[0] == large_folder and len(table.folders()) == 3
    assert collect_sorted_rows(table.read().filter("key < 10")) == [
        (0, "last 2"),
        (1, "a"),
        (2, "a"),
    ]
    assert sorted(table.folders() + table.superseded_folders()) == sorted(
        map(str, Path(large_folder).parent.iterdir())
    )


def test_small_batch_prunes_large_table_scan_by_key(spark, tmp_path, monkeypatch):
    for module in (joins, dataset_module):
        monkeypatch.setattr(module, "MIN_PROBED_BYTES", 0)
    history = Dataset(
        spark, str(tmp_path), build_table_schema("restaurant_name", "address", id=ID)
    )
    columns = ("id", "'Ash' AS restaurant_name", "md5(string(id)) AS address")
    history.append(spark.range(40_000, numPartitions=8).selectExpr(*columns))
    history.append(spark.range(-9, 0).selectExpr(*columns))
    assert history.highest("id") == 39_999
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        new_df = find_new_records(
            spark.range(39_990, 40_030).selectExpr(*columns), history.read(), ["id"]
        )
        assert len(new_df.collect()) == 30
    leaves = new_df._jdf.queryExecution().executedPlan().collectLeaves()
    (scan,) = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    assert scan.metrics().apply("numOutputRows").value() <= 5000


def test_trace_columns_are_optional_and_survive_compaction(table, rows):
    table = replace(table, trace_columns={"origin": TEXT})
    table.append(rows({1: "a"}))
    table.upsert(rows({2: "b"}).withColumn("origin", lit("crawl")))
    table.compact()
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted_rows(table.traced.read()) == [
        (1, "a", None),
        (2, "b", "crawl"),
    ]


def test_failed_write_preserves_previous_version(table, rows):
    table.overwrite(rows({1: "a", 2: "b"}))
    failing_df = table.read().withColumn(
        "value", when(col("key") == 2, raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(failing_df)
    table.append(rows({3: "c"}))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (3, "c")]


def test_labeled_write_is_idempotent_after_compaction(table, rows):
    assert table.next_label("run") == "run-1"
    table.append(rows({1: "a"}), "run-1")
    table.compact()
    assert collect_sorted_rows(table.append(rows({1: "again"}), "run-1")) == [(1, "a")]
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert table.next_label("run") == "run-2"


def test_concurrent_write_conflict_rejects_later_commit(table, rows):
    class ConflictingParquetFormat(ParquetFormat):
        def write(self, df, folder):
            super().write(df, folder)
            table.append(rows({1: "faster"}))

    with pytest.raises(ConcurrentWriteError):
        Dataset(
            table.spark, table.location, SCHEMA, file_format=ConflictingParquetFormat()
        ).append(rows({2: "slower"}))
    assert collect_sorted_rows(table.read()) == [(1, "faster")]


def test_existing_parquet_files_are_included_and_forks_are_isolated(
    table, rows, tmp_path
):
    rows({1: "plain"}).to(SCHEMA).write.parquet(table.location)
    table.append(rows({2: "appended"}))
    fork = table.fork(str(tmp_path / "fork"))
    fork.upsert(rows({1: "forked"}))
    table.append(rows({3: "later"}))
    assert collect_sorted_rows(fork.read()) == [(1, "forked"), (2, "appended")]
    assert collect_sorted_rows(table.read()) == [
        (1, "plain"),
        (2, "appended"),
        (3, "later"),
    ]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    # Synthetic strings that CSV writers and readers often corrupt.
    texts = [
        "a\r\nb",
        "\r",
        "\n",
        " x ",
        '"',
        '""',
        'a\\"b',
        "\\",
        "#c",
        "NA",
        "null",
        "007",
        "\0z",
        "a,b",
        "",
        None,
    ]
    source_df = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    result_df = Dataset(spark, str(tmp_path), SCHEMA, file_format=CSV).overwrite(
        source_df
    )
    assert_same_rows(
        result_df, [{"key": key, "value": text or ""} for key, text in enumerate(texts)]
    )


def test_csv_appends_each_have_a_header_and_are_read_together(spark, tmp_path, rows):
    table = Dataset(spark, str(tmp_path), SCHEMA, file_format=CSV)
    table.create()
    for key in (1, 2):
        table.append(rows({key: "a"}))
    assert {file.read_text().splitlines()[0] for file in tmp_path.rglob("*.csv")} == {
        '"Key","Value"'
    }
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "a")]


def test_empty_csv_has_header_with_display_names(spark, tmp_path):
    schema = build_table_schema(*INTERCHANGE_COLUMNS)
    Dataset(spark, str(tmp_path), schema, file_format=CSV).overwrite(
        create_empty_df(spark, schema)
    )
    (file,) = tmp_path.rglob("*.csv")
    (header,) = csv.reader(file.read_text().splitlines())
    assert tuple(map(column_name, header)) == INTERCHANGE_COLUMNS
    assert {
        "Restaurant Name",
        "Venue ID",
        "Number of Reviews",
        "Service options",
        "Doesnt Offer",
    } <= set(header)


def test_scratch_scope_removes_only_its_own_folders(spark):
    def get_data_folder(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_folder = get_data_folder(materialize(spark.range(3)))
    with scratch_scope():
        scoped_folder = get_data_folder(materialize(spark.range(3)))
        assert scoped_folder.exists()
    assert outer_folder.exists()
    assert not scoped_folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_rows_written_does_not_trigger_spark_job(spark, tmp_path):
    table = Dataset(
        spark, str(tmp_path / "numbers"), spark.range(1).schema.toNullable()
    )
    table.create()
    assert table.rows_written() == 0
    table.append(spark.range(5), "first")
    table.append(spark.range(3).orderBy("id", ascending=False))
    table.append(spark.range(9), "first")
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    assert (table.rows_written(), table.rows_written("first")) == (3, 5)
    assert max(get_job_ids()) == last_job_id


def test_write_succeeds_when_row_count_observation_times_out(
    spark, tmp_path, monkeypatch
):
    pending_observation = Observation()
    spark.range(1).observe(pending_observation, count("*"))
    monkeypatch.setattr(
        "venuemill.sources.dataset.observed_values",
        lambda _: observed_values(pending_observation, 0.05),
    )
    table = Dataset(
        spark, str(tmp_path / "numbers"), spark.range(1).schema.toNullable()
    )
    table.append(spark.range(4))
    assert table.rows_written() == 4
