"""Helpers for writing, reading and comparing small tables as lists of dicts."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from venuemill.operators.balance import MAX_GROUP_ROWS_KEY
from venuemill.schemas import TABLES

CLUSTER_LIKE_CONF = {
    MAX_GROUP_ROWS_KEY: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after 2024-12-01 00:00 UTC."""
    return datetime(2024, 12, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the named table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def create_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


class Tables:
    """Access a folder of Parquet tables as rows (``tables["raw_listings"]``), via DuckDB, or via library queries."""

    def __init__(self, spark, folder: Path | str):
        self.spark = spark
        self.folder = str(folder)
        self._finished = {}

    def run_together(self, queries) -> None:
        """Run queries concurrently and cache the results for their tests. Serial runs would leave most cores idle."""
        with ThreadPoolExecutor(6) as pool:
            futures = {query: pool.submit(self.result, query) for query in queries}
        self._finished = futures

    def result(self, query) -> list[dict]:
        return (
            self._finished[query].result()
            if query in self._finished
            else rows_of(query(self.spark, self.folder))
        )

    def __getitem__(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as conn:
            for path in Path(self.folder).glob("*.parquet"):
                conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
            result = conn.sql(statement)
            columns = result.columns
            return [dict(zip(columns, values)) for values in result.fetchall()]


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def _row_sort_key(row: dict) -> str:
    def normalize_value(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).isoformat()
        return float if isinstance(value, float) else value

    return repr({name: normalize_value(value) for name, value in sorted(row.items())})


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point rounding."""
    actual = rows_of(actual) if isinstance(actual, DataFrame) else actual
    actual_counts = Counter(map(_row_sort_key, actual))
    expected_counts = Counter(map(_row_sort_key, expected))
    extra = sorted(actual_counts - expected_counts)
    missing = sorted(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{len(extra)} unexpected: {extra[:2]}\n{len(missing)} lacking: {missing[:2]}"
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        for name, value in row.items():
            if isinstance(value, float):
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-7
                ), (name, row, expected_row)
