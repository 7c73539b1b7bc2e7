"""Table change feeds: an initial snapshot of the published version, followed by incremental changes.

Plain files from external tools are streamed as they arrive. For the jobs' own writes, only commit markers are streamed,
so a write enters the feed only once it is visible to readers of the table.
"""

from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from venuemill.operators.joins import prefilter_by_batch_keys, anti_join
from venuemill.sources.dataset import FORK, FULL, UPSERT, Dataset
from venuemill.sources.storage import Location

_VERSION_COLUMN = "_published_version"


class ChangeSet(NamedTuple):
    """The rows that one micro-batch adds to a table, and any rows that it removes or replaces."""

    added: DataFrame
    removed: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The net inserted and updated rows as of the end of the batch."""
        return (
            self.added if self.removed is None else self.added.exceptAll(self.removed)
        )


class ChangeFeed:
    """A per-checkpoint change feed for ``table``, whose plain files are in its folder or in ``<table>.parquet``."""

    def __init__(self, table: Dataset, checkpoint_dir: str):
        self._table = table
        start_version_file = Location(table.spark, checkpoint_dir) / "start_version"
        if not start_version_file.exists():
            start_version_file.create_file(str(table.version()))
        self._start = int(start_version_file.read_text())

    def stream(self, **options: int) -> DataFrame:
        """Return the stream whose micro-batches are passed to ``changes``. ``options`` limit the batch size."""
        spark = self._table.spark
        location = self._table.location
        markers = spark.readStream.options(**options).text(
            f"{location}/_published/[0-9]*"
        )
        markers = markers.select(col("value").cast("int").alias(_VERSION_COLUMN))
        if not self._has_own_plain_files(self._start):
            return markers.select(
                "*",
                *[lit(None).cast(f.dataType).alias(f.name) for f in self._table.schema],
            )
        folder, _, name = location.rpartition("/")
        reader = spark.readStream.options(**options).schema(self._table.schema)
        return reader.parquet(
            f"{folder}/{{{name}.parquet,{name}/*.parquet}}"
        ).unionByName(markers, True)

    def changes(self, batch_df: DataFrame, batch_id: int) -> ChangeSet:
        table = self._table
        added = [batch_df.filter(isnull(_VERSION_COLUMN)).drop(_VERSION_COLUMN)]
        removed = []
        if self._start and table.key:
            added[0] = anti_join(
                added[0],
                prefilter_by_batch_keys(
                    self._unstreamed(self._start), added[0], table.key
                ),
                table.key,
            )
        if self._start and batch_id == 0:
            added.append(self._unstreamed(self._start))

        new_commits = [
            commit
            for commit in table.history()
            if commit.version > self._start and not commit.is_compaction
        ]
        batch_versions = (
            {row[0] for row in batch_df.select(_VERSION_COLUMN).dropna().collect()}
            if new_commits
            else ()
        )
        for commit in (
            commit for commit in new_commits if commit.version in batch_versions
        ):
            added.append(
                self._unstreamed(commit.version)
                if commit.kind == FORK
                else table.rows_of([commit])
            )
            if commit.kind == FULL:
                removed.append(self._before(commit.version))
            elif commit.kind == UPSERT:
                keys = added[-1].select(*table.key)
                removed.append(
                    table.read(commit.version - 1, about=keys).join(
                        keys, list(table.key), "left_semi"
                    )
                )
        return ChangeSet(
            *(reduce(DataFrame.unionByName, dfs) for dfs in (added, removed) if dfs)
        )

    def _before(self, version: int) -> DataFrame:
        if (
            version == 1
            and not Location(self._table.spark, self._table.location).holds_data()
        ):
            return replace(
                self._table, location=f"{self._table.location}.parquet"
            ).read()
        return self._table.read(version - 1)

    def _has_own_plain_files(self, version: int) -> bool:
        table_uri = Location(self._table.spark, self._table.location).absolute()
        return self._table.plain_location(version) in (
            table_uri,
            f"{table_uri}.parquet",
        )

    def _unstreamed(self, version: int) -> DataFrame:
        """Read a version, excluding the rows delivered by the plain file stream."""
        return replace(
            self._table, with_plain_files=not self._has_own_plain_files(version)
        ).read(version)
