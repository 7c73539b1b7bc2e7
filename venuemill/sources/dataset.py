"""Versioned tables with atomic commits on top of plain files.

Each write is staged in a new folder under ``<location>/_data`` and becomes visible only once a commit marker of the
same name exists under ``<location>/_published``. A failed write therefore leaves the previous version readable, a job
can overwrite the table it is reading, and nothing is ever deleted. Each location supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, regexp_extract
from pyspark.sql.types import DataType, StructType

from venuemill.jvm import estimated_bytes, observed_values
from venuemill.operators.grouping import keep_first
from venuemill.operators.joins import (
    MIN_PROBED_BYTES,
    lookup_join,
    prefilter_by_batch_keys,
)
from venuemill.schemas import extend_schema
from venuemill.session import limit_arrow_batch_size
from venuemill.sources.formats import PARQUET, CsvFormat, ParquetFormat
from venuemill.sources.storage import Location

# Batch kinds: a full snapshot, a pointer to another dataset's rows, appended rows, or rows upserted by key.
FULL = "full"
FORK = "fork"
APPEND = "append"
UPSERT = "upsert"
# Upserts are merged on read. The table is compacted once there are more than this many and they are larger than the
# base data, so compaction never costs much more than the upserts did.
MAX_PENDING_UPSERTS = 8
# Above this many folders, small ones are compacted so that they don't accumulate in a long-running stream.
MAX_FOLDERS = 1000
_ROW_COUNT = "_row_count"
_COMPACTION = "compaction"
_COMPACTION_FROM_PREFIX = f"{_COMPACTION}_from-"


class Batch(NamedTuple):
    """Metadata for one published write."""

    version: int
    kind: str
    label: str
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.version:08d}.{self.kind}.{self.label}.{self.attempt}"

    @property
    def is_compaction(self) -> bool:
        """Whether this write only rewrote existing rows, without changing the table's contents."""
        return self.label.startswith(_COMPACTION)

    @classmethod
    def named(cls, name: str) -> Batch:
        version, kind, rest = name.split(".", 2)
        return cls(int(version), kind, *rest.rsplit(".", 1))


class ConcurrentWriteError(RuntimeError):
    """Another job published to the dataset while this one was writing."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True)
class Dataset:
    """A versioned table. Plain files written directly to its location by external tools are version 0.

    Writes take an optional ``label`` as an idempotency key. A label is published at most once, so a restarted job or a
    replayed micro-batch can retry without duplicating rows. Writes return the published rows, read back from storage.

    ``trace_columns`` record row lineage. They are stored if present in the input, and are null otherwise.
    """

    spark: SparkSession
    location: str
    schema: StructType
    key: Sequence[str] = ()
    trace_columns: Mapping[str, DataType] = field(default_factory=dict)
    file_format: ParquetFormat | CsvFormat = PARQUET
    with_plain_files: bool = True

    @property
    def traced(self) -> Dataset:
        """The same table with its lineage columns included in the schema."""
        return replace(
            self,
            schema=extend_schema(self.schema, **self.trace_columns),
            trace_columns={},
        )

    def history(self) -> list[Batch]:
        return sorted(map(Batch.named, (self._root / "_published").names()))

    def version(self) -> int:
        return max((batch.version for batch in self.history()), default=0)

    def exists(self) -> bool:
        return self._root.exists() and (self._root.holds_data() or self.version() > 0)

    def plain_location(self, version: int) -> str | None:
        """Return the absolute location of a version's underlying plain files, or None after an overwrite."""
        first_batch = next(iter(self._live(version)), None)
        if first_batch and first_batch.kind == FORK:
            origin, forked_version = self._origin(first_batch)
            return origin.plain_location(forked_version)
        return (
            None if first_batch and first_batch.kind == FULL else self._root.absolute()
        )

    def folders(self) -> list[str]:
        """Return the data folders of the current version."""
        return [self._folder(batch).uri for batch in self._live()]

    def superseded_folders(self) -> list[str]:
        """Return the data folders used only by earlier versions, or orphaned by a superseded write attempt."""
        active_batches = set(self._live())
        version = self.version()
        stored_batches = sorted(map(Batch.named, (self._root / "_data").names()))
        return [
            self._folder(batch).uri
            for batch in stored_batches
            if batch.version <= version and batch not in active_batches
        ]

    def next_label(self, prefix: str) -> str:
        """Return the next unpublished ``<prefix>-N`` label. It is stable across retries until a run commits."""
        return f"{prefix}-{1 + sum(batch.label.startswith(f'{prefix}-') for batch in self.history())}"

    def read(
        self, version: int | None = None, *, about: DataFrame | None = None
    ) -> DataFrame:
        """Read a version, by default the current one. A missing dataset reads as empty.

        ``about`` is a best-effort filter: rows that don't match it may be skipped. Upserts must not change its columns.
        """
        base_df, upserts_df = (
            (
                df
                if df is None or about is None
                else prefilter_by_batch_keys(df, about, about.columns)
            )
            for df in self._parts(version)
        )
        if upserts_df is None:
            return base_df
        latest_df = keep_first(upserts_df, self.key, [desc("_version")]).drop(
            "_version"
        )
        return lookup_join(
            base_df, upserts_df.select(*self.key), self.key, "left_anti"
        ).union(latest_df)

    def rows_of(self, batches: Sequence[Batch]) -> DataFrame:
        return self.file_format.read(
            self.spark, [self._folder(batch).uri for batch in batches], self.schema
        )

    def rows_written(self, label: str | None = None) -> int:
        """Return the row count of the write with this label, or by default of the latest non-compaction write.

        The count is recorded at write time. The files are scanned only if it is missing.
        """
        batches = [
            batch
            for batch in self.history()
            if (batch.label == label if label else not batch.is_compaction)
        ]
        count_file = self._folder(batches[-1]) / _ROW_COUNT
        count_text = count_file.read_text() if count_file.exists() else ""
        return int(count_text) if count_text else self.rows_of(batches[-1:]).count()

    def highest(self, column: str) -> int:
        """Return the maximum of an ID column, including rows replaced by upserts, or 0 if no value is positive."""
        return self.highest_of(column)[0]

    def highest_of(self, *columns: str) -> list[int]:
        """Return the maximum of each column, as defined by ``highest``.

        A large table is scanned only for values above those of its latest write, so Parquet min/max statistics can
        skip row groups without reading them.
        """

        def get_max_values(lower_bounds: Sequence[int], df: DataFrame) -> list[int]:
            exceeds_bound = reduce(
                or_,
                (col(column) > bound for column, bound in zip(columns, lower_bounds)),
            )
            max_values = df.filter(exceeds_bound).agg(*map(F.max, columns)).first()
            return [
                max(value or 0, bound) for value, bound in zip(max_values, lower_bounds)
            ]

        dfs, lower_bounds = [df for df in self._parts() if df is not None], [0] * len(
            columns
        )
        if sum(map(estimated_bytes, dfs)) >= MIN_PROBED_BYTES:
            if latest_batches := [
                batch for batch in self._live() if batch.kind != FORK
            ][-1:]:
                lower_bounds = get_max_values(
                    lower_bounds, self.rows_of(latest_batches)
                )
        return get_max_values(
            lower_bounds, reduce(DataFrame.union, [df.select(*columns) for df in dfs])
        )

    def create(self) -> None:
        """Publish an empty table with the declared schema if the table does not exist."""
        if not self.exists():
            self.append(create_empty_df(self.spark, self.schema))

    def fork(self, location: str) -> Dataset:
        """Create a shallow clone of the current version at ``location``. Source data is never copied or modified."""
        fork = replace(self, location=location)
        batch = fork._next_batch(FORK, None)
        origin = {"location": self._root.absolute(), "version": self.version()}
        (fork._folder(batch) / "origin.json").create_file(json.dumps(origin))
        fork._publish(batch)
        return fork

    def overwrite(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._write(FULL, df, label)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df``, leaving existing rows unchanged."""
        return self._write(APPEND, df, label)

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        if not self.key:
            raise ValueError(f"{self.location} has no key to upsert by.")
        return self._write(UPSERT, df, label)

    def compact(self) -> DataFrame:
        """Rewrite the current rows into a single folder that any Parquet or CSV reader can read directly."""
        return self.overwrite(self.traced.read(), self.next_label(_COMPACTION))

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.location)

    def _folder(self, batch: Batch) -> Location:
        return self._root / "_data" / batch.name

    def _origin(self, fork_batch: Batch) -> tuple[Dataset, int]:
        origin = json.loads((self._folder(fork_batch) / "origin.json").read_text())
        return replace(self, location=origin["location"]), origin["version"]

    def _versioned(self, batches: Sequence[Batch]) -> DataFrame:
        version_from_path = regexp_extract(
            "_metadata.file_path", r".*/_data/([0-9]+)", 1
        ).cast("int")
        return self.rows_of(batches).withColumn("_version", version_from_path)

    def _live(self, version: int | None = None) -> list[Batch]:
        active_batches = []
        for batch in self.history():
            if version is not None and batch.version > version:
                break
            if batch.kind in (FULL, FORK):
                active_batches = []
            elif batch.label.startswith(_COMPACTION_FROM_PREFIX):
                from_version = int(batch.label.split("-")[1])
                active_batches = [
                    prev
                    for prev in active_batches
                    if prev.kind != batch.kind or prev.version < from_version
                ]
            active_batches.append(batch)
        return active_batches

    def _parts(self, version: int | None = None) -> tuple[DataFrame, DataFrame | None]:
        """Return a version's base rows, and its upserted rows with their ``_version`` (None if it has no upserts)."""
        active_batches = self._live(version)
        base_dfs = []
        upserts_df = None
        first_kind = active_batches[0].kind if active_batches else None
        if first_kind == FORK:
            origin, forked_version = self._origin(active_batches[0])
            base_dfs.append(origin.read(forked_version))
        elif first_kind != FULL and self.with_plain_files and self._root.holds_data():
            plain_df = self.file_format.read(self.spark, [self.location], self.schema)
            base_dfs.append(
                plain_df
                if plain_df.columns == self.schema.names
                else plain_df.select(*self.schema.names)
            )
        if base_batches := [
            batch for batch in active_batches if batch.kind in (FULL, APPEND)
        ]:
            base_dfs.append(self.rows_of(base_batches))
        if upsert_batches := [
            batch for batch in active_batches if batch.kind == UPSERT
        ]:
            upserts_df = self._versioned(upsert_batches)
        return (
            reduce(DataFrame.union, base_dfs)
            if base_dfs
            else create_empty_df(self.spark, self.schema)
        ), upserts_df

    def _next_batch(self, kind: str, label: str | None) -> Batch:
        return Batch(self.version() + 1, kind, label or "", uuid.uuid4().hex[:12])

    def _write(self, kind: str, df: DataFrame, label: str | None) -> DataFrame:
        batch = (
            next((batch for batch in self.history() if batch.label == label), None)
            if label
            else None
        )
        if batch is None:
            batch = self._stage(self._next_batch(kind, label), df)
            self._publish(batch)
            if kind != FULL and not batch.is_compaction:
                self._tidy(kind)
        return self.traced.rows_of([batch])

    def _stage(self, batch: Batch, df: DataFrame) -> Batch:
        """Write a batch's files, or reuse those of an earlier attempt that finished writing but did not commit."""
        for staged in map(
            Batch.named, (self._root / "_data").names() if batch.label else []
        ):
            if (
                staged._replace(attempt=batch.attempt) == batch
                and (self._folder(staged) / "_SUCCESS").exists()
            ):
                return staged
        input_columns = df.columns
        schema = extend_schema(
            self.schema,
            **{
                name: dtype
                for name, dtype in self.trace_columns.items()
                if name in input_columns
            },
        )
        folder = self._folder(batch)
        observation = Observation()
        conformed_df = df.selectExpr(*schema.names).to(schema)
        with limit_arrow_batch_size(df.sparkSession):
            self.file_format.write(
                conformed_df.observe(observation, count("*").alias("rows")), folder.uri
            )
        if metrics := observed_values(observation):
            (folder / _ROW_COUNT).create_file(str(metrics["rows"]))
        return batch

    def _tidy(self, kind: str) -> None:
        active_batches = self._live()
        if sum(batch.kind == UPSERT for batch in active_batches) > MAX_PENDING_UPSERTS:
            base_bytes, upsert_bytes = map(estimated_bytes, self._parts())
            if upsert_bytes > base_bytes:
                self.compact()
                return
        if (
            len(
                same_kind_batches := [
                    batch for batch in active_batches if batch.kind == kind
                ]
            )
            > MAX_FOLDERS
        ):
            self._merge_small(same_kind_batches)

    def _merge_small(self, batches: list[Batch]) -> None:
        """Compact batches of the same kind into one, skipping leading batches larger than all later ones combined."""
        sizes = [self._folder(batch).size() for batch in batches]
        start = next(
            (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        small_batches = batches[start:]
        kind = batches[0].kind
        df = self.traced._versioned(small_batches)
        df = keep_first(df, self.key, [desc("_version")]) if kind == UPSERT else df
        self._write(
            kind,
            df,
            f"{_COMPACTION_FROM_PREFIX}{small_batches[0].version}-{small_batches[-1].version}",
        )

    def _publish(self, batch: Batch) -> None:
        if self.version() >= batch.version:
            raise ConcurrentWriteError(
                f"{self.location} changed while version {batch.version} was being written."
            )
        (self._root / "_published" / batch.name).create_file(str(batch.version))
