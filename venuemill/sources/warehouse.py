"""Access to tables by name, reading from a source folder and writing to a target folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from venuemill.schemas import TABLE_KEYS, TABLES, LINEAGE_COLUMNS
from venuemill.sources.changes import ChangeFeed
from venuemill.sources.dataset import Dataset, create_empty_df
from venuemill.sources.formats import CSV
from venuemill.sources.storage import Location


class MissingTableError(FileNotFoundError):
    """A required table does not exist."""


class Warehouse:
    """The catalog of tables available to a job.

    A table is the dataset ``<folder>/<name>`` or the plain Parquet file or folder ``<folder>/<name>.parquet``. The
    target folder takes precedence over the source folder, and the source folder is read-only unless it is also the
    target.
    """

    def __init__(self, spark: SparkSession, source: str, target: str | None = None):
        self.spark = spark
        self.source = source
        self.target = target or source

    def _at(self, location: str, name: str) -> Dataset:
        return Dataset(
            self.spark,
            location,
            TABLES[name],
            TABLE_KEYS.get(name, ()),
            LINEAGE_COLUMNS.get(name, {}),
        )

    def find(self, name: str) -> Dataset | None:
        locations = dict.fromkeys(
            [
                f"{self.target}/{name}",
                f"{self.source}/{name}",
                f"{self.source}/{name}.parquet",
            ]
        )
        return next(
            filter(
                Dataset.exists, (self._at(location, name) for location in locations)
            ),
            None,
        )

    def read(self, name: str) -> DataFrame:
        if (table := self.find(name)) is None:
            raise MissingTableError(f"There is no table {name} in {self.source}.")
        return table.read()

    def read_or_empty(self, name: str) -> DataFrame:
        table = self.find(name)
        return table.read() if table else create_empty_df(self.spark, TABLES[name])

    def feed(self, name: str, checkpoint_dir: str) -> ChangeFeed:
        """Return a source table's change feed for the stream checkpointed in ``checkpoint_dir``."""
        return ChangeFeed(self._at(f"{self.source}/{name}", name), checkpoint_dir)

    def writable(self, name: str, *, inherit: bool = True) -> Dataset:
        """Return the table in the target folder. With ``inherit``, a new table is forked from the source table."""
        target_table = self._at(f"{self.target}/{name}", name)
        existing = (self if inherit else Warehouse(self.spark, self.target)).find(name)
        return (
            existing.fork(target_table.location)
            if existing and existing.location != target_table.location
            else target_table
        )

    def output(self, name: str, schema: StructType) -> Dataset:
        """Return a dataset in the target folder that no other job reads, such as a report or a quarantine table."""
        return Dataset(self.spark, f"{self.target}/{name}", schema.toNullable())

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output dataset with ``df`` and read it back."""
        return self.output(name, df.schema).overwrite(df)

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Replace ``<target>/<name>`` with a plain folder of CSV files containing ``df``, and read it back.

        The files are staged first, so a failed export leaves the previous one in place. Like any superseded version,
        the previous export is retained: it is moved to ``<target>/_exports``.
        """
        export_dir = Location(self.spark, f"{self.target}/{name}")
        staging_dir = Location(
            self.spark, f"{self.target}/_exports/{name}.{uuid.uuid4().hex[:12]}"
        )
        CSV.write(df, (staging_dir / "new").uri)
        if export_dir.exists():
            export_dir.rename(staging_dir / "superseded")
        (staging_dir / "new").rename(export_dir)
        return CSV.read(self.spark, [export_dir.uri], df.schema.toNullable())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a table in ``folder`` using its declared schema."""
    return Warehouse(spark, folder).read(name)
