"""File formats: Parquet between jobs, CSV for interchange."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import ArrayType, StructType

from venuemill.schemas import OPTION_COLUMNS, TEXT, build_table_schema


def display_name(column: str) -> str:
    """Return a column's CSV header name. Option columns are named after their source sections on the place page."""
    words = column.replace("_", " ")
    if column in OPTION_COLUMNS:
        return words.capitalize()
    return " ".join(
        {"id": "ID", "of": "of"}.get(word, word.capitalize()) for word in words.split()
    )


def column_name(display: str) -> str:
    """Convert a CSV header name to a column name. This is the inverse of ``display_name``."""
    return display.lower().replace(" ", "_")


class ParquetFormat:
    # Keys that small batches look up in large tables. With thousands of lookups, the false positive rate must be low.
    PROBED_COLUMNS = ("address", "cleaned_address", "lookup_url")
    BLOOM_FILTERS = {
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 2**22,
    } | {
        f"parquet.bloom.filter.{option}#{column}": value
        for column in PROBED_COLUMNS
        for option, value in {"enabled": True, "fpp": 1e-5}.items()
    }

    def write(self, df: DataFrame, path: str) -> None:
        df.write.options(**self.BLOOM_FILTERS).parquet(path)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths)


class CsvFormat:
    """UTF-8 CSV with display names as headers and arrays as JSON. Null and empty strings both read back as empty."""

    DIALECT = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    # Multiline CSV files are not splittable, so keep each file small enough for a single task.
    RECORDS_PER_FILE = 250_000

    def write(self, df: DataFrame, path: str) -> None:
        select_exprs = [
            f"{'to_json' if isinstance(field.dataType, ArrayType) else 'string'}(`{field.name}`)"
            f" AS `{display_name(field.name)}`"
            for field in df.schema
        ]
        writer = df.selectExpr(*select_exprs).write.option(
            "maxRecordsPerFile", self.RECORDS_PER_FILE
        )
        writer.csv(path, quoteAll=True, lineSep="\n", **self.DIALECT)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        string_schema = build_table_schema(**dict.fromkeys(schema.names, TEXT))
        raw_df = spark.read.csv(
            list(paths), string_schema, multiLine=True, lineSep="\n", **self.DIALECT
        )
        typed_columns = {
            field.name: (
                from_json(field.name, field.dataType)
                if isinstance(field.dataType, ArrayType)
                else col(field.name).try_cast(field.dataType)
            )
            for field in schema
            if field.dataType != TEXT
        }
        return raw_df.withColumns(typed_columns).fillna("")


PARQUET, CSV = ParquetFormat(), CsvFormat()
