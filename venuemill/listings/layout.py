"""Conform listings from any pipeline stage to a target schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from venuemill.schemas import TEXT


class UnknownColumnsError(ValueError):
    """Raised when a batch has columns that are not in the target schema."""


def conform_to_layout(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns in schema order, filling missing text columns with ``''`` and other missing columns with null.

    Unknown columns raise ``UnknownColumnsError`` rather than being dropped.
    """
    input_columns = set(df.columns)
    if unknown_columns := sorted(input_columns.difference(schema.names)):
        raise UnknownColumnsError(f"Unknown columns: {', '.join(unknown_columns)}")

    def default_column(field: StructField) -> Column:
        return (
            lit("" if field.dataType == TEXT else None)
            .cast(field.dataType)
            .alias(field.name)
        )

    return df.select(
        *[
            field.name if field.name in input_columns else default_column(field)
            for field in schema
        ]
    )
