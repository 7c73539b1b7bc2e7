"""UTC timestamp conversions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_add, unix_seconds


def to_utc(timestamp: datetime | None) -> datetime:
    """Convert ``timestamp`` to UTC, or return the current time for ``None``. Naive datetimes are assumed to be UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _to_utc_ntz(timestamp: Column | str) -> Column:
    return timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def utc_date(timestamp: Column | str) -> Column:
    return _to_utc_ntz(timestamp).cast("date")


def format_utc(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    return _to_utc_ntz(timestamp).cast("string")
