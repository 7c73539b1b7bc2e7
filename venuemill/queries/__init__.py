"""Every job and report, exposed as a function ``(spark, folder) -> DataFrame`` over a folder of tables.

The input folder is never modified: jobs write to their own scratch folder, and results are read back from there.
Queries that can be expressed in SQL have a DuckDB equivalent in the matching module with the ``_sql`` suffix.
"""

from datetime import UTC, datetime

# Fixed run timestamp that keeps query results reproducible.
AS_OF_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)
