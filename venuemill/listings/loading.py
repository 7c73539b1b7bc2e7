"""Build and apply upserts to the restaurants table from the enhanced log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    desc,
    expr,
    lit,
    struct,
    when,
)

from venuemill.functions.text import NOT_AVAILABLE, is_non_empty
from venuemill.operators.grouping import keep_first
from venuemill.operators.joins import lookup_join
from venuemill.operators.ordering import fill_missing_ids
from venuemill.schemas import BUSINESS_COLUMNS, RESTAURANT_KEY, TABLES, TEXT_COLUMNS

_IDENTITY_COLUMNS = ("id", "created_at", "updated_at")
_VALUE_COLUMNS = tuple(name for name in BUSINESS_COLUMNS if name not in RESTAURANT_KEY)


class KeyConstraintError(ValueError):
    """Raised when a restaurant key (name and cleaned address) is incomplete or duplicated."""


def _nullify_missing_text(name: str) -> Column:
    """A text as the table holds it: null if it is blank or ``Not available``, otherwise untouched."""
    return expr(
        rf"if(`{name}` <> '{NOT_AVAILABLE}' AND `{name}` RLIKE r'(?U)\S', `{name}`, NULL)"
    )


def nullify_missing_texts(df: DataFrame) -> DataFrame:
    """Replace missing text values with null in the output of ``get_valid_rows``.

    Key columns are already valid and are left untouched, which preserves the partitioning.
    """
    return df.withColumns(
        {
            name: _nullify_missing_text(name)
            for name in TEXT_COLUMNS
            if name not in RESTAURANT_KEY
        }
    )


def _reject_reason() -> Column:
    return (
        when(~is_non_empty("restaurant_name"), "no_name")
        .when(_nullify_missing_text("restaurant_name").isNull(), "blank_name")
        .when(_nullify_missing_text("cleaned_address").isNull(), "no_cleaned_address")
    )


def get_rejected_rows(log: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with all of their columns and a rejection ``reason``.

    Rows with no name are dropped without failing the load. Any other rejected row violates the table's constraints and
    is flagged ``fails_run``, because it fails its run in a strict load.
    """
    rejected = log.withColumn("reason", _reject_reason()).filter("reason IS NOT NULL")
    return rejected.withColumn("fails_run", F.col("reason") != "no_name")


def get_valid_rows(log: DataFrame) -> DataFrame:
    return log.filter(_reject_reason().isNull())


def get_latest_rows(log: DataFrame, order_by: Sequence[str] = ("log_id",)) -> DataFrame:
    """Return the latest valid row for each restaurant, with missing text values set to null."""
    return nullify_missing_texts(
        keep_first(
            get_valid_rows(log), RESTAURANT_KEY, [desc(name) for name in order_by]
        )
    )


def validate_runs(log: DataFrame) -> DataFrame:
    """Return each enhancement run's row count, constraint violation count, and whether a strict load commits it."""
    run_stats = log.groupBy("run_id").agg(
        count("*").alias("row_count"),
        count_if(_reject_reason() != "no_name").alias("violations"),
    )
    return run_stats.withColumn(
        "verdict", when(F.col("violations") == 0, "committed").otherwise("rolled_back")
    )


def get_committed_rows(log: DataFrame, run_results: DataFrame) -> DataFrame:
    return lookup_join(
        log,
        run_results.filter("verdict = 'rolled_back'"),
        ["run_id"],
        "left_anti",
        salt_by="log_id",
    )


def build_overwrite_changes(
    latest: DataFrame, target: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add the matching target row's id, timestamps and ``extra_columns`` to the output of ``get_latest_rows``.

    The added columns are null for new restaurants.
    """
    return latest.join(
        target.select(*RESTAURANT_KEY, *_IDENTITY_COLUMNS, *extra_columns),
        list(RESTAURANT_KEY),
        "left",
    )


def _join_stored_values(source: DataFrame, target: DataFrame) -> DataFrame:
    return build_overwrite_changes(
        source, target.withColumn("stored", struct(*_VALUE_COLUMNS)), "stored"
    )


def build_merge_changes(
    log: DataFrame, target: DataFrame, load_time: datetime
) -> DataFrame:
    """Return new or changed restaurants, using each column's latest non-null log value or else its stored value."""
    last_non_null = [
        expr(f"max_by({name}, nvl2({name}, log_id, NULL)) AS {name}")
        for name in _VALUE_COLUMNS
    ]
    source = (
        nullify_missing_texts(get_valid_rows(log))
        .groupBy(*RESTAURANT_KEY)
        .agg(*last_non_null)
    )
    merged = _join_stored_values(source, target).withColumns(
        {name: expr(f"coalesce({name}, stored.{name})") for name in _VALUE_COLUMNS}
    )
    changed = merged.filter(f"NOT stored <=> struct({', '.join(_VALUE_COLUMNS)})").drop(
        "stored"
    )
    return changed.withColumn("updated_at", lit(load_time))


def build_partial_changes(
    records: DataFrame, target: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Build partial upserts from valid records. Each, in ``order_by`` order, overwrites only its ``file_columns``."""
    sort_key = f"struct({', '.join(order_by)})"
    # Wrap each value in a struct to distinguish an explicit null from a column that no record provides.
    agg_exprs = [
        expr(
            f"max_by(struct({col} AS value), if(array_contains(file_columns, '{col}'), {sort_key}, NULL)) AS {col}"
        )
        for col in _VALUE_COLUMNS
    ]
    latest = (
        nullify_missing_texts(get_valid_rows(records))
        .groupBy(*RESTAURANT_KEY)
        .agg(*agg_exprs)
    )
    merged_values = {
        col: expr(f"nvl2({col}, {col}.value, stored.{col})") for col in _VALUE_COLUMNS
    }
    return _join_stored_values(latest, target).withColumns(merged_values).drop("stored")


def assign_surrogate_keys(
    changes: DataFrame, max_id: int, load_time: datetime
) -> DataFrame:
    """Assign ids above ``max_id`` to new restaurants, and fill null timestamps with ``load_time``."""
    timestamps = {
        name: coalesce(name, lit(load_time)) for name in ("created_at", "updated_at")
    }
    return fill_missing_ids(changes, "id", RESTAURANT_KEY, after=max_id).withColumns(
        timestamps
    )


def apply_changes_with_actions(
    target: DataFrame,
    changes: DataFrame,
    max_id: int,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``changes`` into ``target``, setting each row's ``action`` to ``inserted``, ``updated`` or ``kept``.

    ``extra_columns`` are passed through from ``changes`` and are null for ``kept`` rows.
    """
    columns = TABLES["restaurants"].names
    unchanged = target.join(changes.select("id"), "id", "left_anti").selectExpr(
        *columns, "'kept' AS action"
    )
    changed = changes.selectExpr(
        *columns, f"if(id > {max_id}, 'inserted', 'updated') AS action", *extra_columns
    )
    return unchanged.unionByName(changed, allowMissingColumns=True)


def build_change_report(log: DataFrame, target: DataFrame) -> DataFrame:
    """Build a dry-run report of the columns that a load would change or set to null for each restaurant in ``log``."""

    def list_columns_where(predicate_template: str) -> Column:
        exprs = ", ".join(
            f"if({predicate_template.format(name)}, '{name}', NULL)"
            for name in sorted(_VALUE_COLUMNS)
        )
        return expr(f"if(id IS NULL, '', concat_ws(',', {exprs}))")

    diff = _join_stored_values(
        get_latest_rows(log), keep_first(target, RESTAURANT_KEY, ["id"])
    ).withColumns(
        {
            "changed_columns": list_columns_where("NOT {0} <=> stored.{0}"),
            "erased_columns": list_columns_where(
                "{0} IS NULL AND stored.{0} IS NOT NULL"
            ),
        }
    )
    change = expr(
        "CASE WHEN id IS NULL THEN 'insert' WHEN changed_columns <> '' THEN 'update' ELSE 'unchanged' END"
    )
    return diff.select(
        *RESTAURANT_KEY,
        "log_id",
        "id",
        change.alias("change"),
        "changed_columns",
        "erased_columns",
    )


def check_key_constraints(restaurants: DataFrame) -> None:
    """Raise ``KeyConstraintError`` unless name and cleaned address are non-null and form a unique key."""
    key_counts = restaurants.groupBy(*RESTAURANT_KEY).count()
    if violation_count := key_counts.filter(
        "count > 1 OR restaurant_name IS NULL OR cleaned_address IS NULL"
    ).count():
        raise KeyConstraintError(
            f"{violation_count} restaurant keys are incomplete or occur more than once."
        )
