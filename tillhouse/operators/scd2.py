"""SCD Type 2 history: one row per version of a key, valid from `valid_from` (inclusive) to `valid_to` (exclusive).

A version with a null `valid_to` is open. A null key is treated like any other key value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lag,
    lead,
    lit,
    md5,
    struct,
    when,
)

from tillhouse.functions.clock import format_utc_timestamp
from tillhouse.operators.joins import null_safe_join
from tillhouse.session import materialize

# When versions overlap, the one that sorts last by these columns takes precedence.
PRECEDENCE = ("valid_from", "scd_id")

# Reasons a run can reject a key.
CONFLICTING_ROWS = "conflicting_rows"
NOT_AFTER_OPEN_VERSION = "not_after_open_version"


@dataclass(frozen=True)
class HistoryMerge:
    """Result of a merge: the full updated history, and the key, `run_at` and `reason` of each rejection."""

    history: DataFrame
    rejected: DataFrame


def is_open() -> Column:
    """Return a predicate that is true for versions with a null `valid_to`."""
    return col("valid_to").isNull()


def open_versions(current_df: DataFrame, key: str, opened_at: Column) -> DataFrame:
    """Convert each row into an open version whose `scd_id` is the MD5 of ``<key>|<UTC time>``."""
    hash_input = concat(
        coalesce(col(key).cast("string"), lit("")),
        lit("|"),
        format_utc_timestamp(opened_at),
    )
    return current_df.withColumns(
        {
            "scd_id": md5(hash_input),
            "updated_at": opened_at,
            "valid_from": opened_at,
            "valid_to": lit(None).cast("timestamp"),
        }
    )


def latest_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the latest version of each key by `valid_from`, breaking ties by the greatest `scd_id`."""
    other_cols = [
        name for name in versions.columns if name != key and name not in PRECEDENCE
    ]
    latest_df = versions.groupBy(key).agg(
        F.max(struct(*PRECEDENCE, *other_cols)).alias("_latest")
    )
    return latest_df.select(key, "_latest.*").select(versions.columns)


def latest_open_versions(
    history: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the key and `columns` of each key's open version, using the latest if there are several."""
    open_df = history.where(is_open()).select(key, *PRECEDENCE, *columns)
    return latest_versions(open_df, key).select(key, *columns)


def detect_changes(
    current_df: DataFrame, history: DataFrame, key: str, check_cols: Sequence[str]
) -> DataFrame:
    """Compare each key with its open version and set `change` to conflict, new, missing, changed or unchanged.

    The structs `old` and `new` contain `check_cols` from the latest open version and from the current row, or
    null if there is none. A conflict is a key whose current rows differ from each other; its `new` is null.
    """
    target_df = latest_open_versions(history, key, check_cols).select(
        key, struct(*check_cols).alias("old")
    )
    source_df = _collapse_with_conflict_flag(current_df, [key]).select(
        key, "conflict", _checked_columns_struct(check_cols).alias("new")
    )
    combined_df = (
        source_df.unionByName(target_df, allowMissingColumns=True)
        .groupBy(key)
        .agg(*(F.max(name).alias(name) for name in ("conflict", "old", "new")))
    )
    conflict = col("conflict")
    old = col("old")
    new = col("new")
    change_type = (
        when(conflict, "conflict")
        .when(old.isNull(), "new")
        .when(new.isNull(), "missing")
        .when(old != new, "changed")
        .otherwise("unchanged")
    )
    return combined_df.select(
        key, change_type.alias("change"), old, when(~conflict, new).alias("new")
    )


def merge_extracts(
    history: DataFrame,
    extracts: DataFrame,
    key: str,
    check_cols: Sequence[str],
    time_col: str,
) -> HistoryMerge:
    """Merge full extracts into the history, as if running once per `time_col` value in chronological order.

    A run closes the open versions that differ from the key's source row in any of `check_cols`, and opens a new
    version if none remains open. It skips keys that are missing from the extract, have conflicting rows, or have
    an open version starting at or after the run, so reruns are idempotent.

    After a key's first accepted run, all its open versions match that run's row, so later runs only need to be
    compared with each other. Any number of extracts therefore takes a single pass over the history.
    """
    open_df = history.where(is_open())
    runs = materialize(
        _select_relevant_runs(open_df, extracts, key, check_cols, time_col),
        "history-runs",
    )
    changes = runs.where(col("reason").isNull())

    first_runs = changes.where("is_first").select(
        key, "checked", "run_at", "next_change_at"
    )
    is_unchanged = struct(*check_cols) == col("checked")
    updates = null_safe_join(open_df, first_runs, [key], "left").withColumn(
        "valid_to", when(is_unchanged, col("next_change_at")).otherwise(col("run_at"))
    )

    existing_df = open_df.select(
        key, struct(*check_cols).alias("checked"), lit(True).alias("is_first")
    ).distinct()
    unmatched_df = null_safe_join(
        changes, existing_df, [key, "checked", "is_first"], "left_anti"
    )
    inserts = open_versions(
        unmatched_df.select(key, "row.*", "run_at", "next_change_at"),
        key,
        col("run_at"),
    )
    inserts = inserts.withColumn("valid_to", col("next_change_at"))

    columns = history.columns
    return HistoryMerge(
        history=history.where(~is_open())
        .union(updates.select(columns))
        .union(inserts.select(columns)),
        rejected=runs.where(col("reason").isNotNull()).select(key, "run_at", "reason"),
    )


def _collapse_with_conflict_flag(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group, with non-key columns in the struct `row` and `conflict` set if its rows differ."""
    row = struct(*(name for name in df.columns if name not in keys))
    return df.groupBy(*keys).agg(
        F.min(row).alias("row"), (F.min(row) != F.max(row)).alias("conflict")
    )


def _checked_columns_struct(check_cols: Sequence[str]) -> Column:
    return struct(*(col("row")[name].alias(name) for name in check_cols))


def _select_relevant_runs(
    open_df: DataFrame,
    extracts: DataFrame,
    key: str,
    check_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Return each key's rejected runs, its first accepted run, and later runs that change any of `check_cols`."""
    source_df = _collapse_with_conflict_flag(
        extracts.withColumnRenamed(time_col, "run_at"), [key, "run_at"]
    )
    latest_open_df = open_df.groupBy(key).agg(F.max("valid_from").alias("open_since"))
    reason = when(col("conflict"), CONFLICTING_ROWS).when(
        col("open_since") >= col("run_at"), NOT_AFTER_OPEN_VERSION
    )
    labelled_df = null_safe_join(source_df, latest_open_df, [key], "left").select(
        key,
        "run_at",
        "row",
        _checked_columns_struct(check_cols).alias("checked"),
        reason.alias("reason"),
    )

    # Each key has one row per run at this point, regardless of duplicates in the extracts.
    run_window = Window.partitionBy(key, "reason").orderBy("run_at")
    previous = lag("checked").over(run_window)
    return (
        labelled_df.withColumns(
            {
                "is_first": previous.isNull(),
                "differs": ~previous.eqNullSafe(col("checked")),
            }
        )
        .where(col("differs") | col("reason").isNotNull())
        .withColumn("next_change_at", lead("run_at").over(run_window))
        .drop("differs")
    )
