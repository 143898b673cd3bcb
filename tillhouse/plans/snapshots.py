"""Maintain the SCD Type 2 user history tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.clock import instant
from tillhouse.operators import scd2
from tillhouse.operators.joins import null_safe_join
from tillhouse.plans.models import current_users
from tillhouse.plans.settings import USER_SEGMENTS, UserSnapshot
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import materialize

log = logging.getLogger(__name__)


def merge_users(
    history: DataFrame, extracts: DataFrame, snapshot: UserSnapshot = USER_SEGMENTS
) -> scd2.HistoryMerge:
    """Merge user extracts into the history and return the result without writing it."""
    return scd2.merge_extracts(
        history, extracts, snapshot.key, snapshot.checked, "extracted_at"
    )


def apply_extracts(
    warehouse: Warehouse, extracts: DataFrame, snapshot: UserSnapshot = USER_SEGMENTS
) -> int:
    """Merge user extracts into a history table, excluding erased users, and return its new row count.

    Rejected keys are written to the snapshot's rejections table with the run timestamp and the reason.
    The history is replaced atomically at the end, so a failure leaves the previous version intact.
    """
    history_table = warehouse.history(snapshot.name)
    if warehouse.erased_users.exists():
        extracts = extracts.join(warehouse.erased_users.read(), "user_key", "left_anti")
    merge_result = merge_users(history_table.read(), extracts, snapshot)
    _record_rejections(warehouse, snapshot, merge_result.rejected)
    return history_table.replace(merge_result.history)


def snapshot_users(
    warehouse: Warehouse,
    events: DataFrame,
    run_at: datetime,
    snapshot: UserSnapshot = USER_SEGMENTS,
) -> int:
    """Snapshot the users in `events` as of `run_at` and return the history table's new row count.

    On a rerun, users that match a version already opened at `run_at` are not recorded as rejections.
    """
    history_table = warehouse.history(snapshot.name)
    users = current_users(events)
    if snapshot.key == "user_key" and not history_table.exists():
        return history_table.replace(
            scd2.open_versions(users, snapshot.key, instant(run_at))
        )
    # Materialize first: in a single plan Spark would skip the cheap user aggregation and sort all events for the merge.
    users = materialize(users, "users")
    history = history_table.read()
    merge_result = merge_users(
        history, users.withColumn("extracted_at", instant(run_at)), snapshot
    )
    opened_this_run = history.where(
        scd2.is_open() & (history["valid_from"] == instant(run_at))
    )
    already_applied = null_safe_join(
        users, opened_this_run, [snapshot.key, *snapshot.checked], "left_semi"
    )
    _record_rejections(
        warehouse, snapshot, merge_result.rejected, except_for=already_applied
    )
    return history_table.replace(merge_result.history)


def _record_rejections(
    warehouse: Warehouse,
    snapshot: UserSnapshot,
    rejected_df: DataFrame,
    except_for: DataFrame | None = None,
) -> None:
    """Append rejections that have not been recorded yet, excluding the keys in `except_for`."""
    if rejected_df.isEmpty():
        return
    if except_for is not None:
        rejected_df = null_safe_join(
            rejected_df, except_for, [snapshot.key], "left_anti"
        )
    table = warehouse.rejections(snapshot.name, snapshot.key)
    if appended_count := table.append(
        null_safe_join(rejected_df, table.read(), [snapshot.key, "run_at"], "left_anti")
    ):
        log.warning(
            "%d keys of %s were left alone; see %s",
            appended_count,
            snapshot.name,
            table.folder.path,
        )
