"""Permanent erasure of user data from a warehouse. Stop the warehouse's loaders before running it."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.messages import decode_events_with_repairs
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.plans.settings import DEFAULT_SETTINGS, Settings
from tillhouse.plans.upkeep import retire_ids, rewrite
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.tables import StoredTable, new_load_id

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureReport:
    """Counts of rows `removed` per table folder, and the superseded `copies` that their owner must still delete."""

    removed: dict[str, int]
    copies: list[str]


def find_departed_users(history_df: DataFrame, extracts_df: DataFrame) -> DataFrame:
    """Return the `user_key` of each history row whose user is missing from the latest extract."""
    latest_df = extracts_df.where(
        col("extracted_at") == extracts_df.agg(F.max("extracted_at")).scalar()
    )
    return history_df.select("user_key").join(
        latest_df.select("user_key").distinct(), "user_key", "left_anti"
    )


def erase_users(
    warehouse: Warehouse,
    users_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    extra_tables: Iterable[StoredTable] = (),
) -> ErasureReport:
    """Delete all rows for the non-null `user_key`s in `users_df` and prevent loads and extracts from reinserting them.

    Covers the raw table, its mirror and quarantine tables, the fact table, the history tables in `settings` and their
    rejections, and any `extra_tables` with a `user_key`. Only the user keys and their event ids are retained, as
    tombstones. These are written first, and every run purges all users erased so far, so retrying an interrupted run
    is idempotent.

    Superseded table versions written through this `warehouse` instance are deleted. The library never deletes those
    from earlier runs, so erasure is only complete once the reported `copies` have been deleted.
    """
    keys_df = users_df.select("user_key").dropna().distinct()
    warehouse.erased_users.append(
        keys_df.join(warehouse.erased_users.read(), "user_key", "left_anti")
    )
    erased_df = warehouse.erased_users.read()
    erased_df = broadcast_if_small(erased_df, erased_df.count())
    events_df = warehouse.raw_events.read().join(erased_df, "user_key", "left_semi")
    retire_ids(warehouse, events_df, events_df.count())

    raw_tables = (
        warehouse.raw_events,
        warehouse.event_mirror,
        warehouse.quarantined_events,
    )
    targets = [
        (table, erased_df)
        for table in (
            *raw_tables,
            warehouse.quarantined_messages,
            warehouse.fact_events,
            *extra_tables,
        )
    ]
    for snapshot in settings.snapshots:
        history = warehouse.history(snapshot.name)
        snapshot_keys_df = (
            history.read().join(erased_df, "user_key", "left_semi").select(snapshot.key)
        )
        rejections = warehouse.rejections(snapshot.name, snapshot.key)
        targets += [
            (rejections, erased_df if snapshot.key == "user_key" else snapshot_keys_df),
            (history, erased_df),
        ]

    removed_counts, superseded_paths = {}, []
    for table, delete_keys_df in targets:
        if table.exists():
            name = table.folder.path.removeprefix(f"{warehouse.location}/")
            # Preserve the fact table's latest load id, which records its high-water mark.
            removed_counts[name] = _purge(
                table,
                delete_keys_df,
                None if table is warehouse.fact_events else new_load_id(),
            )
            log.info("%d rows erased from %s", removed_counts[name], name)
        table.discard_own_superseded()
        superseded_paths += table.superseded()
    return ErasureReport(removed_counts, superseded_paths)


def _purge(table: StoredTable, delete_keys_df: DataFrame, load_id: str | None) -> int:
    """Delete rows matching the single-column `delete_keys_df` and return their count. Skip the rewrite if none match."""
    loads, df = table.loads(), table.read()
    decoded_df = decode_events_with_repairs(df) if "payload" in df.columns else df
    retained_df = decoded_df.join(delete_keys_df, delete_keys_df.columns, "left_anti")
    total_count = df.count()
    retained_count = retained_df.count()
    if retained_count < total_count:
        rewrite(table, loads, retained_df, retained_count, load_id=load_id)
    return total_count - retained_count
