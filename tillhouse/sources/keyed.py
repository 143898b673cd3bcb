"""A merge-on-read table that supports upserts by key without a full rewrite on every update."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tillhouse.operators.joins import semi_join
from tillhouse.schema import struct_of
from tillhouse.sources.tables import MAX_LOADS, StoredTable
from tillhouse.sources.views import View

_UPDATE, _UNDO = "update-", "undo-"


class KeyedTable:
    """A table with one row per key, stored as an append-only change log and resolved to each key's latest change.

    Minor compaction merges the delta files every `max_updates` updates. Major compaction merges them into the base
    data only once they reach half its size. The compacted base is sorted by `sort_by`, so lookups that filter on
    that column can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        view: View | None = None,
        max_updates: int = MAX_LOADS,
        sort_by: str | None = None,
    ):
        self.schema = schema
        self.keys = tuple(keys)
        self.view = view
        self.max_updates = max_updates
        self.sort_by = sort_by
        change_schema = struct_of(schema, update_no="integer", deleted="boolean")
        self.changes = StoredTable(spark, path, change_schema, max_loads=max_updates)
        window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY update_no DESC"
        self._is_current = f"row_number() OVER ({window_spec}) = 1 AND NOT deleted"

    def exists(self) -> bool:
        return self.changes.exists()

    def has_update(self, load_id: str) -> bool:
        """Return whether an update with this ID was committed and not rolled back."""
        commit_count, rollback_count = (
            self.changes.count_loads(prefix + load_id) for prefix in (_UPDATE, _UNDO)
        )
        return commit_count > rollback_count

    def last_update(self) -> str | None:
        """Return the load ID of the latest write if it was an `upsert` with an explicit ID, otherwise None."""
        loads = self.changes.loads()
        return (
            loads[-1].load_id.removeprefix(_UPDATE)
            if loads and loads[-1].load_id.startswith(_UPDATE)
            else None
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._current(lambda changes: changes)

    def lookup(
        self,
        keys_df: DataFrame,
        on: Sequence[str],
        max_keys: int,
        predicate: Column | bool = True,
    ) -> DataFrame:
        """Return current rows matching `keys_df`. The join columns `on` must be fixed-width and never updated.

        `predicate` is pushed down to the scan. If it matches one change to a key, it must match all later ones.
        """
        return self._current(
            lambda changes: semi_join(
                changes.where(lit(predicate)), keys_df, on, max_keys
            )
        )

    def upsert(
        self,
        df: DataFrame,
        load_id: str | None = None,
        deleted_keys: DataFrame | None = None,
    ) -> None:
        """Atomically upsert `df` and delete the disjoint `deleted_keys`. An already applied `load_id` is a no-op."""
        if load_id and self.has_update(load_id):
            return
        loads = self.changes.loads()
        if len(
            loads
        ) >= self.max_updates and 2 * self.changes.size() >= 3 * self.changes.folder.size(
            loads[0].folder
        ):
            self._fold(self.changes.read())
            loads = self.changes.loads()

        update_no = loads[-1].number if loads else 0
        changes = _with_change_metadata(df.select(*self.schema.names), update_no)
        if update_no and deleted_keys is not None:
            changes = changes.unionByName(
                _with_change_metadata(deleted_keys, update_no, deleted=True),
                allowMissingColumns=True,
            )
        self.changes.append(changes, _UPDATE + load_id if load_id else None, again=True)
        if not loads or self.changes.loads()[-1].version != loads[-1].version:
            self.publish()

    def undo_last_update(self) -> None:
        """Roll back the update identified by `last_update`, if any."""
        if load_id := self.last_update():
            prior_changes = self.changes.read().where(
                col("update_no") < self.changes.loads()[-1].number - 1
            )
            self._fold(prior_changes, _UNDO + load_id)

    def publish(self) -> None:
        """Create or replace the catalog view over the table's current rows, if a view is configured."""
        if self.view:
            flagged_sql = f"SELECT *, {self._is_current} AS is_current FROM ({self.changes.select_sql()})"
            self.view.publish(
                f"SELECT {', '.join(self.schema.names)} FROM ({flagged_sql}) WHERE is_current"
            )

    def _fold(self, changes: DataFrame, load_id: str | None = None) -> None:
        latest_df = self._newest(changes)
        self.changes.replace(
            _with_change_metadata(
                latest_df.sort(self.sort_by) if self.sort_by else latest_df, 0
            ),
            load_id,
        )
        self.publish()

    def _current(self, filter_changes: Callable[[DataFrame], DataFrame]) -> DataFrame:
        snapshot = self.changes.snapshot()
        changes = filter_changes(snapshot.rows)
        return (
            changes.select(*self.schema.names)
            if snapshot.position <= 1
            else self._newest(changes)
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        return (
            changes.withColumn("is_current", expr(self._is_current))
            .where("is_current")
            .select(*self.schema.names)
        )


def _with_change_metadata(
    df: DataFrame, update_no: int, deleted: bool = False
) -> DataFrame:
    return df.withColumns({"update_no": lit(update_no), "deleted": lit(deleted)})
