"""Insert-if-absent loading: each event id is stored once (first write wins) and never updated.

Deduplication relies only on the target table, so duplicates are detected no matter how late they arrive,
even after a streaming checkpoint is lost.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.dedup import (
    first_write_wins,
    get_rows_to_insert,
    split_by_null_key,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schema import OFFER_ORDER
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.database import DatabaseEventTable
from tillhouse.sources.tables import StoredTable, new_load_id

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EventBatch:
    """A batch of `size` event rows. The `order` columns determine the first row for each event id."""

    load_id: str
    rows: DataFrame
    order: Sequence[str]
    size: int


@dataclass(frozen=True)
class LoadReport:
    """Input and inserted row counts for a load. Replaying a committed load id inserts nothing."""

    load_id: str
    offered: int
    inserted: int


# Called with a batch and the rows about to be inserted from it. A retry passes the same arguments again, so
# listeners must write under the batch's load id to stay idempotent.
LoadListener = Callable[[EventBatch, DataFrame], object]


class EventSink(Protocol):
    """A sink that stores each event id once."""

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this id has been committed."""

    def insert_if_absent(self, batch: EventBatch) -> int:
        """Atomically insert the first row for each new event id and return the inserted row count."""


@dataclass(frozen=True)
class TableSink:
    """A sink for a stored table. Rows with a null id are all inserted, or routed to `divert` if it is set.

    Ids in `retired_ids` are treated as already stored. Rows belonging to `erased_users` are neither stored nor
    diverted; if such a row is the first with its id, the id is retired as if the row had been stored and then erased.
    """

    table: StoredTable
    followers: Sequence[LoadListener] = ()
    divert: LoadListener | None = None
    retired_ids: StoredTable | None = None
    erased_users: StoredTable | None = None

    def has_load(self, load_id: str) -> bool:
        return self.table.has_load(load_id)

    def unseen(
        self, df: DataFrame, order_by: Sequence[str], max_rows: int
    ) -> DataFrame:
        """Return the first row for each id that is neither stored nor retired, plus all rows with a null id.

        `max_rows` is an upper bound on the row count of `df`.
        """
        df = df.select(
            *order_by,
            *(name for name in self.table.schema.names if name not in order_by),
        )
        tables = (self.table, self.retired_ids)
        existing_id_dfs = [
            table.read().select("event_id")
            for table in tables
            if table and table.exists()
        ]
        if not existing_id_dfs:
            return first_write_wins(df, "event_id", order_by)
        return get_rows_to_insert(
            df, reduce(DataFrame.union, existing_id_dfs), "event_id", order_by, max_rows
        )

    def insert_if_absent(self, batch: EventBatch) -> int:
        df, erased_df = batch.rows, None
        if self.erased_users and self.erased_users.exists():
            erased_df = self.erased_users.read()
        if self.divert:
            df, null_id_df = split_by_null_key(df, "event_id")
            self.divert(
                batch,
                (
                    null_id_df
                    if erased_df is None
                    else null_id_df.join(erased_df, "user_key", "left_anti")
                ),
            )
        new_df = self.unseen(df, batch.order, batch.size)
        if erased_df is None:
            return self._insert(batch, new_df)
        with cached(new_df):
            self.retired_ids.append(
                new_df.dropna(subset="event_id").join(
                    erased_df, "user_key", "left_semi"
                )
            )
            return self._insert(batch, new_df.join(erased_df, "user_key", "left_anti"))

    def _insert(self, batch: EventBatch, new_df: DataFrame) -> int:
        if not self.followers:
            return self.table.append(new_df, batch.load_id)

        # Append last, since it commits the batch. Until then, a retry computes the same rows to insert.
        with cached(new_df):
            run_concurrently(
                self.table.spark,
                (partial(listener, batch, new_df) for listener in self.followers),
            )
            return self.table.append(new_df, batch.load_id)


def warehouse_sink(
    warehouse: Warehouse,
    listeners: Sequence[LoadListener] = (),
    null_id_handler: LoadListener | None = None,
) -> TableSink:
    """Create a sink for the warehouse's raw table that excludes expired events and erased users."""
    return TableSink(
        warehouse.raw_events,
        listeners,
        null_id_handler,
        warehouse.retired_ids,
        warehouse.erased_users,
    )


@dataclass(frozen=True)
class DatabaseSink:
    """A sink for a database table that uses one transaction per batch."""

    table: DatabaseEventTable

    def has_load(self, load_id: str) -> bool:
        return self.table.has_load(load_id)

    def insert_if_absent(self, batch: EventBatch) -> int:
        self.table.create_if_absent()
        return self.table.insert_unseen(
            first_write_wins(batch.rows, "event_id", batch.order), batch.load_id
        )


def load_events(
    sink: EventSink,
    df: DataFrame,
    order_by: Sequence[str] = OFFER_ORDER,
    load_id: str | None = None,
) -> LoadReport:
    """Load `df` into `sink` as a single batch. An empty batch is a no-op and does not create the table.

    Rows with an event id are never duplicated. Retry a failed load with the same `load_id` to also avoid
    duplicating rows with a null id and anything the sink's listeners have already written.
    """
    batch = EventBatch(load_id or new_load_id(), df, order_by, df.count())
    inserted_count = (
        sink.insert_if_absent(batch)
        if batch.size and not sink.has_load(batch.load_id)
        else 0
    )
    log.info(
        "load %s: %d rows offered, %d inserted",
        batch.load_id,
        batch.size,
        inserted_count,
    )
    return LoadReport(batch.load_id, batch.size, inserted_count)


def load_batch_by_batch(
    sink: EventSink, batches_df: DataFrame, load_id: str | None = None
) -> list[LoadReport]:
    """Load each `batch_id` separately, in ascending order, so earlier batches stay committed if one fails."""
    prefix = load_id or new_load_id()
    batch_ids = sorted(batches_df.select("batch_id").distinct().collect())
    return [
        load_events(
            sink,
            batches_df.where(col("batch_id") == batch_id),
            OFFER_ORDER,
            f"{prefix}-{batch_id}",
        )
        for (batch_id,) in batch_ids
    ]
