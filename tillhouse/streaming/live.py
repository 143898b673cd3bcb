"""Tables maintained incrementally during ingestion, with exact results even for late-arriving events.

Each is a listener on the raw table's sink, so it sees every event id once. State is kept in the table itself
rather than a state store: a watermark would drop late events, and without one a state store would keep every
session and cart on the executors indefinitely. Each batch looks up and upserts only the affected rows. Lookups
on time-based tables push a filter down to the scan, limiting it to the periods in which the batch has events.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.analytics.journeys import (
    USER_PRODUCT_KEYS,
    select_journey_events,
    with_next_purchase,
)
from tillhouse.analytics.sessions import SESSION_GAP_MS
from tillhouse.functions.clock import (
    DAY_MS,
    HOUR_MS,
    event_date,
    event_time,
    floor_div,
    hour_start,
)
from tillhouse.functions.events import filter_events_with_valid_time
from tillhouse.functions.measures import (
    ACTIVITY_COLUMNS,
    activity_aggregates,
    revenue,
    sum_columns,
)
from tillhouse.history.segments import with_reporting_segment
from tillhouse.operators.joins import null_safe_join, prefilter_for_join, semi_join
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.loading import EventBatch
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schema import CART, PURCHASE, VIEW, struct_of
from tillhouse.session import cached
from tillhouse.sources.tables import ParquetTable

_ACTIVITY_TYPES = {
    name: "double" if name == "revenue" else "long" for name in ACTIVITY_COLUMNS
}

# Maximum number of time ranges used to cover a batch; above this, the time buckets are widened.
MAX_PERIODS = 64


def find_active_periods(events: DataFrame) -> list[tuple[int, int]]:
    """Return up to `MAX_PERIODS` (min, max) `event_ts` ranges that cover all `events`, including late ones."""
    event_ts, bucket_ms = col("event_ts"), DAY_MS
    while True:
        periods = (
            events.groupBy(floor_div(event_ts, bucket_ms))
            .agg(F.min(event_ts), F.max(event_ts))
            .take(MAX_PERIODS + 1)
        )
        if len(periods) <= MAX_PERIODS:
            return sorted((min_ts, max_ts) for _, min_ts, max_ts in periods)
        bucket_ms *= 16


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


class LiveTable(ABC):
    """A keyed table in a warehouse's live namespace. Register it as a listener on a sink."""

    name: ClassVar[str]
    schema: ClassVar[StructType]
    keys: ClassVar[tuple[str, ...]]
    sort_by: ClassVar[str | None] = None

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.live_table(
            self.name, self.schema, self.keys, self.sort_by
        )

    def __call__(self, batch: EventBatch, inserted: DataFrame) -> None:
        self.undo_abandoned_update(batch.load_id)
        if not self.table.has_update(batch.load_id):
            self.add(inserted, batch.size, batch.load_id)

    def undo_abandoned_update(self, current_load_id: str | None = None) -> None:
        """Roll back the last update if its load never committed to the raw table and is not being retried."""
        last_load_id = self.table.last_update()
        if last_load_id not in (
            None,
            current_load_id,
        ) and not self.warehouse.raw_events.has_load(last_load_id):
            self.table.undo_last_update()

    def create_if_absent(self) -> None:
        """Backfill the table from the raw table, or just publish it if it already exists."""
        if self.table.exists():
            self.table.publish()
        else:
            raw_events = self.warehouse.raw_events.read()
            self.add(raw_events, raw_events.count(), None)

    @abstractmethod
    def add(self, events: DataFrame, max_rows: int, load_id: str | None) -> None:
        """Merge previously unprocessed `events` into the table. `max_rows` is an upper bound on their count."""

    def read(self) -> DataFrame:
        return self.table.read()


class SummedTable(LiveTable):
    """A live table whose non-key columns are additive measures. Its first key is a time period."""

    @abstractmethod
    def totals(self, events: DataFrame, max_rows: int) -> DataFrame:
        """Aggregate only the given events to the table's grain."""

    def add(self, events: DataFrame, max_rows: int, load_id: str | None) -> None:
        measures = sum_columns(
            *(name for name in self.schema.names if name not in self.keys)
        )
        with cached(self.totals(events, max_rows)) as batch_totals:
            period_rows = self.table.lookup(
                batch_totals, self.keys[:1], batch_totals.count()
            )
            existing = null_safe_join(
                period_rows, batch_totals.select(*self.keys), self.keys, "left_semi"
            )
            self.table.upsert(
                batch_totals.unionByName(existing).groupBy(*self.keys).agg(*measures),
                load_id,
            )


class HourlyKpis(SummedTable):
    """Event counts by type, and revenue, per hour of event time."""

    name = "hourly_kpis"
    schema = struct_of(hour_start="timestamp", **_ACTIVITY_TYPES)
    keys = ("hour_start",)

    def totals(self, events: DataFrame, max_rows: int) -> DataFrame:
        return (
            filter_events_with_valid_time(events)
            .groupBy(hour_start(col("event_ts")).alias("hour_start"))
            .agg(*activity_aggregates())
        )


class SegmentRevenue(SummedTable):
    """Purchases and revenue by date and point-in-time buyer segment, using the history available to each batch."""

    name = "segment_revenue"
    schema = struct_of(
        date_key="date", segment="string", purchases="long", revenue="double"
    )
    keys = ("date_key", "segment")

    def __init__(self, warehouse: Warehouse, history: ParquetTable | None = None):
        super().__init__(warehouse)
        self.history = history or warehouse.dim_user_snapshot

    def totals(self, events: DataFrame, max_rows: int) -> DataFrame:
        purchases = filter_events_with_valid_time(events, event_type=PURCHASE)
        buyer_history = prefilter_for_join(
            self.history.read(), purchases, "user_key", max_rows
        )
        return (
            with_reporting_segment(purchases, buyer_history)
            .groupBy(event_date().alias("date_key"), "segment")
            .agg(count("*").alias("purchases"), revenue())
        )


class WindowViews(SummedTable):
    """Views per product in one-hour windows sliding every 15 minutes, excluding views over an hour late."""

    name = "window_views"
    schema = struct_of(window_start="timestamp", product_key="long", views="long")
    keys = ("window_start", "product_key")
    windows_per_view = 4

    def windowed(self, events: DataFrame) -> DataFrame:
        """Return the key columns, with one row per on-time view and window containing it."""
        # Stored and backfilled events have no arrival timestamp, so only streamed events can count as on time.
        is_streamed = "appended_at" in events.columns
        on_time = (
            col("appended_at") <= event_time() + expr("INTERVAL 1 HOUR")
            if is_streamed
            else lit(False)
        )
        views = filter_events_with_valid_time(
            events, "product_key", event_type=VIEW
        ).where(on_time)
        window = F.window(
            event_time(), "1 hour", f"{60 // self.windows_per_view} minutes"
        )
        return views.select(window.start.alias("window_start"), "product_key")

    def totals(self, events: DataFrame, max_rows: int) -> DataFrame:
        return self.windowed(events).groupBy(*self.keys).agg(count("*").alias("views"))


class TrendingProducts(LiveTable):
    """The most viewed products per `WindowViews` window. Counts only increase, so no rank ever needs deleting."""

    name = "trending_products"
    schema = struct_of(
        window_start="timestamp", place="integer", product_key="long", views="long"
    )
    keys = ("window_start", "place")
    places = 3

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.counts = WindowViews(warehouse)

    def undo_abandoned_update(self, current_load_id: str | None = None) -> None:
        super().undo_abandoned_update(current_load_id)
        self.counts.undo_abandoned_update(current_load_id)

    def add(self, events: DataFrame, max_rows: int, load_id: str | None) -> None:
        self.counts.add(events, max_rows, load_id)
        with cached(
            self.counts.windowed(events).select("window_start").distinct()
        ) as windows:
            view_counts = self.counts.table.lookup(
                windows, ["window_start"], windows.count()
            )
            most_viewed = top_per_group(
                view_counts,
                ["window_start"],
                [desc("views"), "product_key"],
                self.places,
            )
            self.table.upsert(most_viewed, load_id)


class UserTotals(LiveTable):
    """Each user's first and last event time, event and purchase counts, revenue and latest event type."""

    name = "user_totals"
    schema = struct_of(
        user_key="long",
        first_ts="timestamp",
        last_ts="timestamp",
        events="long",
        purchases="long",
        revenue="double",
        last_event_type="string",
        last_event_id="string",
    )
    keys = ("user_key",)

    def add(self, events: DataFrame, max_rows: int, load_id: str | None) -> None:
        valid_events = filter_events_with_valid_time(events, "user_key").selectExpr(
            "*",
            "timestamp_millis(event_ts) AS first_ts",
            "timestamp_millis(event_ts) AS last_ts",
            "event_id AS last_event_id",
            "event_type AS last_event_type",
        )
        partial_totals = self._per_user(
            valid_events, activity_aggregates()
        ).unionByName(self.table.lookup(valid_events, self.keys, max_rows))
        self.table.upsert(
            self._per_user(
                partial_totals, sum_columns("events", "purchases", "revenue")
            ),
            load_id,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("last_event_id")

    def _per_user(self, df: DataFrame, measures: list[Column]) -> DataFrame:
        latest = F.max(struct("last_ts", "last_event_id", "last_event_type"))
        users = df.groupBy("user_key").agg(
            F.min("first_ts").alias("first_ts"), latest.alias("latest"), *measures
        )
        return users.select("*", "latest.*").select(*self.schema.names)


class Sessions(LiveTable):
    """User sessions. Late events can extend or merge existing sessions."""

    name = "sessions"
    schema = struct_of(
        user_key="long",
        session_start="timestamp",
        session_end="timestamp",
        **_ACTIVITY_TYPES,
    )
    keys = ("user_key", "session_start")
    sort_by = "session_end"

    def add(self, events: DataFrame, max_rows: int, load_id: str | None) -> None:
        valid_events = filter_events_with_valid_time(events, "user_key")
        existing = self.within_reach(valid_events, max_rows).withColumn(
            "is_new", lit(False)
        )
        partial_sessions = self._with_merged_start(
            existing.unionByName(self._new_pieces(valid_events))
        )
        changed = (
            partial_sessions.groupBy(
                "user_key", col("merged_start").alias("session_start")
            )
            .agg(
                F.max("session_end").alias("session_end"),
                *sum_columns(*ACTIVITY_COLUMNS),
                bool_or("is_new").alias("changed"),
            )
            .where("changed")
        )
        superseded = partial_sessions.where(
            "NOT is_new AND session_start <> merged_start"
        ).select(*self.keys, "session_end")
        self.table.upsert(changed, load_id, deleted_keys=superseded)

    def within_reach(self, events: DataFrame, max_rows: int) -> DataFrame:
        """Look up the stored sessions that `events` could extend.

        Filtering on `session_end` is safe because it never decreases and is retained on deleted sessions.
        """
        within_gap = _any(
            (col("session_end") >= timestamp_millis(lit(min_ts - SESSION_GAP_MS)))
            & (col("session_start") <= timestamp_millis(lit(max_ts + SESSION_GAP_MS)))
            for min_ts, max_ts in (
                find_active_periods(events) if self.table.exists() else ()
            )
        )
        return self.table.lookup(events, ["user_key"], max_rows, within_gap)

    def _new_pieces(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into one partial session per user and time bucket.

        Buckets are as wide as the session gap, so a user's events in one bucket always share a session.
        """
        buckets = events.groupBy(
            "user_key", floor_div(col("event_ts"), SESSION_GAP_MS)
        ).agg(
            timestamp_millis(F.min("event_ts")).alias("session_start"),
            timestamp_millis(F.max("event_ts")).alias("session_end"),
            *activity_aggregates(),
        )
        return buckets.select(*self.schema.names, lit(True).alias("is_new"))

    @staticmethod
    def _with_merged_start(partial_sessions: DataFrame) -> DataFrame:
        """Add `merged_start`, the start of the merged session that each partial session belongs to.

        A user has at most two partial sessions per bucket, regardless of event volume.
        """
        start = col("session_start")
        user_window = Window.partitionBy("user_key").orderBy(start, "is_new")
        max_prior_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_session = (
            unix_millis(start) - unix_millis(max_prior_end) <= SESSION_GAP_MS
        ).eqNullSafe(True)
        with_boundaries = partial_sessions.withColumn(
            "opens_at", when(~continues_session, start)
        )
        return with_boundaries.withColumn(
            "merged_start", F.max("opens_at").over(user_window)
        )


class CartConversions(LiveTable):
    """Each add-to-cart event with the first purchase for the same user and product within an hour, if any."""

    name = "cart_conversions"
    schema = struct_of(
        cart_id="string",
        user_key="long",
        product_key="long",
        cart_ts="timestamp",
        purchase_id="string",
        lag_ms="long",
        period="long",
    )
    keys = ("cart_id",)
    sort_by = "period"
    within_ms = HOUR_MS

    def add(self, events: DataFrame, max_rows: int, load_id: str | None) -> None:
        # A cart and its purchase fall in the same or consecutive periods, which narrows both lookups.
        period = floor_div(col("event_ts"), self.within_ms)
        join_keys = (*USER_PRODUCT_KEYS, "period")

        def explode_periods(df: DataFrame, offset: int) -> DataFrame:
            return df.withColumn("period", explode(array(period, period + offset)))

        carts = select_journey_events(events, CART)
        purchases = select_journey_events(events, PURCHASE)
        stored_purchases = self.purchases_after(carts).withColumn("period", period)
        stored_candidates = semi_join(
            stored_purchases, explode_periods(carts, 1), join_keys, 2 * max_rows
        ).drop("period")
        cart_period_filter = _any(
            col("period").between(
                min_ts // self.within_ms - 1, max_ts // self.within_ms
            )
            for min_ts, max_ts in (
                find_active_periods(purchases) if self.table.exists() else ()
            )
        )
        affected_rows = self.table.lookup(
            explode_periods(purchases, -1), join_keys, 2 * max_rows, cart_period_filter
        )

        # Rematch stored carts close in time to a new purchase, keeping their current matches as candidates.
        cart_ms = unix_millis("cart_ts")
        existing_carts = affected_rows.select("cart_id", *USER_PRODUCT_KEYS, cart_ms)
        existing_matches = affected_rows.select(
            "purchase_id", *USER_PRODUCT_KEYS, cart_ms + col("lag_ms")
        )
        with cached(affected_rows), cached(stored_candidates):
            candidates = purchases.unionByName(stored_candidates).union(
                existing_matches
            )
            matched = with_next_purchase(
                carts.union(existing_carts), candidates, self.within_ms
            )
            output_columns = {
                "cart_id": col("event_id"),
                "cart_ts": timestamp_millis("event_ts"),
                "period": period,
            }
            self.table.upsert(matched.withColumns(output_columns), load_id)

    def purchases_after(self, carts: DataFrame) -> DataFrame:
        """Read purchases from the raw table, limited to the time ranges that could match any of `carts`."""
        raw = self.warehouse.raw_events
        periods = find_active_periods(carts) if raw.exists() else ()
        time_filter = _any(
            col("event_ts").between(min_ts, max_ts + self.within_ms)
            for min_ts, max_ts in periods
        )
        return select_journey_events(raw.read().where(time_filter), PURCHASE)

    def read(self) -> DataFrame:
        return self.table.read().drop("period")


LIVE_TABLES: dict[str, type[LiveTable]] = {
    table.name: table
    for table in (
        HourlyKpis,
        SegmentRevenue,
        TrendingProducts,
        UserTotals,
        Sessions,
        CartConversions,
    )
}


def open_live_tables(
    warehouse: Warehouse, create: Collection[str] = ()
) -> list[LiveTable]:
    """Return the live tables a load must update: existing tables plus those in `create`, created if missing."""
    tables = [table_cls(warehouse) for table_cls in LIVE_TABLES.values()]
    active_tables = [
        live_table
        for live_table in tables
        if live_table.name in create or live_table.table.exists()
    ]
    for live_table in active_tables:
        live_table.create_if_absent()
    return active_tables
