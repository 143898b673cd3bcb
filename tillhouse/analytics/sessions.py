"""User behaviour analytics: sessionization, browse paths and detection of bot-like event bursts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    timestamp_millis,
    when,
)

from tillhouse.functions.clock import MINUTE_MS, floor_div, utc_date
from tillhouse.functions.events import filter_events_with_valid_time
from tillhouse.functions.measures import activity_aggregates
from tillhouse.operators.sequences import Sequences, running_max
from tillhouse.schema import VIEW

# Inactivity timeout: a longer gap between events starts a new session.
SESSION_GAP_MS = 30 * MINUTE_MS

# Event rates are computed in time blocks of this many windows; each block overlaps the previous one by one window.
_WINDOWS_PER_BLOCK = 10


def build_user_sequences(events: DataFrame, *lag_columns: str) -> Sequences:
    """Order each user's events by time and id, adding the previous event's time and `lag_columns` as `before`."""
    sequences = Sequences.of(events, ["user_key"], ["event_ts", "event_id"])
    return sequences.with_previous("before", "event_ts", *lag_columns)


def continues_session(gap_ms: int = SESSION_GAP_MS) -> Column:
    """Return whether an event is within `gap_ms` of the previous event (`before`), and so in the same session."""
    return (col("event_ts") - col("before.event_ts") <= gap_ms).eqNullSafe(True)


def sessionize(raw_events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Add each event's `session_start` and `pause_ms`, the time since the session's previous event, if any."""
    # The order of tied timestamps does not matter here, so shuffle a short hash instead of the full event id.
    events = filter_events_with_valid_time(raw_events, "user_key").withColumn(
        "tie", F.hash("event_id")
    )
    same_session = continues_session(gap_ms)
    return (
        Sequences.of(events, ["user_key"], ["event_ts", "tie"])
        .with_previous("before", "event_ts")
        .with_running(
            session_start=running_max(when(~same_session, timestamp_millis("event_ts")))
        )
        .rows.withColumn(
            "pause_ms", when(same_session, col("event_ts") - col("before.event_ts"))
        )
        .drop("before", "tie")
    )


def summarise_sessions(sessionized: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate to one row per session: end time, activity measures, distinct product count and `extra_aggregates`."""
    return sessionized.groupBy("user_key", "session_start").agg(
        timestamp_millis(F.max("event_ts")).alias("session_end"),
        *activity_aggregates(),
        count_distinct("product_key").alias("products"),
        *extra_aggregates,
    )


def count_view_transitions(raw_events: DataFrame) -> DataFrame:
    """Count views by `product_key` and `came_from`, the previously viewed product in the same session.

    `came_from` is null for the first view of a session and for consecutive views of the same product.
    """
    views = build_user_sequences(
        filter_events_with_valid_time(
            raw_events, "user_key", "product_key", event_type=VIEW
        ),
        "product_key",
    ).rows
    previous_product = col("before.product_key")
    source_product = when(
        continues_session() & (previous_product != col("product_key")), previous_product
    )
    return views.groupBy("product_key", source_product.alias("came_from")).count()


def top_browse_paths(raw_events: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the most frequent three-product view sequences within a session, collapsing consecutive repeat views."""
    views = filter_events_with_valid_time(
        raw_events, "user_key", "product_key", event_type=VIEW
    )
    product = col("product_key")
    same_session = continues_session()
    steps = (
        build_user_sequences(views, "product_key")
        .where(~(same_session & (product == col("before.product_key"))))
        .with_column("came_from", when(same_session, col("before.product_key")))
        .with_previous("last_step", "came_from")
    )
    path_columns = ("product_1", "product_2", "product_3")
    paths = (
        steps.rows.select("last_step.came_from", "came_from", product, "user_key")
        .toDF(*path_columns, "user_key")
        .dropna()
    )
    sort_order = (desc("occurrences"), *path_columns)
    top_paths = (
        paths.groupBy(*path_columns)
        .agg(count("*").alias("occurrences"), count_distinct("user_key").alias("users"))
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_paths.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def burst_users(
    raw_events: DataFrame, min_rate: int = 20, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Summarise, per user and date, the events whose trailing window has at least `min_rate` events from that user.

    To limit skew, events are pre-aggregated per millisecond and partitioned into time blocks, so even the most
    active user's partitions have at most one row per millisecond.
    """
    event_ts = col("event_ts")
    block_ms = _WINDOWS_PER_BLOCK * window_ms
    event_block = floor_div(event_ts, block_ms)
    counts_per_ms = (
        filter_events_with_valid_time(raw_events, "user_key")
        .groupBy("user_key", event_ts)
        .count()
        .withColumn(
            "block",
            explode(sequence(event_block, floor_div(event_ts + window_ms, block_ms))),
        )
    )

    # Spark recomputes a sliding frame per row but sums a growing frame incrementally, so subtract two running totals.
    def cumulative_count(offset_ms: int) -> Column:
        frame = (
            Window.partitionBy("user_key", "block")
            .orderBy(event_ts)
            .rangeBetween(Window.unboundedPreceding, offset_ms)
        )
        return coalesce(F.sum("count").over(frame), lit(0))

    return (
        counts_per_ms.withColumn(
            "rate", cumulative_count(0) - cumulative_count(-window_ms)
        )
        .where((col("block") == event_block) & (col("rate") >= min_rate))
        .groupBy("user_key", utc_date(event_ts).alias("date_key"))
        .agg(
            F.sum("count").alias("burst_events"),
            F.max("rate").alias("peak_rate"),
            timestamp_millis(F.min(event_ts)).alias("first_burst_ts"),
        )
    )
