"""Point-in-time lookups and aggregations over the SCD2 user segment history."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    unix_micros,
    unix_millis,
    when,
)

from tillhouse.functions.clock import DAY_MS, event_time, floor_div, instant, utc_date
from tillhouse.history.integrity import with_previous_version
from tillhouse.operators.scd2 import latest_versions
from tillhouse.operators.sequences import Sequences
from tillhouse.operators.timeline import is_valid_at, timeline, with_versions
from tillhouse.session import materialize

# Reporting label for events whose user had no segment at event time.
UNKNOWN_SEGMENT = "Unknown"

_DAY_MICROS = DAY_MS * 1000


def users_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version valid at `as_of` for each non-null user key."""
    is_valid = is_valid_at(col("valid_from"), col("valid_to"), instant(as_of))
    return latest_versions(
        history.where(col("user_key").isNotNull() & is_valid).drop("updated_at"),
        "user_key",
    )


def with_segments(events: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich raw events with `event_time`, the user's point-in-time `scd_id` and `segment_then`, and `segment_now`."""
    timestamped_events = events.withColumn("event_time", event_time())
    return with_versions(
        timestamped_events, history, "user_key", "event_time", ["segment"]
    ).select(
        *timestamped_events.columns,
        "version_then.scd_id",
        col("version_then.segment").alias("segment_then"),
        col("version_now.segment").alias("segment_now"),
    )


def with_reporting_segment(events: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich raw events with the user's `segment` at event time, defaulting to `UNKNOWN_SEGMENT`."""
    segment = coalesce("segment_then", lit(UNKNOWN_SEGMENT))
    return with_segments(events, history).select(
        *events.columns, segment.alias("segment")
    )


def count_segment_transitions(history: DataFrame) -> DataFrame:
    """Count transitions and distinct users per month and segment pair, with mean days since the previous version."""
    previous = col("before")
    transitions = with_previous_version(
        history.where(col("user_key").isNotNull())
    ).where(previous.isNotNull() & ~previous.segment.eqNullSafe(col("segment")))
    return transitions.groupBy(
        trunc(utc_date(unix_millis("valid_from")), "month").alias("month_start"),
        previous.segment.alias("from_segment"),
        col("segment").alias("to_segment"),
    ).agg(
        count("*").alias("moves"),
        count_distinct("user_key").alias("users"),
        avg(
            (unix_micros("valid_from") - unix_micros(previous.valid_from)) / _DAY_MICROS
        ).alias("mean_days"),
    )


def build_segment_intervals(history: DataFrame) -> DataFrame:
    """Return each user's contiguous segment intervals, from `valid_from` to `valid_to` (null if open-ended).

    Unlike history versions, intervals have no duplicates or overlaps, so they are safe to use in a plain range join.
    """
    membership = when(col("version").isNotNull(), struct("version.segment"))
    user_timeline = timeline(history, "user_key", ["segment"]).select(
        "user_key", "since", membership.alias("stay")
    )
    changes = (
        Sequences.of(user_timeline, ["user_key"], ["since"])
        .with_previous("before", "stay")
        .rows.where(~col("stay").eqNullSafe(col("before.stay")))
        .select("user_key", "since", "stay", (-unix_micros("since")).alias("backwards"))
    )
    intervals = Sequences.of(
        materialize(changes, "changes"), ["user_key"], ["backwards"]
    ).with_previous("next", "since")
    return intervals.rows.where(col("stay").isNotNull()).selectExpr(
        "user_key", "stay.segment", "since AS valid_from", "next.since AS valid_to"
    )


def count_daily_segment_users(history: DataFrame) -> DataFrame:
    """Count users per segment at 00:00 UTC on each date, through the start date of the latest version.

    To avoid exploding users by date, entries and exits are aggregated into net changes per segment and date.
    Only the running totals are forward-filled until the next change.
    """
    user_timeline = Sequences.of(
        timeline(history, "user_key", ["segment"]), ["user_key"], ["since"]
    )
    entry_and_exit = array(
        struct(col("version").alias("member"), lit(1).alias("change")),
        struct(col("before.version").alias("member"), lit(-1).alias("change")),
    )
    effective_day = -floor_div(-unix_micros("since"), _DAY_MICROS)
    changes = (
        user_timeline.with_previous("before", "version")
        .rows.select(effective_day.alias("day"), inline(entry_and_exit))
        .where(col("member").isNotNull())
        .groupBy("member.segment", "day")
        .agg(F.sum("change").alias("change"))
    )

    last_day = lit(
        history.agg(F.max(floor_div(unix_micros("valid_from"), _DAY_MICROS))).first()[0]
    )
    segment_window = Window.partitionBy("segment").orderBy("day")
    return (
        changes.where(col("day") <= last_day)
        .withColumns(
            {
                "users": F.sum("change").over(segment_window),
                "next_change": lead("day").over(segment_window),
            }
        )
        .where(col("users") > 0)
        .withColumn(
            "day", explode(sequence("day", coalesce(col("next_change") - 1, last_day)))
        )
        .select(
            date_from_unix_date(col("day").cast("int")).alias("as_of_date"),
            "segment",
            "users",
        )
    )
