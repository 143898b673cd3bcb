"""Event delivery metrics: topic offset gaps, event-time gaps in the raw table, and ingestion latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis, unix_millis, when

from tillhouse.functions.clock import HOUR_MS, floor_div, has_valid_time, utc_date
from tillhouse.functions.events import filter_events_with_valid_time
from tillhouse.functions.measures import total
from tillhouse.functions.messages import decode_events
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.sequences import Sequences, running_sum
from tillhouse.session import materialize


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each topic partition."""
    offsets_df = messages.select("partition_no", "log_offset", "appended_at")
    lagged = Sequences.of(offsets_df, ["partition_no"], ["log_offset"]).with_previous(
        "before", "log_offset", "appended_at"
    )
    offset = col("log_offset")
    first_missing = col("before.log_offset") + 1
    return lagged.rows.where(first_missing < offset).select(
        "partition_no",
        first_missing.alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - first_missing).alias("missing_count"),
        col("before.appended_at").alias("before_at"),
        col("appended_at").alias("after_at"),
    )


def find_event_gaps(raw_df: DataFrame, threshold_ms: int = HOUR_MS) -> DataFrame:
    """Return the gaps between consecutive events that exceed `threshold_ms`.

    Such a gap cannot fit inside a time bucket of that size, so only each bucket's min and max timestamps are compared.
    """
    buckets = (
        filter_events_with_valid_time(raw_df)
        .groupBy(floor_div(col("event_ts"), threshold_ms).alias("period"))
        .agg(F.min("event_ts").alias("first_ms"), F.max("event_ts").alias("last_ms"))
    )
    lagged = Sequences.of(
        materialize(buckets, "periods"), [], ["period"]
    ).with_previous("before", "last_ms")
    start = col("before.last_ms")
    end = col("first_ms")
    return lagged.rows.where(end - start > threshold_ms).select(
        timestamp_millis(start).alias("gap_start"),
        timestamp_millis(end).alias("gap_end"),
        (end - start).alias("gap_ms"),
    )


def compute_ingest_lateness(
    messages: DataFrame,
    late_after_ms: int = HOUR_MS,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute the exact distribution of the delay from event time to append time for each arrival date.

    Percentiles are derived from cumulative counts of the delays, so no single task holds all values for a date.
    """
    appended_ms = unix_millis("appended_at")
    histogram = materialize(
        decode_events(messages)
        .where(has_valid_time())
        .groupBy(
            utc_date(appended_ms).alias("append_date"),
            (appended_ms - col("event_ts")).alias("delay"),
        )
        .count(),
        "delays",
    )
    delay, count = col("delay"), col("count")
    daily_counts = histogram.groupBy("append_date").agg(F.sum(count).alias("messages"))
    cumulative_df = (
        Sequences.of(histogram, ["append_date"], ["delay"])
        .with_running(at_most=running_sum(count))
        .rows
    )
    percentile_cols = (
        F.min(when(col("at_most") * 100 >= col("messages") * percentile, delay)).alias(
            f"p{percentile}_ms"
        )
        for percentile in percentiles
    )
    return (
        cumulative_df.join(
            broadcast_if_small(daily_counts, daily_counts.count()), "append_date"
        )
        .groupBy("append_date", "messages")
        .agg(
            total(when(delay < 0, count)).alias("early"),
            total(when(delay > late_after_ms, count)).alias("late"),
            *percentile_cols,
            F.max(delay).alias("max_ms"),
        )
    )
