"""Integrity and event coverage checks for the user history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_millis

from tillhouse.functions.events import filter_events_with_valid_time
from tillhouse.operators.scd2 import PRECEDENCE, is_open
from tillhouse.operators.sequences import Sequences
from tillhouse.operators.timeline import with_versions


def with_previous_version(history: DataFrame) -> DataFrame:
    """Deduplicate versions, adding the row count as `copies` and the user's previous version as the `before` struct."""
    versions = history.groupBy("user_key", *PRECEDENCE, "valid_to", "segment").agg(
        F.count("*").alias("copies")
    )
    sequences = Sequences.of(versions, ["user_key"], PRECEDENCE)
    return sequences.with_previous("before", "valid_from", "valid_to", "segment").rows


def find_integrity_violations(history: DataFrame) -> DataFrame:
    """Count violations (`n`) per user and `problem` type. An empty result means the history is valid."""
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    previous = col("before")
    open_version_count = count_if(is_open())
    violation_counts = {
        "repeated": F.sum(col("copies") - 1),
        "several_open": open_version_count - 1,
        "none_open": (open_version_count == 0).cast("long"),
        "backwards": count_if(valid_to <= valid_from),
        "overlap": count_if(
            previous.isNotNull()
            & (previous.valid_to.isNull() | (previous.valid_to > valid_from))
        ),
        "gap": count_if(previous.valid_to < valid_from),
        "no_change": count_if(
            previous.isNotNull() & previous.segment.eqNullSafe(col("segment"))
        ),
    }
    return (
        with_previous_version(history)
        .groupBy("user_key")
        .agg(*(count.alias(name) for name, count in violation_counts.items()))
        .unpivot("user_key", list(violation_counts), "problem", "n")
        .where(col("n") > 0)
    )


def find_uncovered_users(raw_events: DataFrame, history: DataFrame) -> DataFrame:
    """Find users with events outside all of their validity intervals, flagging whether the user is in the history."""
    events = filter_events_with_valid_time(raw_events, "user_key").select(
        "event_id", "user_key", timestamp_millis("event_ts").alias("event_time")
    )
    uncovered_users = (
        with_versions(events, history, "user_key", "event_time")
        .where(col("version_then").isNull())
        .groupBy("user_key")
        .agg(
            F.count("*").alias("uncovered_events"),
            F.min("event_time").alias("first_ts"),
            F.max("event_time").alias("last_ts"),
        )
    )
    history_users = history.select("user_key").distinct().withColumn("known", lit(True))
    return uncovered_users.join(history_users, "user_key", "left").select(
        "user_key",
        col("known").isNotNull().alias("in_history"),
        "uncovered_events",
        "first_ts",
        "last_ts",
    )
