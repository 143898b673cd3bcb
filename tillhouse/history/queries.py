"""User history queries over the tables in a data directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.events import filter_events_with_id
from tillhouse.history import integrity, segments
from tillhouse.operators import scd2
from tillhouse.plans.settings import USER_SEGMENTS
from tillhouse.sources.inputs import RAW_EVENTS, USER_EXTRACTS, USER_HISTORY

DEFAULT_AS_OF = datetime(2024, 2, 15, tzinfo=timezone.utc)


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user as new, changed, unchanged, missing or conflicting in the latest extract."""
    extracts = USER_EXTRACTS.read(spark, data_dir)
    latest_extract = extracts.where(
        col("extracted_at") == extracts.agg(F.max("extracted_at")).scalar()
    )
    changes = scd2.detect_changes(
        latest_extract.drop("extracted_at"),
        USER_HISTORY.read(spark, data_dir),
        USER_SEGMENTS.key,
        USER_SEGMENTS.checked,
    )
    return changes.selectExpr(
        "user_key", "change", "old.segment AS old_segment", "new.segment AS new_segment"
    )


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report history violations per user, such as duplicates, overlaps, gaps and missing or multiple open versions."""
    return integrity.find_integrity_violations(USER_HISTORY.read(spark, data_dir))


def check_user_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with events that have no valid history version at event time."""
    return integrity.find_uncovered_users(
        RAW_EVENTS.read(spark, data_dir), USER_HISTORY.read(spark, data_dir)
    )


def users_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of the user dimension at `as_of`."""
    return segments.users_as_of(USER_HISTORY.read(spark, data_dir), as_of)


def events_with_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the user's segment at event time and their current segment."""
    events = filter_events_with_id(RAW_EVENTS.read(spark, data_dir))
    events = events.select("event_id", "user_key", "event_type", "amount", "event_ts")
    return segments.with_segments(events, USER_HISTORY.read(spark, data_dir)).drop(
        "event_ts"
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise monthly transitions between segments and the time spent in the previous segment."""
    return segments.count_segment_transitions(USER_HISTORY.read(spark, data_dir))


def segment_daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each segment at the start of each day."""
    return segments.count_daily_segment_users(USER_HISTORY.read(spark, data_dir))


def segment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the history into contiguous segment intervals per user, without duplicates or overlaps."""
    return segments.build_segment_intervals(USER_HISTORY.read(spark, data_dir))
