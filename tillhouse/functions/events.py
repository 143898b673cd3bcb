"""Filters that select valid raw events for analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.clock import has_valid_time


def filter_events_with_id(
    raw_events: DataFrame, *required_columns: str, event_type: str | None = None
) -> DataFrame:
    """Return rows where `event_id` and all `required_columns` are non-null, optionally filtered by `event_type`."""
    events = raw_events.where(
        " AND ".join(f"{name} IS NOT NULL" for name in ("event_id", *required_columns))
    )
    return events.where(col("event_type") == event_type) if event_type else events


def filter_events_with_valid_time(
    raw_events: DataFrame, *required_columns: str, event_type: str | None = None
) -> DataFrame:
    """Apply `filter_events_with_id` and require a valid `event_ts`. All predicates push down to the Parquet scan."""
    return filter_events_with_id(
        raw_events, *required_columns, event_type=event_type
    ).where(has_valid_time())
