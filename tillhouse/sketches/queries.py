"""Approximate queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.functions.events import filter_events_with_id
from tillhouse.operators import bloom
from tillhouse.session import new_scratch_path
from tillhouse.sketches import estimates
from tillhouse.sources.inputs import EVENT_BATCHES, RAW_EVENTS
from tillhouse.sources.tables import StoredTable


def approx_active_users(
    spark: SparkSession, data_dir: str, sketch_table: str | None = None
) -> DataFrame:
    """Write daily sketches to `sketch_table` and estimate active users per day, week, month and overall."""
    sketches = StoredTable(
        spark,
        sketch_table or new_scratch_path(spark, "user-sketches"),
        estimates.DAILY_SKETCH,
    )
    sketches.replace(estimates.daily_user_sketches(RAW_EVENTS.read(spark, data_dir)))
    return estimates.active_users(sketches.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount percentiles per category and overall."""
    return estimates.amount_quantiles(RAW_EVENTS.read(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent user and product keys, with estimated event counts."""
    return estimates.heavy_hitters(
        RAW_EVENTS.read(spark, data_dir), ["user_key", "product_key"]
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly user overlap between each pair of categories."""
    return estimates.audience_overlap(RAW_EVENTS.read(spark, data_dir))


def approx_stored_id_screen(
    spark: SparkSession, data_dir: str, filter_table: str | None = None
) -> DataFrame:
    """Write a Bloom filter of stored event IDs to `filter_table` and flag incoming IDs that may already exist."""
    bloom_table = StoredTable(
        spark, filter_table or new_scratch_path(spark, "id-filter"), bloom.BLOOM_FILTER
    )
    bloom_table.replace(
        bloom.build_filter(RAW_EVENTS.read(spark, data_dir), "event_id")
    )
    incoming_events = filter_events_with_id(EVENT_BATCHES.read(spark, data_dir))
    incoming_ids = incoming_events.groupBy("event_id").agg(count("*").alias("offered"))
    return bloom.add_bloom_flag(
        incoming_ids, bloom_table.read(), "event_id", "maybe_stored"
    )
