"""Run the streaming jobs until they have processed all available messages in a data directory.

Each job uses an empty scratch warehouse and returns its output as read back from storage. The commands
``ingest``, ``monitor`` and ``catch-up`` run the same jobs on a persistent warehouse and resume from their checkpoints.
"""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tillhouse.functions.clock import instant
from tillhouse.functions.measures import revenue
from tillhouse.functions.messages import decode_events, encode_events
from tillhouse.plans.erasure import find_departed_users, erase_users
from tillhouse.plans.loading import EventSink, TableSink, warehouse_sink
from tillhouse.plans.marts import rebuild_fact, update_marts
from tillhouse.plans.models import stage
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schema import EVENT_FIELDS, MESSAGE, MESSAGE_POSITION
from tillhouse.session import new_scratch_path
from tillhouse.sources.inputs import (
    RAW_EVENTS,
    TOPIC_MESSAGES,
    USER_EXTRACTS,
    USER_HISTORY,
)
from tillhouse.sources.tables import ParquetTable
from tillhouse.sources.topics import MessageFolder, Topic
from tillhouse.streaming import live
from tillhouse.streaming.catch_up import ingest_and_refresh
from tillhouse.streaming.ingest import outcome_listener, quarantining_sink, start_ingest
from tillhouse.streaming.monitor import get_fault_table, start_monitor
from tillhouse.streaming.recovery import recover_quarantine
from tillhouse.streaming.runner import start_foreach_batch

RESTART_AT = datetime(2024, 3, 20, tzinfo=timezone.utc)
CAUGHT_UP_AT = datetime(2024, 4, 1, tzinfo=timezone.utc)


def _get_topic(data_dir: str) -> MessageFolder:
    return MessageFolder(TOPIC_MESSAGES.path(data_dir))


def _ingest_from_earliest(spark: SparkSession, data_dir: str, sink: EventSink) -> None:
    start_ingest(
        _get_topic(data_dir).stream(spark), sink, new_scratch_path(spark, "checkpoint")
    ).awaitTermination()


def _create_warehouse_with_raw_events(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_events.append(RAW_EVENTS.read(spark, data_dir))
    return warehouse


def _stream_into_live_table(table: live.LiveTable, data_dir: str) -> DataFrame:
    sink = TableSink(table.warehouse.raw_events, followers=[table])
    _ingest_from_earliest(table.warehouse.spark, data_dir, sink)
    return table.read()


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's position and event fields. Malformed messages are kept, with null fields."""
    return decode_events(TOPIC_MESSAGES.read(spark, data_dir)).select(
        *MESSAGE_POSITION, *EVENT_FIELDS
    )


def publish_events(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish raw events to `topic` (a new message folder by default) and read them back with their JSON payloads."""
    topic = topic or MessageFolder(new_scratch_path(spark, "topic"))
    topic.publish(encode_events(RAW_EVENTS.read(spark, data_dir)))
    return decode_events(topic.read(spark)).select(
        *EVENT_FIELDS, col("payload").cast("string")
    )


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive unparsed messages from the earliest offset, preserving them beyond the topic's retention period."""
    warehouse = Warehouse.scratch(spark)
    archive = warehouse.table("raw", "messages", MESSAGE)
    start_foreach_batch(
        _get_topic(data_dir).stream(spark),
        archive.append,
        warehouse.checkpoint("archive"),
    ).awaitTermination()
    return archive.read()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a new raw table, keeping the first message per id and all messages without an id."""
    raw = Warehouse.scratch(spark).raw_events
    _ingest_from_earliest(spark, data_dir, TableSink(raw))
    return raw.read()


def stream_ingest_resume(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Ingest up to `restart_at`, resume from the checkpoint, and return the raw table."""
    warehouse = _create_warehouse_with_raw_events(spark, data_dir)
    messages = TOPIC_MESSAGES.read(spark, data_dir)
    topic = MessageFolder(new_scratch_path(spark, "topic"))
    before_restart = col("appended_at") < instant(restart_at)
    for arrival_filter in (before_restart, ~before_restart):
        topic.deliver(messages.where(arrival_filter))
        query = start_ingest(
            topic.stream(spark),
            TableSink(warehouse.raw_events),
            warehouse.checkpoint("ingest"),
        )
        query.awaitTermination()
    return warehouse.raw_events.read()


def stream_ingest_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, replay it in full to simulate a lost checkpoint, and return the raw table."""
    raw = _create_warehouse_with_raw_events(spark, data_dir).raw_events
    _ingest_from_earliest(spark, data_dir, TableSink(raw))
    _ingest_from_earliest(spark, data_dir, TableSink(raw))
    return raw.read()


def stream_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with a quarantining sink and return each message's outcome: inserted, duplicate or quarantined."""
    warehouse = _create_warehouse_with_raw_events(spark, data_dir)
    _ingest_from_earliest(
        spark, data_dir, quarantining_sink(warehouse, [outcome_listener(warehouse)])
    )
    return warehouse.message_outcomes.read()


def ingest_to_warehouse(
    spark: SparkSession, data_dir: str, run_at: datetime = CAUGHT_UP_AT
) -> DataFrame:
    """Ingest into an empty warehouse, refresh it, and return the fact table joined to its three dimensions."""
    warehouse = Warehouse.scratch(spark)
    ingest_and_refresh(_get_topic(data_dir), warehouse, run_at)
    return warehouse.star()


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute hourly event counts and revenue from the topic."""
    return _stream_into_live_table(live.HourlyKpis(Warehouse.scratch(spark)), data_dir)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the three most viewed products per one-hour sliding window from the topic."""
    return _stream_into_live_table(
        live.TrendingProducts(Warehouse.scratch(spark)), data_dir
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the topic's events, extending and merging user sessions as events arrive."""
    return _stream_into_live_table(live.Sessions(Warehouse.scratch(spark)), data_dir)


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the topic's add-to-cart events to the purchases that follow within an hour."""
    return _stream_into_live_table(
        live.CartConversions(Warehouse.scratch(spark)), data_dir
    )


def stream_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per buyer segment from the topic's purchases and the stored user history."""
    history = ParquetTable(spark, USER_HISTORY.path(data_dir), USER_HISTORY.schema)
    return _stream_into_live_table(
        live.SegmentRevenue(Warehouse.scratch(spark), history), data_dir
    )


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's lifetime totals, backfilled from the raw events and upserted from the topic."""
    totals = live.UserTotals(_create_warehouse_with_raw_events(spark, data_dir))
    totals.create_if_absent()
    return _stream_into_live_table(totals, data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's messages that will fail the warehouse data quality checks, per arrival hour."""
    warehouse = Warehouse.scratch(spark)
    fault_table = get_fault_table(warehouse)
    start_monitor(
        _get_topic(data_dir).stream(spark), fault_table, warehouse.checkpoint("monitor")
    ).awaitTermination()
    return fault_table.read()


def stream_star_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the marts after each micro-batch, then aggregate events, products and revenue by date and category."""
    warehouse = _create_warehouse_with_raw_events(spark, data_dir)
    update_marts(warehouse)
    start_ingest(
        _get_topic(data_dir).stream(spark),
        quarantining_sink(warehouse),
        warehouse.checkpoint("ingest"),
        on_batch=lambda _: update_marts(warehouse),
    ).awaitTermination()
    return (
        warehouse.star()
        .groupBy("date_key", "category", "day_type")
        .agg(
            count("*").alias("events"),
            count_distinct("product_key").alias("products"),
            revenue(),
        )
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, reprocess the quarantined messages with repairs, and return their outcomes."""
    warehouse = _create_warehouse_with_raw_events(spark, data_dir)
    _ingest_from_earliest(spark, data_dir, quarantining_sink(warehouse))
    return recover_quarantine(warehouse)


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users missing from the latest extract, ingest the topic, and return row counts per remaining user."""
    warehouse = _create_warehouse_with_raw_events(spark, data_dir)
    raw = warehouse.raw_events
    history = warehouse.dim_user_snapshot
    rebuild_fact(warehouse, stage(raw.read()))
    history.append(USER_HISTORY.read(spark, data_dir))

    erase_users(
        warehouse,
        find_departed_users(history.read(), USER_EXTRACTS.read(spark, data_dir)),
    )
    _ingest_from_earliest(spark, data_dir, warehouse_sink(warehouse))
    rebuild_fact(warehouse, stage(raw.read()))

    tables = {"raw_rows": raw, "fact_rows": warehouse.fact_events, "versions": history}
    tagged_dfs = (
        table.read().select("user_key", lit(name).alias("table"))
        for name, table in tables.items()
    )
    counts = (count_if(col("table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged_dfs).groupBy("user_key").agg(*counts)
