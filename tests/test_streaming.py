"""Streaming tests over multiple micro-batches, with failures and restarts between and within batches."""

import time
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_named_sql,
    assert_same_rows,
    make_event,
    failing,
    create_df,
    collect_tuples,
    utc,
)
from tillhouse.functions.events import filter_events_with_id
from tillhouse.functions.messages import decode_events, encode_events
from tillhouse.plans import models
from tillhouse.plans.loading import TableSink
from tillhouse.plans.marts import update_marts
from tillhouse.schema import EVENT, MESSAGE
from tillhouse.sources.inputs import RAW_EVENTS, TOPIC_MESSAGES
from tillhouse.sources.topics import KafkaTopic, MessageFolder
from tillhouse.streaming import live
from tillhouse.streaming.ingest import outcome_listener, quarantining_sink, start_ingest
from tillhouse.streaming.monitor import get_fault_table, start_monitor

# Two boundaries fall in high-traffic hours so that sessions, windows and carts span micro-batches.
DELIVERY_ENDS = (
    utc(2000, 1, 1),
    utc(2024, 2, 18, 0, 30),
    utc(2024, 2, 26, 1),
    utc(2024, 3, 9),
    utc(2100, 1, 1),
)


@pytest.fixture
def inbox(tmp_path):
    return MessageFolder(str(tmp_path))


@pytest.fixture
def deliveries(spark, awkward_data):
    messages = TOPIC_MESSAGES.read(spark, awkward_data)
    appended_at = col("appended_at")
    return [
        messages.where((appended_at >= start) & (appended_at < end))
        for start, end in pairwise(DELIVERY_ENDS)
    ]


def deliver_and_process(inbox, deliveries, start_query, failures):
    """Deliver and process each batch in turn. If a failure is injected, assert the first attempt fails, then retry."""
    for messages, failure in zip(deliveries, failures, strict=True):
        inbox.deliver(messages)
        if failure:
            with failure, pytest.raises(StreamingQueryException, match="Outage"):
                start_query().awaitTermination()
        start_query().awaitTermination()


def test_ingest_recovers_from_failures_before_and_after_write(
    spark, awkward_data, warehouse, inbox, deliveries
):
    raw_table, reports = warehouse.raw_events, []
    raw_table.append(RAW_EVENTS.read(spark, awkward_data))

    def start_query():
        checkpoint = warehouse.checkpoint("ingest")
        return start_ingest(
            inbox.stream(spark),
            TableSink(raw_table),
            checkpoint,
            on_batch=reports.append,
        )

    deliver_and_process(
        inbox,
        deliveries,
        start_query,
        [
            None,
            failing(raw_table, "append"),
            failing(raw_table, "append", after=True),
            None,
        ],
    )
    start_query().awaitTermination()

    assert_matches_named_sql(raw_table.read(), "stream_ingest_resume", awkward_data)
    assert [report.offered for report in reports] == [
        messages.count() for messages in deliveries
    ]
    assert [report.load_id.rpartition("-")[2] for report in reports] == [
        "0",
        "1",
        "2",
        "3",
    ]


def test_quarantine_marts_and_totals_recover_from_failures(
    spark, awkward_data, warehouse, inbox, deliveries
):
    warehouse.raw_events.append(
        filter_events_with_id(RAW_EVENTS.read(spark, awkward_data))
    )
    (totals,) = live.open_live_tables(warehouse, create=["user_totals"])
    sink = quarantining_sink(warehouse, [outcome_listener(warehouse), totals])

    def start_query(checkpoint_name="ingest"):
        checkpoint = warehouse.checkpoint(checkpoint_name)
        return start_ingest(
            inbox.stream(spark),
            sink,
            checkpoint,
            on_batch=lambda _: update_marts(warehouse),
        )

    failures = [
        failing(warehouse.raw_events, "append"),
        failing(warehouse.fact_events, "append"),
        None,
        None,
    ]
    deliver_and_process(inbox, deliveries, start_query, failures)
    assert_matches_named_sql(
        warehouse.message_outcomes.read(), "stream_ingest_quarantine", awkward_data
    )

    start_query("replay").awaitTermination()
    messages_without_id = (
        decode_events(inbox.read(spark))
        .where("event_id IS NULL")
        .select(*MESSAGE.names)
    )
    assert_same_rows(warehouse.quarantined_messages.read(), messages_without_id)
    assert_matches_named_sql(totals.read(), "stream_user_totals", awkward_data)

    staged = models.stage(warehouse.raw_events.read())
    assert staged.count() == filter_events_with_id(staged).count()
    assert_same_rows(warehouse.fact_events.read(), models.event_fact(staged))
    assert_same_rows(warehouse.dim_product.read(), models.product_dimension(staged))
    assert_same_rows(warehouse.dim_date.read(), models.date_dimension(staged))


def test_checkpoint_loss_mid_batch_does_not_double_count(
    spark, awkward_data, warehouse, inbox, deliveries
):
    kpis, trending = live.open_live_tables(
        warehouse, create=["hourly_kpis", "trending_products"]
    )
    sink = TableSink(warehouse.raw_events, [kpis, trending])

    def run_ingest(checkpoint_name):
        start_ingest(
            inbox.stream(spark), sink, warehouse.checkpoint(checkpoint_name)
        ).awaitTermination()

    inbox.deliver(deliveries[0])
    run_ingest("lost")
    inbox.deliver(deliveries[1])
    with failing(warehouse.raw_events, "append"), pytest.raises(
        StreamingQueryException
    ):
        run_ingest("lost")
    inbox.deliver(deliveries[2].union(deliveries[3]))
    run_ingest("replay")

    assert_matches_named_sql(kpis.read(), "stream_hourly_kpis", awkward_data)
    assert_matches_named_sql(trending.read(), "stream_trending_products", awkward_data)


def test_monitor_counts_each_message_once_across_restarts(
    spark, awkward_data, warehouse, inbox, deliveries
):
    fault_table = get_fault_table(warehouse)
    failures = [
        None,
        failing(fault_table, "upsert"),
        failing(fault_table, "upsert", after=True),
        None,
    ]
    checkpoint = warehouse.checkpoint("monitor")
    deliver_and_process(
        inbox,
        deliveries,
        lambda: start_monitor(inbox.stream(spark), fault_table, checkpoint),
        failures,
    )
    assert_matches_named_sql(fault_table.read(), "stream_quality_monitor", awkward_data)


def test_running_ingest_processes_new_messages(spark, warehouse, inbox):
    reports = []
    sink = TableSink(warehouse.raw_events)
    checkpoint = warehouse.checkpoint("ingest")
    query = start_ingest(
        inbox.stream(spark), sink, checkpoint, "100 milliseconds", reports.append
    )
    try:
        for sent_count, event_id in enumerate("aba", 1):
            inbox.publish(
                encode_events(create_df(spark, [make_event(event_id)], EVENT))
            )
            deadline = time.monotonic() + 60
            while (
                sum(report.offered for report in reports) < sent_count
                and time.monotonic() < deadline
            ):
                query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        warehouse.raw_events.view.read(), [make_event("a"), make_event("b")]
    )
    assert sorted(
        collect_tuples(inbox.read(spark).select("partition_no", "log_offset"))
    ) == [(0, 0), (0, 1), (0, 2)]


def test_missing_message_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        MessageFolder(str(tmp_path / "mistyped")).stream(spark)


def test_kafka_reads_from_earliest_and_tolerates_expired_offsets(spark):
    options = KafkaTopic(
        "broker:9092", "clicks", {"maxOffsetsPerTrigger": "500"}
    ).reader_options()
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "clicks",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages = KafkaTopic.as_messages(
        create_df(spark, [(None, b"{}", "clicks", 2, 7, utc(2024, 1, 1))], kafka_schema)
    )
    assert messages.schema == MESSAGE
    assert collect_tuples(messages) == [(2, 7, utc(2024, 1, 1), b"{}")]
