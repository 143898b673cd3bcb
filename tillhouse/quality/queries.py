"""Data quality checks and audits over the input tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Unique,
    run_checks,
)
from tillhouse.operators.dedup import distinct_keys, split_by_uniqueness
from tillhouse.plans import models
from tillhouse.plans.warehouse import MART_CHECKS, RAW_CHECKS
from tillhouse.quality import delivery, drift, events, loads
from tillhouse.schema import EVENT_TYPES
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.inputs import EVENT_BATCHES, RAW_EVENTS, TOPIC_MESSAGES


def check_suite(
    spark: SparkSession,
    data_dir: str,
    checks: Sequence[Check] = RAW_CHECKS + MART_CHECKS,
) -> DataFrame:
    """Run the warehouse checks on the raw events and the marts derived from them, and report failures per check.

    Event IDs are counted once, by hash. Only rows with a null ID or a repeated hash can be duplicates or fail the
    unique and not-null ID checks, so only those rows are compared in full. Both dimensions share one additional scan.
    """
    raw_events = RAW_EVENTS.read(spark, data_dir)

    def split_duplicate_candidates() -> tuple[DataFrame, DataFrame]:
        unique_df, candidates_df = split_by_uniqueness(raw_events, "event_id")
        return unique_df, materialize(candidates_df, "suspect-events")

    keys_df = distinct_keys(models.stage(raw_events), "product_key", "event_date")
    (unique_df, candidates_df), dim_members = run_concurrently(
        spark,
        [split_duplicate_candidates, lambda: materialize(keys_df, "dimension-members")],
    )
    candidate_facts = models.event_fact(models.stage(candidates_df))
    relations = {
        "raw_events": raw_events,
        "fact_events": models.fact_rows(models.stage(unique_df)).union(candidate_facts),
        "dim_product": models.product_dimension(dim_members),
        "dim_date": models.date_dimension(dim_members),
    }
    violation_candidates = {
        ("raw_events", "event_id"): candidates_df,
        ("fact_events", "event_id"): candidate_facts,
    }
    return run_checks(relations, checks, violation_candidates)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate event IDs in the incoming batches."""
    return Unique(EVENT_BATCHES.name, "event_id").violations(
        EVENT_BATCHES.read(spark, data_dir)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming rows with a null event ID, which would block the refresh."""
    return NotNull(EVENT_BATCHES.name, "event_id").violations(
        EVENT_BATCHES.read(spark, data_dir)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw event types that are not in `EVENT_TYPES`, with their row counts."""
    return AcceptedValues(RAW_EVENTS.name, "event_type", EVENT_TYPES).violations(
        RAW_EVENTS.read(spark, data_dir)
    )


def check_event_contract(
    spark: SparkSession,
    data_dir: str,
    user_keys: events.KeyRange = events.USER_KEYS,
    product_keys: events.KeyRange = events.PRODUCT_KEYS,
) -> DataFrame:
    """Count the raw events that violate each field rule in the producer's data contract."""
    return events.count_rule_failures(
        RAW_EVENTS.read(spark, data_dir),
        events.rule_violation_conditions(user_keys, product_keys),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null count, distinct count and value range."""
    return events.column_profile(RAW_EVENTS.read(spark, data_dir))


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming, inserted and skipped rows per event batch, with skips broken down by reason."""
    return loads.batch_counts(
        EVENT_BATCHES.read(spark, data_dir), RAW_EVENTS.read(spark, data_dir)
    )


def discarded_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming rows that deduplication drops even though they differ from the retained row."""
    return loads.discarded_conflicts(
        EVENT_BATCHES.read(spark, data_dir), RAW_EVENTS.read(spark, data_dir)
    )


def topic_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the raw table by hour to detect lost batches and backlog."""
    return loads.reconcile_topic(
        TOPIC_MESSAGES.read(spark, data_dir), RAW_EVENTS.read(spark, data_dir)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the topic, which ingestion silently skips."""
    return delivery.offset_gaps(TOPIC_MESSAGES.read(spark, data_dir))


def event_flow_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than an hour between events in the raw table."""
    return delivery.find_event_gaps(RAW_EVENTS.read(spark, data_dir))


def ingest_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from event time to topic arrival for each day."""
    return delivery.compute_ingest_lateness(TOPIC_MESSAGES.read(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and JSON types observed in the topic's payloads."""
    return drift.field_usage(TOPIC_MESSAGES.read(spark, data_dir))


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify messages with no event ID by cause, to distinguish producer errors from transport errors."""
    return drift.missing_id_reasons(TOPIC_MESSAGES.read(spark, data_dir))


def redelivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delays between the first message for an event ID and its redeliveries."""
    return loads.redelivery_delays(TOPIC_MESSAGES.read(spark, data_dir))


def id_respellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored or incoming IDs that would be overcounted because producers format them inconsistently."""
    return loads.id_respellings(
        EVENT_BATCHES.read(spark, data_dir), RAW_EVENTS.read(spark, data_dir)
    )
