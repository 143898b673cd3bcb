"""Load audits: count incoming rows skipped as duplicates and find those with conflicting content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    lower,
    min_by,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from tillhouse.functions.clock import HOUR_MS, hour_start
from tillhouse.functions.events import filter_events_with_id
from tillhouse.functions.measures import sum_columns
from tillhouse.functions.messages import decode_events
from tillhouse.operators.dedup import first_row_per_key
from tillhouse.operators.joins import prefilter_for_join
from tillhouse.schema import ARRIVAL_ORDER, EVENT_FIELDS, OFFER_ORDER
from tillhouse.session import materialize

CONTENT_FIELDS = tuple(name for name in EVENT_FIELDS if name != "event_id")


def _content_struct() -> Column:
    """Build a struct of all event fields except the id. In struct comparisons, null equals null and NaN equals NaN."""
    return struct(*CONTENT_FIELDS)


def batch_counts(batches: DataFrame, target_df: DataFrame) -> DataFrame:
    """Count the rows each batch would insert into `target_df` or skip, broken down by reason.

    An id counts as new only in the first batch that contains it, so all batches are counted in a single pass.
    """
    id_counts = (
        filter_events_with_id(batches)
        .groupBy("event_id", "batch_id")
        .agg(count("*").alias("copies"))
    )
    first_occurrences = id_counts.groupBy("event_id").agg(
        F.min("batch_id").alias("batch_id"),
        min_by("copies", "batch_id").alias("copies"),
    )
    target_df = prefilter_for_join(target_df, batches, "event_id", batches.count())
    new_id_counts = (
        first_occurrences.join(target_df, "event_id", "left_anti")
        .groupBy("batch_id")
        .agg(
            count("*").alias("new_ids"),
            F.sum(col("copies") - 1).alias("repeated_in_batch"),
        )
    )
    batch_sizes = batches.groupBy("batch_id").agg(
        count("*").alias("offered"),
        count_if(col("event_id").isNull()).alias("without_id"),
    )
    inserted = col("new_ids") + col("without_id")
    return (
        batch_sizes.join(new_id_counts, "batch_id", "left")
        .fillna(0, ["new_ids", "repeated_in_batch"])
        .select(
            "batch_id",
            "offered",
            "without_id",
            (col("offered") - inserted - col("repeated_in_batch")).alias(
                "already_stored"
            ),
            "repeated_in_batch",
            "new_ids",
            inserted.alias("inserted"),
        )
    )


def discarded_conflicts(batches: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return incoming rows dropped as duplicates whose content differs from the row retained for their id."""
    incoming_df = filter_events_with_id(batches).select(
        "event_id", *OFFER_ORDER, _content_struct().alias("content")
    )
    content_by_id = incoming_df.groupBy("event_id").agg(
        min_by("content", struct(*OFFER_ORDER)).alias("first"),
        (F.min("content") != F.max("content")).alias("offers_differ"),
    )
    target_df = prefilter_for_join(target_df, batches, "event_id", batches.count())
    first_content = col("first")
    stored_content = col("stored")
    conflicts_df = (
        content_by_id.join(
            target_df.select("event_id", _content_struct().alias("stored")),
            "event_id",
            "left",
        )
        .where(col("offers_differ") | (stored_content != first_content))
        .select(
            "event_id",
            coalesce(stored_content, first_content).alias("kept"),
            when(stored_content.isNotNull(), "raw_events")
            .otherwise("event_batches")
            .alias("kept_from"),
        )
    )

    content = col("content")
    retained_content = col("kept")
    differing_fields = (
        when(~content[name].eqNullSafe(retained_content[name]), lit(name))
        for name in CONTENT_FIELDS
    )
    return (
        incoming_df.join(materialize(conflicts_df, "disputed-ids"), "event_id")
        .where(content != retained_content)
        .withColumn("differing_fields", concat_ws(",", *differing_fields))
        .select("arrival_no", "batch_id", "event_id", "kept_from", "differing_fields")
    )


def reconcile_topic(messages: DataFrame, target_df: DataFrame) -> DataFrame:
    """Count the topic's event ids that are missing, matching or different in `target_df`, by hour of first arrival."""
    source_df = decode_events(messages).select(
        "event_id", *ARRIVAL_ORDER, _content_struct().alias("sent")
    )
    joined_df = first_row_per_key(source_df, "event_id", ARRIVAL_ORDER).join(
        target_df.select("event_id", _content_struct().alias("stored")),
        "event_id",
        "left",
    )
    return joined_df.groupBy(
        hour_start(unix_millis("appended_at")).alias("hour_start")
    ).agg(
        count("*").alias("event_ids"),
        count_if(col("stored").isNull()).alias("missing"),
        count_if(col("stored") == col("sent")).alias("matching"),
        count_if(col("stored") != col("sent")).alias("differing"),
    )


def redelivery_delays(messages: DataFrame) -> DataFrame:
    """Count redelivered ids by the time between their first and last delivery, in power-of-two `hours` buckets.

    Use this to size the deduplication window: expiring ids any sooner would load later redeliveries as duplicates.
    """
    appended_us = unix_micros("appended_at")
    redelivered_df = (
        filter_events_with_id(decode_events(messages))
        .groupBy("event_id")
        .agg(
            (count("*") - 1).alias("extra_copies"),
            ((F.max(appended_us) - F.min(appended_us)) / (HOUR_MS * 1000)).alias(
                "span"
            ),
        )
        .where(col("extra_copies") > 0)
    )
    span_hours = ceil("span")
    bucket = (
        when(span_hours > 1, F.pow(2, length(F.bin(span_hours - 1))))
        .otherwise(1)
        .cast("long")
    )
    return redelivered_df.groupBy(bucket.alias("hours")).agg(
        count("*").alias("event_ids"), *sum_columns("extra_copies")
    )


def id_respellings(batches: DataFrame, target_df: DataFrame) -> DataFrame:
    """Find ids that would have multiple variants (`spellings`) after a load, differing only in case, braces or padding.

    Loads deduplicate on the exact id, so each variant is stored as a separate event.
    """
    ids = filter_events_with_id(
        target_df.select("event_id").union(batches.select("event_id"))
    )
    ids = ids.withColumn("plain_id", lower(btrim("event_id", lit(" {}"))))
    # Prefilter on non-canonical ids: they are rare, and any id with multiple variants has at least one.
    non_canonical_ids = materialize(
        ids.where("event_id <> plain_id").select("plain_id").distinct(), "respelled-ids"
    )
    return (
        ids.join(non_canonical_ids, "plain_id", "left_semi")
        .groupBy("plain_id")
        .agg(
            count_distinct("event_id").alias("spellings"),
            F.min("event_id").alias("first_spelling"),
            F.max("event_id").alias("last_spelling"),
        )
        .where(col("spellings") > 1)
    )
