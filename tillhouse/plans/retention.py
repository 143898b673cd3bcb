"""Data retention: roll up expired raw events into daily totals. Stop all writers to the raw table first."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.clock import epoch_ms, event_date, has_valid_time
from tillhouse.functions.measures import is_finite, sum_columns, total
from tillhouse.plans.upkeep import retire_ids, rewrite
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.tables import new_load_id

_GROUP_KEYS = ("date_key", "product_key", "event_type")


def expire_events(warehouse: Warehouse, cutoff: datetime) -> int:
    """Roll up raw rows older than `cutoff` into `expired_totals`, delete them and return the expired row count.

    Rows without a valid timestamp never expire. Expired ids are retired so that redeliveries are still deduplicated,
    and late-arriving events are added to the totals on the next run. The marts drop the rows on their next rebuild.

    The raw table rewrite is the commit point. New totals are staged in a separate table and merged, by this run or the
    next, only once the raw table has their load id. An interrupted run therefore never loses or double-counts events.
    """
    _merge_pending_totals(warehouse)
    raw_table = warehouse.existing_raw_events()
    loads = raw_table.loads()
    raw_df = raw_table.read()
    is_expired = has_valid_time() & (col("event_ts") < epoch_ms(cutoff))
    expired_df = raw_df.where(is_expired)
    retained_df = raw_df.where(~is_expired.eqNullSafe(True))
    expired_count = expired_df.count()
    if expired_count:
        load_id = new_load_id()
        retire_ids(warehouse, expired_df, expired_count)
        warehouse.expiring_totals.replace(daily_totals(expired_df), load_id)
        rewrite(
            raw_table,
            loads,
            retained_df,
            raw_df.count() - expired_count,
            load_id=load_id,
        )
        _merge_pending_totals(warehouse)
    return expired_count


def daily_totals(events: DataFrame) -> DataFrame:
    """Aggregate event count, units and finite amounts by UTC date, product and event type, including null keys."""
    amount = col("amount")
    return (
        events.withColumn("date_key", event_date())
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("events"),
            total(col("quantity")).alias("units"),
            total(when(is_finite(amount), amount)).alias("amount"),
        )
    )


def all_time_totals(warehouse: Warehouse) -> DataFrame:
    """Return all-time `daily_totals`: the stored totals (flagged `expired`) plus those of the retained raw rows."""
    expired_df = warehouse.expired_totals.read().withColumn("expired", lit(True))
    retained_df = daily_totals(warehouse.raw_events.read()).withColumn(
        "expired", lit(False)
    )
    return expired_df.unionByName(retained_df).select(
        *_GROUP_KEYS, "expired", "events", "units", "amount"
    )


def _merge_pending_totals(warehouse: Warehouse) -> None:
    pending = warehouse.expiring_totals
    totals = warehouse.expired_totals
    for load in pending.loads():
        if warehouse.raw_events.has_load(load.load_id) and not totals.has_load(
            load.load_id
        ):
            merged_df = (
                totals.read()
                .union(pending.read())
                .groupBy(*_GROUP_KEYS)
                .agg(*sum_columns("events", "units", "amount"))
            )
            totals.replace(merged_df, load.load_id)
