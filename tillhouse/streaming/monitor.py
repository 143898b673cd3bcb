"""Monitor the topic for messages that will fail the warehouse data quality checks, independently of ingestion."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, unix_millis
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import event_time, hour_start
from tillhouse.functions.messages import decode_events
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schema import EVENT_TYPES, struct_of
from tillhouse.sources.keyed import KeyedTable
from tillhouse.streaming.runner import start_foreach_batch

HOURLY_FAULTS_SCHEMA = struct_of(
    hour_start="timestamp",
    messages="long",
    no_id="long",
    no_product="long",
    no_time="long",
    bad_type="long",
    faulty="long",
    fault_rate="double",
)


def hourly_faults(messages: DataFrame) -> DataFrame:
    """Count the messages failing each check, and any check, per arrival hour. Accepts streaming or batch input."""
    fault_conditions = {
        "no_id": col("event_id").isNull(),
        "no_product": col("product_key").isNull(),
        "no_time": event_time().isNull(),
        "bad_type": ~col("event_type").isin(*EVENT_TYPES),
    }
    fault_conditions["faulty"] = reduce(or_, fault_conditions.values())
    return (
        decode_events(messages)
        .groupBy(hour_start(unix_millis("appended_at")).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            *(
                count_if(condition).alias(name)
                for name, condition in fault_conditions.items()
            )
        )
        .withColumn("fault_rate", col("faulty") / col("messages"))
    )


def get_fault_table(warehouse: Warehouse) -> KeyedTable:
    """Return the warehouse table that stores the `hourly_faults` results."""
    return warehouse.live_table("hourly_faults", HOURLY_FAULTS_SCHEMA, ["hour_start"])


def start_monitor(
    messages: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts `hourly_faults` into `table`.

    The streaming state is one row per hour, so it needs no watermark. Each batch writes the updated totals of
    the affected hours, so replaying it after a restart is idempotent.
    """
    return start_foreach_batch(
        hourly_faults(messages),
        lambda batch, _: table.upsert(batch),
        checkpoint,
        interval,
        "update",
    )
