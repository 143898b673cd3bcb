"""Stream JSON messages from a topic into a table, deduplicating by event id."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.messages import decode_events
from tillhouse.operators.joins import semi_join
from tillhouse.plans.loading import (
    EventSink,
    LoadListener,
    LoadReport,
    EventBatch,
    TableSink,
    load_events,
    warehouse_sink,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schema import ARRIVAL_ORDER, MESSAGE_POSITION
from tillhouse.session import cached
from tillhouse.streaming.runner import start_foreach_batch

INSERTED = "inserted"
DUPLICATE = "duplicate"
QUARANTINED = "quarantined"


def start_ingest(
    messages: DataFrame,
    sink: EventSink,
    checkpoint: str,
    interval: str | None = None,
    on_batch: Callable[[LoadReport], object] | None = None,
) -> StreamingQuery:
    """Start parsing a stream of messages and loading each micro-batch into `sink`, in arrival order.

    Deduplication uses the ids stored in the sink instead of a watermark and state store, so late events are
    never dropped and ids never expire. Each batch's report is logged and passed to `on_batch`, which runs as
    part of the batch and is retried with it on failure. See `start_foreach_batch` for `checkpoint` and `interval`.
    """

    def load_batch(batch: DataFrame, load_id: str) -> None:
        # The payload is only needed to quarantine messages without an id.
        quarantine_payload = when(col("event_id").isNull(), col("payload"))
        with cached(
            decode_events(_repartition_for_parallelism(batch)).withColumn(
                "payload", quarantine_payload
            )
        ) as parsed:
            report = load_events(sink, parsed, ARRIVAL_ORDER, load_id)
        if on_batch:
            on_batch(report)

    return start_foreach_batch(messages, load_batch, checkpoint, interval)


def quarantining_sink(
    warehouse: Warehouse, listeners: Sequence[LoadListener] = ()
) -> TableSink:
    """Return a raw table sink that quarantines messages without an id, which would block every refresh.

    They are written to `quarantined_messages` with their position and original payload. Replays are idempotent.
    """
    quarantine = warehouse.quarantined_messages

    def write_to_quarantine(batch: EventBatch, rejected: DataFrame) -> None:
        if quarantine.exists():
            already_quarantined = semi_join(
                quarantine.read(), rejected, ARRIVAL_ORDER, batch.size
            )
            rejected = rejected.join(
                already_quarantined, list(ARRIVAL_ORDER), "left_anti"
            )
        quarantine.append(rejected, batch.load_id)

    return warehouse_sink(warehouse, listeners, write_to_quarantine)


def outcome_listener(warehouse: Warehouse) -> LoadListener:
    """Return a listener for a quarantining sink that records each message's outcome in `message_outcomes`."""

    def record_outcomes(batch: EventBatch, inserted: DataFrame) -> None:
        inserted_outcomes = inserted.select(
            *MESSAGE_POSITION, lit(INSERTED).alias("outcome")
        )
        fallback_outcome = when(col("event_id").isNull(), QUARANTINED).otherwise(
            DUPLICATE
        )
        joined = batch.rows.join(inserted_outcomes, list(MESSAGE_POSITION), "left")
        outcomes = joined.withColumn("outcome", coalesce("outcome", fallback_outcome))
        warehouse.message_outcomes.append(outcomes, batch.load_id)

    return record_outcomes


def _repartition_for_parallelism(messages: DataFrame) -> DataFrame:
    """Repartition a batch that would leave most cores idle; parsing costs far more than the shuffle."""
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() > cores // 2:
        return messages
    return messages.repartition(cores, *MESSAGE_POSITION)
