"""Recover quarantined messages that lenient parsing can repair. Stop the ingest job first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.messages import decode_events_with_repairs
from tillhouse.operators.dedup import split_by_null_key
from tillhouse.plans.loading import LoadListener, load_events, warehouse_sink
from tillhouse.plans.upkeep import rewrite
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schema import ARRIVAL_ORDER, EVENT_FIELDS, MESSAGE_POSITION
from tillhouse.session import materialize
from tillhouse.streaming.ingest import DUPLICATE

RECOVERED, UNREPAIRED = "recovered", "unrepaired"


def recover_quarantine(
    warehouse: Warehouse, listeners: Sequence[LoadListener] = ()
) -> DataFrame:
    """Load the quarantined messages that have an id after repair, and leave only the rest in quarantine.

    Returns every message's position, its fields after repair and its `outcome`: recovered, duplicate or unrepaired.
    The raw table is loaded first and is deduplicated by id, so retrying after a partial failure loses no data;
    messages that were already loaded are reported as duplicates.
    """
    quarantine = warehouse.quarantined_messages
    sink = warehouse_sink(warehouse, listeners)
    loads = quarantine.loads()
    messages = materialize(
        decode_events_with_repairs(quarantine.read()), "repaired-messages"
    )
    repaired, unrepaired = split_by_null_key(messages, "event_id")
    n_repaired = repaired.count()
    recovered = materialize(
        sink.unseen(repaired, ARRIVAL_ORDER, n_repaired), "recovered-events"
    )
    if n_repaired:
        load_events(sink, recovered, ARRIVAL_ORDER)
        rewrite(quarantine, loads, unrepaired, unrepaired.count())

    recovered_outcomes = recovered.select(
        *ARRIVAL_ORDER, lit(RECOVERED).alias("outcome")
    )
    outcome = coalesce(
        "outcome", when(col("event_id").isNull(), UNREPAIRED).otherwise(DUPLICATE)
    )
    joined = messages.join(recovered_outcomes, list(ARRIVAL_ORDER), "left")
    return joined.select(*MESSAGE_POSITION, *EVENT_FIELDS, outcome.alias("outcome"))
