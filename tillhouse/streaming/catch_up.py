"""End-to-end pipeline from topic messages to a validated star schema."""

from datetime import datetime

from tillhouse.plans.refresh import RefreshReport, refresh
from tillhouse.plans.settings import DEFAULT_SETTINGS, Settings
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.topics import Topic
from tillhouse.streaming.ingest import quarantining_sink, start_ingest
from tillhouse.streaming.live import open_live_tables


def ingest_and_refresh(
    topic: Topic,
    warehouse: Warehouse,
    run_at: datetime,
    checkpoint: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> RefreshReport:
    """Ingest messages published since the last run, quarantine those without an id, and refresh the warehouse."""
    checkpoint = checkpoint or warehouse.checkpoint("ingest")
    sink = quarantining_sink(warehouse, open_live_tables(warehouse))
    start_ingest(topic.stream(warehouse.spark), sink, checkpoint).awaitTermination()
    warehouse.raw_events.create_if_absent()
    return refresh(warehouse, run_at, settings=settings)
