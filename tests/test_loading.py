"""Tests for insert-if-absent event loading."""

import pytest

from tests.support import make_event, create_df
from tillhouse.plans.loading import LoadReport, TableSink, load_events
from tillhouse.schema import EVENT, OFFERED_EVENT

# Pairs of event id and quantity, in arrival order.
BATCHES = {
    0: [("a", 1), ("b", 2), ("a", 9)],
    2: [("b", 7), ("c", 3), ("b ", 5), (None, 4), (None, 4)],
}
DEDUPLICATED_ROWS = [("a", 1), ("b", 2), ("c", 3), ("b ", 5), (None, 4), (None, 4)]
EXPECTED_EVENTS = [
    make_event(event_id, quantity=n) for event_id, n in DEDUPLICATED_ROWS
]


@pytest.fixture
def batches(spark):
    events = [
        (batch_id, *make_event(event_id, quantity=n))
        for batch_id, rows in BATCHES.items()
        for event_id, n in rows
    ]
    return create_df(
        spark,
        reversed([(arrival_no, *event) for arrival_no, event in enumerate(events)]),
        OFFERED_EVENT,
    )


def test_empty_batch_does_not_create_the_table(spark, warehouse, batches):
    assert load_events(
        TableSink(warehouse.raw_events), batches.limit(0), load_id="idle"
    ) == LoadReport("idle", 0, 0)
    assert not warehouse.raw_events.exists()
    assert not spark.catalog.databaseExists(warehouse.raw_events.view.namespace)
