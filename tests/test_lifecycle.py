"""Tests for event expiry, user erasure and quarantine recovery, including retries after write failures."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import Outage, assert_same_rows, make_event, failing, create_df, utc
from tillhouse.plans.erasure import erase_users
from tillhouse.plans.loading import load_events, warehouse_sink
from tillhouse.plans.marts import update_marts
from tillhouse.plans.retention import expire_events
from tillhouse.plans.snapshots import apply_extracts, snapshot_users
from tillhouse.schema import MESSAGE, OFFERED_EVENT, USER_EXTRACT
from tillhouse.streaming.recovery import recover_quarantine

HORIZON = utc(2024, 1, 1)

# Deliberately malformed synthetic payloads, each with its expected event id and recovery outcome.
QUARANTINED = [
    (b'{"EVENT_ID":"a","User_Key":7}', "a", "recovered"),
    (
        b' [ {"\\u0045vent_id" : "b", "event_type": "\\"EVENT_ID\\":"} ]',
        "b",
        "recovered",
    ),
    (b'[{"event_id":"a"}]', "a", "duplicate"),
    (b'{"Event_Id":"stored"}', "stored", "duplicate"),
    (b'[{"event_id":"c"},{"event_id":"d"}]', None, "unrepaired"),
    (b'[[{"event_id":"c"}]]', None, "unrepaired"),
    (b'{"inner":{"EVENT_ID":"c"}}', None, "unrepaired"),
    ('{"EVENT_İD":"c"}'.encode(), None, "unrepaired"),
    (b'[{"EVENT_ID":"c"}', None, "unrepaired"),
    (None, None, "unrepaired"),
]


def load_event_batch(warehouse, *events):
    batch_df = create_df(
        warehouse.spark, [(n, 0, *row) for n, row in enumerate(events)], OFFERED_EVENT
    )
    return load_events(warehouse_sink(warehouse), batch_df).inserted


def test_expiry_does_not_lose_or_double_count_events_with_loads_between_retries(
    warehouse,
):
    retained = [
        make_event("new"),
        make_event("timeless", event_ts=None),
        make_event("broken clock", event_ts=-(10**15)),
    ]
    load_event_batch(
        warehouse,
        *retained,
        make_event("old", event_ts=0, quantity=2),
        make_event(None, event_ts=0, amount=float("nan")),
    )
    for attempt, table in enumerate((warehouse.raw_events, warehouse.expired_totals)):
        with failing(table, "replace"), pytest.raises(Outage):
            expire_events(warehouse, HORIZON)
        assert (
            load_event_batch(
                warehouse,
                make_event("old"),
                make_event(f"late{attempt}", event_ts=1, amount=1.5),
            )
            == 1
        )

    assert [expire_events(warehouse, HORIZON) for _ in range(2)] == [1, 0]
    assert_same_rows(warehouse.raw_events.read(), retained)
    assert_same_rows(
        warehouse.expired_totals.read(), [(date(1970, 1, 1), 1, "page_view", 4, 2, 3.0)]
    )


def test_erased_user_is_purged_from_data_files_and_not_reingested(spark, warehouse):
    retained = [make_event("other"), make_event("nobody's", user_key=None)]
    load_event_batch(warehouse, *retained, make_event("theirs", user_key=77))
    update_marts(warehouse)
    snapshot_users(warehouse, warehouse.raw_events.read(), HORIZON)
    users_df = create_df(spark, [(77,), (77,), (None,)], "user_key long")

    with failing(warehouse.fact_events.folder, "rename"), pytest.raises(Outage):
        erase_users(warehouse, users_df)
    report = erase_users(warehouse, users_df)
    assert report.removed == {
        "raw/events": 0,
        "marts/fact_events": 1,
        "snapshots/dim_user_snapshot": 1,
    }
    assert report.copies == []

    assert (
        load_event_batch(
            warehouse,
            make_event("theirs"),
            make_event("next", user_key=77),
            make_event(None, user_key=77),
        )
        == 0
    )
    assert load_event_batch(warehouse, make_event("next")) == 0
    apply_extracts(
        warehouse,
        create_df(
            spark, [(77, "USER-77", "User 77", "New", utc(2024, 2, 1))], USER_EXTRACT
        ),
    )
    assert_same_rows(warehouse.raw_events.read(), retained)
    files = Path(warehouse.location.removeprefix("file:")).rglob("*.parquet")
    files_with_user = [
        path
        for path in files
        if 77 in pq.ParquetFile(path).read().to_pydict().get("user_key", [])
    ]
    assert [path.parents[2].name for path in files_with_user] == ["erased_users"]


@pytest.mark.parametrize("stopped", [False, True])
def test_recovery_loads_repairable_messages_once_and_leaves_others_quarantined(
    spark, warehouse, stopped
):
    messages = [
        (0, offset, HORIZON, payload)
        for offset, (payload, _, _) in enumerate(QUARANTINED)
    ]
    warehouse.quarantined_messages.append(create_df(spark, messages, MESSAGE))
    load_event_batch(warehouse, make_event("stored"))
    if stopped:
        with failing(warehouse.quarantined_messages, "replace"), pytest.raises(Outage):
            recover_quarantine(warehouse)
    else:
        outcomes_df = recover_quarantine(warehouse).select(
            "log_offset", "event_id", "outcome"
        )
        assert_same_rows(
            outcomes_df,
            [(offset, *expected) for offset, (_, *expected) in enumerate(QUARANTINED)],
        )

    recover_quarantine(warehouse)
    stored_df = warehouse.raw_events.read().select("event_id", "user_key", "event_type")
    assert_same_rows(
        stored_df,
        [("stored", 1, "page_view"), ("a", 7, None), ("b", None, '"EVENT_ID":')],
    )
    assert_same_rows(warehouse.quarantined_messages.read(), messages[4:])
