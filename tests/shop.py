"""Generate a small synthetic shop dataset covering the edge cases that the table contracts allow.

All IDs, names and corrupted payloads are synthetic test data. The data is skewed: one user, one event ID, one topic
partition and one history key each account for about a third of their table's rows. Timestamps are coarse-grained so
that ties and exact boundaries (30 minutes, an hour, a day, a week) are common.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import utc
from tillhouse.functions.clock import (
    DAY_MS,
    EARLIEST_MS,
    HOUR_MS,
    LATEST_MS,
    MINUTE_MS,
    epoch_ms,
)
from tillhouse.schema import CART, EVENT_FIELDS, EVENT_TYPES, MESSAGE, PURCHASE, VIEW
from tillhouse.sources.inputs import (
    EVENT_BATCHES,
    RAW_EVENTS,
    TOPIC_MESSAGES,
    USER_EXTRACTS,
    USER_HISTORY,
)

INPUT_TABLES = (RAW_EVENTS, TOPIC_MESSAGES, EVENT_BATCHES, USER_HISTORY, USER_EXTRACTS)

FIRST_DAY = utc(2024, 2, 10)
LONG_LIMITS = (2**63 - 1, -(2**63))
EDGE_CASE_KEYS = (None, 0, -2, -7, 3_000_000_019, *LONG_LIMITS)
EDGE_CASE_VALUES = {
    "user_key": EDGE_CASE_KEYS,
    "product_key": EDGE_CASE_KEYS,
    "event_type": (None, "", "Purchase", "purchase ", "refund", "購入", "x" * 400),
    "quantity": (None, -1, 1000, 2**31 - 1),
    "amount": (None, math.nan, math.inf, -math.inf, -24.5, 0.001953125, 9000.0),
    "event_ts": (
        None,
        -1,
        0,
        1_708_000_000,
        EARLIEST_MS,
        EARLIEST_MS - 1,
        LATEST_MS,
        LATEST_MS + 1,
        *LONG_LIMITS,
    ),
}
EDGE_CASE_IDS = (
    "",
    " ",
    "a",
    "a ",
    "A",
    "café",
    "café",
    "\U0001f381",
    "￮",
    "relay/" * 40,
)
MALFORMED_PAYLOADS = (
    None,
    b"",
    b"{}",
    b"null",
    b"42",
    b"not json",
    b"\x80\xc3(",
    b'{"event_id": "bad-\xff"}',
    b'[{"event_id": "in-array"}]',
    b'{"EVENT_ID": "upper"}',
    b'{"event_id": "cut", "user_key": 1',
    b'{"context": {"event_id": "nested"}',
    b'{"event_id": 77, "user_key": "7", "quantity": 1.5, "amount": 3, "event_ts": 99999999999999999999}',
    b'{"event_id": "quoted", "amount": "NaN", "quantity": 3000000000, "gift": true, "note": "NaN \\" NaN"}',
    b'{"context": {"amount": 1}, "event_id": "extra", "tags": [NaN], "amount": NaN, "user_key": {"a": 1}}',
)
SEGMENTS = (
    "New",
    "Active",
    "Premium",
    "New",
    "Active",
    "Premium",
    None,
    "",
    "premium",
    "Unknown",
)


def _generate_event(rng: random.Random, event_id: str | None) -> dict:
    event_type = rng.choices(EVENT_TYPES, [5, 2, 3])[0]
    offset_ms = (
        rng.choice((0, 1, 2, 7, 8, 14, 15, 16, 17, 23, 28, 29, 30)) * DAY_MS
        + rng.randrange(-3, 6) * 30 * MINUTE_MS
    )
    event = {
        "event_id": event_id,
        "user_key": 1 if rng.random() < 1 / 3 else rng.randrange(2, 25),
        "product_key": rng.choice((1, 2, 3, 4, rng.randrange(5, 40))),
        "event_type": event_type,
        "quantity": rng.randrange(1, 6) if event_type in (CART, PURCHASE) else 0,
        "amount": rng.randrange(40, 2000) / 4 if event_type == PURCHASE else 0.0,
        "event_ts": epoch_ms(FIRST_DAY)
        + offset_ms
        + rng.choice((0, 0, 0, 1, -1, 59_999, 60_000)),
    }
    for name, values in EDGE_CASE_VALUES.items():
        if rng.random() < 0.04:
            event[name] = rng.choice(values)
    return event


def _generate_raw_events(rng: random.Random) -> list[dict]:
    events = [
        _generate_event(rng, event_id)
        for event_id in (*EDGE_CASE_IDS[::2], *(f"stored-{n}" for n in range(1500)))
    ]
    # Add a burst of bot traffic that spans midnight, plus duplicate rows with a null event ID.
    midnight_ms = epoch_ms(FIRST_DAY) + 5 * DAY_MS
    for n in range(60):
        bot_fields = {
            "user_key": 9,
            "event_type": VIEW,
            "event_ts": midnight_ms + (n - 30) * 3000,
        }
        events.append(_generate_event(rng, f"burst-{n}") | bot_fields)
    null_id_events = [_generate_event(rng, None) for _ in range(10)] + [
        dict.fromkeys(EVENT_FIELDS)
    ]
    return events + null_id_events * 2


def _generate_incoming_events(
    rng: random.Random, existing_events: list[dict], count: int
) -> list[dict]:
    incoming_events = [_generate_event(rng, event_id) for event_id in EDGE_CASE_IDS]
    for n in range(count):
        duplicate = rng.choice(rng.choice((existing_events, incoming_events)))
        hot, new, conflicting = (
            _generate_event(rng, event_id)
            for event_id in ("hot", f"new-{n}", duplicate["event_id"])
        )
        candidates = (hot, new, duplicate, conflicting, _generate_event(rng, None))
        incoming_events.append(rng.choices(candidates, [30, 50, 8, 8, 4])[0])
    rng.shuffle(incoming_events)
    return incoming_events


def _generate_topic_messages(
    rng: random.Random, existing_events: list[dict]
) -> list[dict]:
    incoming_events = _generate_incoming_events(rng, existing_events, 1400)
    encoded_events = [
        (json.dumps(event, ensure_ascii=rng.random() < 0.5).encode(), event["event_ts"])
        for event in incoming_events
    ]
    messages = []
    offsets = dict.fromkeys(range(4), 100)
    for payload, event_ts in encoded_events + [
        (payload, None) for payload in MALFORMED_PAYLOADS * 2
    ]:
        partition = rng.choice((0, 0, 1, 2, 3))
        offsets[partition] += rng.choices((1, 2, 50), [30, 1, 1])[0]
        elapsed_ms = (event_ts or 0) - epoch_ms(FIRST_DAY)
        if not 0 <= elapsed_ms < 60 * DAY_MS:
            elapsed_ms = rng.randrange(45) * DAY_MS
        delay_ms = rng.choice((0, 5, 5, 900, -2000, HOUR_MS, HOUR_MS + 1, 12 * DAY_MS))
        appended_at = FIRST_DAY + timedelta(
            milliseconds=elapsed_ms + delay_ms, microseconds=rng.choice((0, 0, 1))
        )
        messages.append(
            dict(
                zip(
                    MESSAGE.names, (partition, offsets[partition], appended_at, payload)
                )
            )
        )
    return messages


def _make_user(key: int | None, segment: str | None) -> dict:
    return {
        "user_key": key,
        "user_id": f"USER-{key}",
        "user_name": f"User {key}",
        "segment": segment,
    }


def _generate_user_history(rng: random.Random) -> list[dict]:
    versions = []
    for n in range(150):
        key = 1 if n % 3 == 0 else rng.choice((None, -2, *range(2, 21), *range(30, 50)))
        start = FIRST_DAY + timedelta(
            hours=12 * rng.randrange(-8, 72), microseconds=rng.choice((0, 0, 0, 1))
        )
        end = (
            start + timedelta(hours=12 * rng.choice((-2, 0, 1, 1, 2, 4, 9, 30)))
            if rng.random() < 0.7
            else None
        )
        timestamps = {"updated_at": start, "valid_from": start, "valid_to": end}
        versions.append(
            _make_user(key, rng.choice(SEGMENTS))
            | {"scd_id": f"{rng.getrandbits(128):032x}"}
            | timestamps
        )
    return versions + rng.choices(versions, k=15)


def _generate_user_extracts(rng: random.Random) -> list[dict]:
    rows = []
    for key in (None, -2, *range(60)):
        segment = rng.choice(SEGMENTS)
        for day in (11, 13, 15, 19, 23):
            segment = rng.choice(SEGMENTS) if rng.random() < 0.4 else segment
            row = _make_user(key, segment) | {"extracted_at": utc(2024, 3, day)}
            renamed = row | {"user_name": "Renamed"}
            rows += rng.choices(
                ([row], [], [row, row], [renamed], [row, renamed]), [12, 2, 2, 2, 2]
            )[0]
    return rows


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    existing_events = _generate_raw_events(rng)
    incoming_events = _generate_incoming_events(rng, existing_events, 600)
    arrival_numbers = rng.sample(range(10_000), len(incoming_events))
    return {
        RAW_EVENTS.name: existing_events,
        TOPIC_MESSAGES.name: _generate_topic_messages(rng, existing_events),
        EVENT_BATCHES.name: [
            {"arrival_no": arrival_no, "batch_id": rng.choice((-1, 0, 4))} | event
            for arrival_no, event in zip(arrival_numbers, incoming_events)
        ],
        USER_HISTORY.name: _generate_user_history(rng),
        USER_EXTRACTS.name: _generate_user_extracts(rng),
    }


def write_tables(
    data_dir: Path, tables: dict[str, list[dict]], num_files: int = 2
) -> str:
    """Write each input table to `data_dir`, split round-robin across Parquet files. Missing tables are written empty."""
    for table in INPUT_TABLES:
        path = Path(table.path(str(data_dir)))
        path.mkdir(parents=True)
        for part in range(num_files):
            arrow_table = pa.Table.from_pylist(
                tables.get(table.name, [])[part::num_files],
                to_arrow_schema(table.schema),
            )
            pq.write_table(arrow_table, path / f"part-{part}.parquet")
    return str(data_dir)
