"""Edge-case tests for timestamp arithmetic, dimension rules and the message format."""

import json
import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, make_event, create_df, collect_tuples, utc
from tillhouse.functions.clock import (
    EARLIEST_MS,
    LATEST_MS,
    instant,
    format_utc_timestamp,
)
from tillhouse.functions.messages import decode_events
from tillhouse.plans import models
from tillhouse.quality.drift import field_usage, missing_id_reasons
from tillhouse.schema import EVENT, EVENT_FIELDS, MESSAGE
from tillhouse.sources.inputs import RAW_EVENTS
from tillhouse.streaming.queries import publish_events

# Synthetic payloads, most of them intentionally malformed, paired with the expected decoded fields.
PAYLOADS = [
    (b'{"event_id":"a","user_key":1,"extra":true}', {"event_id": "a", "user_key": 1}),
    (b'{"event_id":"a","user_key":"7","quantity":2}', {"event_id": "a", "quantity": 2}),
    (b'{"user_key":3000000000,"quantity":3000000000}', {"user_key": 3_000_000_000}),
    (b'{"event_ts":9223372036854775808,"quantity":1.5,"amount":3}', {"amount": 3.0}),
    (b'{"user_key":[1,{"quantity":4}],"quantity":2}', {"quantity": 2}),
    (b'{"event_type":"NaN","amount":NaN}', {"event_type": "NaN", "amount": math.nan}),
    (b'{"event_type":"NaN","amount":"NaN"}', {"event_type": "NaN"}),
    (b'{"amount":"-Infinity"}', {}),
    (b'{"event_id":42}', {"event_id": "42"}),
    (b' {\n"event_id": " caf\\u00e9 "\n}\n', {"event_id": " café "}),
    (b'{"context":{"event_id":"inner"},"event_id":""}', {"event_id": ""}),
    (b'{"EVENT_ID":"a"}', {}),
    (b'{"event_id":"a\xff"}', {}),
    (b'[{"event_id":"a"}]', {}),
    (b'{"event_id":"a"} and more', {}),
    (b'{"event_id":"a"} junk }', {}),
    (b'{"event_id":"a","user_key":1}}', {}),
    (b'{"event_id":"a"}{"event_id":"b"}', {}),
    (b'{"event_id":"a"},{"event_id":"b"}', {}),
    (b'{"event_id":"a"},0]}', {}),
    (
        b'{"event_id":"}{ \\"}","more":{"a":[{}]},"amount":NaN}',
        {"event_id": '}{ "}', "amount": math.nan},
    ),
    (b'{"event_id":"a","amount":"\\u004EaN"}', {"event_id": "a"}),
    (b'{"amount":1e999}', {"amount": math.inf}),
    (b"{'event_id':'a'}", {}),
    (b"not json", {}),
    (b"", {}),
    (None, {}),
]


def test_decoding_preserves_valid_fields(spark):
    messages_df = create_df(
        spark, enumerate(payload for payload, _ in PAYLOADS), "n int, payload binary"
    )
    expected = [
        (n, *(fields.get(name) for name in EVENT_FIELDS))
        for n, (_, fields) in enumerate(PAYLOADS)
    ]
    assert_same_rows(decode_events(messages_df).drop("payload"), expected)


def test_audits_classify_trailing_text_as_malformed_and_escaped_nan_as_string(spark):
    # These payloads are intentionally malformed.
    trailing_text_payloads = [
        b'{"event_id":"a"} junk }',
        b'{"event_id":"a","user_key":1}}',
        b'{"event_id":"a"}{"event_id":"b"}',
    ]
    payloads = [*trailing_text_payloads, b'{"event_id":"a","amount":"\\u004EaN"}']
    messages_df = create_df(
        spark,
        [
            (0, offset, utc(2024, 3, 1), payload)
            for offset, payload in enumerate(payloads)
        ],
        MESSAGE,
    )
    usage_df = field_usage(messages_df).select("field_name", "json_type", "messages")
    assert_same_rows(usage_df, [("event_id", "string", 1), ("amount", "string", 1)])
    assert_same_rows(
        missing_id_reasons(messages_df).select("reason", "messages"),
        [("broken_object", 3)],
    )


def test_truncated_payloads_decode_to_all_nulls(spark):
    full_payload = b'{"context": {"a": [1]}, "event_id": "x", "user_key": "7", "product_key": {"b": 2}, "amount": 1.5}'
    messages_df = create_df(
        spark,
        [(full_payload[:length],) for length in range(len(full_payload))],
        "payload binary",
    )
    assert set(collect_tuples(decode_events(messages_df).drop("payload"))) == {
        (None,) * len(EVENT_FIELDS)
    }


def test_published_events_round_trip(spark, data_dir):
    published = collect_tuples(publish_events(spark, data_dir))
    raw_events = collect_tuples(RAW_EVENTS.read(spark, data_dir))
    decoded_events = [json.loads(row[-1]) for row in published]

    assert_same_rows([row[:-1] for row in published], raw_events)
    assert_same_rows([tuple(event.values()) for event in decoded_events], raw_events)
    assert {tuple(event) for event in decoded_events} == {EVENT_FIELDS}


@pytest.mark.parametrize(
    ("event_ts", "moment", "day_of_week", "day_type"),
    [
        (1704499199999, utc(2024, 1, 5, 23, 59, 59, 999_000), 5, "Weekday"),
        (1704499200000, utc(2024, 1, 6), 6, "Weekend"),
        (1704671999999, utc(2024, 1, 7, 23, 59, 59, 999_000), 0, "Weekend"),
        (1709164800123, utc(2024, 2, 29, 0, 0, 0, 123_000), 4, "Weekday"),
        (-1, utc(1969, 12, 31, 23, 59, 59, 999_000), 3, "Weekday"),
        (EARLIEST_MS, utc(1, 1, 1), 1, "Weekday"),
        (LATEST_MS, utc(9999, 12, 31, 23, 59, 59, 999_000), 5, "Weekday"),
        (LATEST_MS + 1, None, None, "Weekday"),
        (None, None, None, "Weekday"),
    ],
)
def test_timestamps_and_dates_are_exact_in_utc(
    spark, event_ts, moment, day_of_week, day_type
):
    staged_df = models.stage(
        create_df(spark, [make_event("a", event_ts=event_ts)], EVENT)
    )
    expected_date = moment and date(moment.year, moment.month, moment.day)
    assert collect_tuples(staged_df.select("event_timestamp", "event_date")) == [
        (moment, expected_date)
    ]
    assert collect_tuples(
        models.date_dimension(staged_df).select("day_of_week", "day_type")
    ) == [(day_of_week, day_type)]


def test_derives_dimension_attributes_from_key(spark):
    expected = [
        (
            0,
            "PROD-0",
            "Product 0",
            "Electronics",
            Decimal("0.0"),
            "USER-0",
            "User 0",
            "Premium",
        ),
        (1, "PROD-1", "Product 1", "Home", Decimal("10.0"), "USER-1", "User 1", "New"),
        (
            2,
            "PROD-2",
            "Product 2",
            "Toys",
            Decimal("20.0"),
            "USER-2",
            "User 2",
            "Active",
        ),
        (
            6,
            "PROD-6",
            "Product 6",
            "Apparel",
            Decimal("60.0"),
            "USER-6",
            "User 6",
            "Premium",
        ),
        (
            12,
            "PROD-12",
            "Product 12",
            "Electronics",
            Decimal("120.0"),
            "USER-12",
            "User 12",
            "Premium",
        ),
        (
            -2,
            "PROD--2",
            "Product -2",
            "Toys",
            Decimal("-20.0"),
            "USER--2",
            "User -2",
            "Active",
        ),
        (None, None, None, "Toys", None, None, None, "New"),
    ]
    events_df = create_df(
        spark,
        [make_event(None, user_key=row[0], product_key=row[0]) for row in expected * 2],
        EVENT,
    )
    assert_same_rows(models.product_dimension(events_df), [row[:5] for row in expected])
    assert_same_rows(
        models.current_users(events_df), [(row[0], *row[5:]) for row in expected]
    )


def test_utc_formatting_ignores_session_timezone_dst_gap(spark):
    dst_gap_timestamp = instant(datetime(2024, 3, 10, 2, 30, 0, 7))
    assert (
        spark.range(1).select(format_utc_timestamp(dst_gap_timestamp)).first()[0]
        == "2024-03-10 02:30:00.000007"
    )
