"""Tests for scans and shuffles in the core jobs' physical plans, and for scratch path resolution."""

import re
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_same_rows,
    make_event,
    create_df,
    get_physical_plan,
    settings,
)
from tillhouse.analytics.sales import top_products
from tillhouse.functions.clock import HOUR_MS, WEEK_MS
from tillhouse.functions.messages import decode_events
from tillhouse.operators.dedup import get_rows_to_insert
from tillhouse.operators.joins import prefilter_for_join
from tillhouse.plans import models
from tillhouse.plans.loading import TableSink, load_events
from tillhouse.quality.queries import check_suite
from tillhouse.schema import CART, EVENT, OFFER_ORDER, OFFERED_EVENT, PURCHASE
from tillhouse.session import BROADCAST_BYTES, new_scratch_path
from tillhouse.sources.inputs import EVENT_BATCHES, RAW_EVENTS, TOPIC_MESSAGES
from tillhouse.streaming import live


@pytest.fixture
def raw(spark, sample_data):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": 1000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield RAW_EVENTS.read(spark, sample_data)


@pytest.mark.parametrize(
    ("dimension", "column"),
    [
        (models.product_dimension, "product_key"),
        (models.date_dimension, "event_ts"),
        (models.current_users, "user_key"),
    ],
)
def test_dimension_reads_one_column_and_shuffles_once(raw, dimension, column):
    plan = get_physical_plan(dimension(models.stage(raw)))
    assert f"ReadSchema: struct<{column}:bigint>" in plan
    assert plan.count("Exchange") == 1


def test_fact_table_shuffles_only_rows_with_null_ids(raw):
    _, shuffle_subplan = get_physical_plan(
        models.event_fact(models.stage(raw), ids_are_unique=True)
    ).split("Exchange")
    assert (
        "PushedFilters: [IsNull(event_id)]" in shuffle_subplan
        and "IsNotNull" not in shuffle_subplan
    )


def test_large_load_shuffles_each_side_once_and_reads_only_stored_ids(
    spark, sample_data, raw
):
    plan = get_physical_plan(
        get_rows_to_insert(
            EVENT_BATCHES.read(spark, sample_data), raw, "event_id", OFFER_ORDER, 10**9
        )
    )
    assert plan.count("Exchange") == 2
    assert "partial_min" in plan and "ReadSchema: struct<event_id:string>" in plan


def test_filters_do_not_repeat_json_parsing(spark, sample_data):
    events_df = decode_events(TOPIC_MESSAGES.read(spark, sample_data)).drop("amount")
    assert (
        get_physical_plan(
            events_df.where("event_id IS NOT NULL AND user_key > 0")
        ).count("from_json")
        == 1
    )


def test_ranking_pushes_down_filters_and_limits_before_shuffle(raw):
    plan = get_physical_plan(top_products(raw))
    assert (
        "EqualTo(event_type,purchase)" in plan and "LessThanOrEqual(event_ts," in plan
    )
    assert "row_number(), 5, Partial" in plan


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    def make_cluster_session(config):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(sparkContext=context, conf=config)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "rows").startswith(
        "hdfs:///shared/tillhouse-app/rows-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "rows")


def test_batch_too_large_to_broadcast_prefilters_stored_ids_without_shuffling_them(
    spark, sample_data, raw
):
    batch_df = EVENT_BATCHES.read(spark, sample_data).select("event_id")
    with settings(spark, {BROADCAST_BYTES: 2 * batch_df.count()}):
        candidates_df = prefilter_for_join(
            raw.select("event_id"), batch_df, "event_id", batch_df.count()
        )
    assert (
        "Exchange"
        not in get_physical_plan(candidates_df).partition("BroadcastExchange")[0]
    )
    matches = set(
        raw.join(batch_df, "event_id", "left_semi").select("event_id").collect()
    )
    assert (
        matches <= set(candidates_df.collect())
        and candidates_df.count() < len(matches) + raw.count() / 50
    )


def test_check_suite_compares_full_rows_only_for_candidate_duplicates(spark, tmp_path):
    rows = [
        make_event("a"),
        make_event("a"),
        make_event("b"),
        make_event("b", quantity=1),
        make_event("c"),
        make_event(None),
        make_event(None),
    ]
    create_df(spark, rows, EVENT).write.parquet(RAW_EVENTS.path(str(tmp_path)))
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        report_df = check_suite(spark, str(tmp_path))
        (raw_scan,) = [
            line
            for line in get_physical_plan(report_df).splitlines()
            if "raw_events.parquet" in line
        ]
    assert raw_scan.endswith("ReadSchema: struct<event_id:string,event_type:string>")
    failures = {"raw_events": 2, "fact_events": 1}
    expected = [
        (relation, check, n)
        for relation, n in failures.items()
        for check in ("unique", "not_null")
    ]
    assert_same_rows(
        report_df.where("failures > 0").select("relation", "check_name", "failures"),
        expected,
    )


def test_live_lookups_push_down_time_filters_and_handle_late_events(spark, warehouse):
    def load_batch(*events):
        load_events(
            sink,
            create_df(
                spark, [(n, 0, *row) for n, row in enumerate(events)], OFFERED_EVENT
            ),
        )

    def get_pushed_filters(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 5000}):
            return "".join(re.findall(r"PushedFilters: \[[^]]*", get_physical_plan(df)))

    sessions = live.Sessions(warehouse)
    carts = live.CartConversions(warehouse)
    sink = TableSink(warehouse.raw_events, [sessions, carts])
    latest_ts = 3 * WEEK_MS
    load_batch(
        make_event("view", event_ts=0),
        make_event("buy", event_type=PURCHASE, event_ts=HOUR_MS),
        make_event("x", event_ts=WEEK_MS),
    )
    batch = [
        make_event("late", event_type=CART, event_ts=HOUR_MS // 2),
        make_event("now", event_ts=latest_ts),
    ]
    candidates_df = sessions.within_reach(create_df(spark, batch, EVENT), len(batch))
    assert (
        "GreaterThanOrEqual(session_end" in get_pushed_filters(candidates_df)
        and candidates_df.count() == 2
    )
    purchases_df = carts.purchases_after(create_df(spark, batch[:1], EVENT))
    assert f"LessThanOrEqual(event_ts,{HOUR_MS * 3 // 2})" in get_pushed_filters(
        purchases_df
    )

    load_batch(*batch)
    assert_same_rows(sessions.read().select("events"), [(3,), (1,), (1,)])
    assert_same_rows(carts.read().select("cart_id", "purchase_id"), [("late", "buy")])
