"""Tests for the refresh's data quality gates, incremental marts and jobs that rewrite the raw table."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import (
    Outage,
    assert_same_rows,
    make_event,
    failing,
    create_df,
    collect_tuples,
    utc,
)
from tillhouse.functions.clock import DAY_MS
from tillhouse.operators.checks import NotNull
from tillhouse.plans import models
from tillhouse.plans.marts import update_marts
from tillhouse.plans.refresh import MARTS, refresh
from tillhouse.plans.settings import Settings
from tillhouse.plans.upkeep import (
    RewriteAborted,
    compact_by_date,
    quarantine_unkeyed_events,
)
from tillhouse.plans.warehouse import MART_CHECKS, Warehouse
from tillhouse.schema import EVENT
from tillhouse.sources.tables import StoredTable

NOON = utc(2024, 3, 1, 12)
ONE = utc(2024, 3, 1, 13)
CLEAN_EVENTS = [make_event("a"), make_event("b", user_key=2, product_key=2, event_ts=0)]


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, Counter]:
    """Return each stored table's rows as a multiset, keyed by table name."""
    tables = {
        name: table
        for name, table in vars(warehouse).items()
        if isinstance(table, StoredTable)
    }
    return {
        name: Counter(collect_tuples(table.read()) if table.exists() else [])
        for name, table in tables.items()
    }


@pytest.fixture
def loaded(spark, warehouse):
    warehouse.raw_events.append(create_df(spark, CLEAN_EVENTS, EVENT))
    return warehouse


def test_successful_refresh_publishes_every_relation(spark, loaded):
    report = refresh(loaded, NOON)
    assert report.succeeded and Counter(step.status for step in report.steps) == {
        "success": 5,
        "pass": 11,
    }

    reopened = Warehouse(spark, loaded.location, f"{loaded.catalog_prefix}again_")
    reopened.publish()
    for name in (
        "raw.events",
        "staging.stg_events",
        "marts.fact_events",
        "snapshots.dim_user_snapshot",
    ):
        assert spark.table(loaded.catalog_prefix + name).count() == 2
        assert spark.table(reopened.catalog_prefix + name).count() == 2


def test_missing_raw_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        refresh(warehouse, NOON)
    with pytest.raises(FileNotFoundError):
        update_marts(warehouse)


def test_failed_raw_check_leaves_warehouse_unchanged(spark, loaded):
    refresh(loaded, NOON)
    loaded.raw_events.append(create_df(spark, [make_event("a", user_key=3)], EVENT))
    before = snapshot_warehouse(loaded)

    report = refresh(loaded, ONE)
    assert not report.succeeded and not report.built
    outcomes = Counter((step.status, step.n) for step in report.steps)
    assert outcomes == {("fail", 1): 1, ("pass", 0): 1, ("skipped", None): 14}
    assert snapshot_warehouse(loaded) == before


def test_failed_mart_check_fails_the_run_but_keeps_the_marts(spark, loaded):
    loaded.raw_events.append(
        create_df(spark, [make_event("c", event_type="refund")], EVENT)
    )
    report = refresh(loaded, NOON)
    assert report.built and not report.succeeded
    assert loaded.fact_events.read().count() == 3


def test_retry_after_partial_failure_matches_uninterrupted_run(spark, loaded):
    reference = Warehouse.scratch(spark)
    reference.raw_events.append(loaded.raw_events.read())
    expected = refresh(reference, NOON)

    with failing(loaded.dim_date, "replace"), pytest.raises(Outage):
        refresh(loaded, NOON)
    reopened = Warehouse(spark, loaded.location, loaded.catalog_prefix)
    for _ in ("retry", "rerun"):
        assert refresh(reopened, NOON) == expected
        assert snapshot_warehouse(reopened) == snapshot_warehouse(reference)


def test_failed_staging_check_skips_marts_but_updates_user_snapshot(spark, loaded):
    refresh(loaded, NOON)
    loaded.raw_events.append(
        create_df(spark, [make_event("c", user_key=3, event_ts=None)], EVENT)
    )
    before = snapshot_warehouse(loaded)

    report = refresh(
        loaded,
        ONE,
        settings=Settings((*MART_CHECKS, NotNull("stg_events", "event_date"))),
    )
    assert {step.relation for step in report.steps if step.status == "skipped"} == set(
        MARTS
    ) and not report.succeeded
    assert [
        name
        for name, rows in snapshot_warehouse(loaded).items()
        if rows != before[name]
    ] == ["dim_user_snapshot"]


def assert_marts_match_events(warehouse: Warehouse, events: list[tuple]) -> None:
    staged_df = models.stage(create_df(warehouse.spark, events, EVENT))
    assert_same_rows(warehouse.fact_events.read(), models.event_fact(staged_df))
    assert_same_rows(warehouse.dim_product.read(), models.product_dimension(staged_df))
    assert_same_rows(warehouse.dim_date.read(), models.date_dimension(staged_df))


def test_incremental_mart_update_is_idempotent_and_preserves_existing_files(
    spark, loaded
):
    refresh(loaded, NOON)
    initial_files = set(loaded.fact_events.read().inputFiles())
    new_events = [
        make_event("c", product_key=None, event_ts=None),
        make_event("d", product_key=7, event_ts=5 * DAY_MS),
    ]

    loaded.raw_events.append(
        create_df(spark, [new_events[0], make_event(None, product_key=99)], EVENT)
    )
    with failing(loaded.fact_events, "append"), pytest.raises(Outage):
        update_marts(loaded)
    loaded.raw_events.append(create_df(spark, new_events[1:], EVENT))
    assert [update_marts(loaded) for _ in range(2)] == [2, 0]

    assert_marts_match_events(loaded, CLEAN_EVENTS + new_events)
    assert initial_files < set(loaded.fact_events.read().inputFiles())


def test_compaction_forces_a_rebuild_only_of_stale_marts(spark, loaded):
    raw_table = loaded.raw_events
    assert update_marts(loaded) == 2
    compact_by_date(raw_table)
    raw_table.append(create_df(spark, [make_event("c")], EVENT))
    assert update_marts(loaded) == 1

    raw_table.append(create_df(spark, [make_event("d", product_key=7)], EVENT))
    compact_by_date(raw_table)
    assert update_marts(loaded) == 4
    assert_marts_match_events(
        loaded, [*CLEAN_EVENTS, make_event("c"), make_event("d", product_key=7)]
    )


def test_quarantine_retry_does_not_lose_or_duplicate_rows(spark, loaded):
    null_id_events = [make_event(None), make_event(None)]
    loaded.raw_events.append(create_df(spark, null_id_events, EVENT))
    with failing(loaded.raw_events, "replace"), pytest.raises(Outage):
        quarantine_unkeyed_events(loaded)

    assert [quarantine_unkeyed_events(loaded) for _ in range(2)] == [2, 0]
    assert_same_rows(loaded.raw_events.read(), CLEAN_EVENTS)
    assert_same_rows(loaded.quarantined_events.read(), null_id_events)


def test_compaction_scales_file_count_with_date_partition_size(spark, warehouse):
    raw_table = warehouse.raw_events
    rows = (
        [make_event(None)] * 3000
        + [make_event(f"old-{n}", event_ts=-1) for n in range(99)]
        + [make_event("x", event_ts=None)]
    )
    raw_table.append(create_df(spark, rows, EVENT).repartition(20))

    compacted_df = compact_by_date(raw_table, file_bytes=raw_table.size() * 4 // 10)
    file_counts = Counter(
        Path(path).parent.name.removeprefix("event_date=")
        for path in compacted_df.inputFiles()
    )
    assert file_counts == {
        "2024-03-01": 3,
        "1969-12-31": 1,
        "__HIVE_DEFAULT_PARTITION__": 1,
    }

    raw_table.append(create_df(spark, CLEAN_EVENTS, EVENT))
    assert_same_rows(raw_table.view.read(), rows + CLEAN_EVENTS)
    recompacted_df = compact_by_date(raw_table)
    assert len(recompacted_df.inputFiles()) == 4
    assert_same_rows(recompacted_df.drop("event_date"), rows + CLEAN_EVENTS)
    assert recompacted_df.where(col("event_date").isNull()).count() == 1


def test_rewrites_preserve_latest_load_id_in_current_version(spark, loaded):
    loaded.raw_events.append(create_df(spark, [make_event(None)], EVENT), "newest")
    quarantine_unkeyed_events(loaded)
    compact_by_date(loaded.raw_events)
    assert [load.load_id for load in loaded.raw_events.loads()] == ["newest"]


def test_compaction_aborts_on_concurrent_append(spark, loaded, monkeypatch):
    raw_table = loaded.raw_events
    original_read = loaded.raw_events.read

    def read_then_append():
        df = original_read()
        raw_table.append(create_df(spark, [make_event("c")], EVENT))
        return df

    monkeypatch.setattr(raw_table, "read", read_then_append)
    with pytest.raises(RewriteAborted):
        compact_by_date(raw_table)
    assert_same_rows(original_read(), [*CLEAN_EVENTS, make_event("c")])
