"""End-to-end CLI tests covering the warehouse lifecycle."""

import pytest

from tests.support import assert_same_rows, make_event, create_df, utc
from tillhouse import cli
from tillhouse.schema import EVENT, OFFERED_EVENT, USER_EXTRACT
from tillhouse.streaming.live import LIVE_TABLES, open_live_tables


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def stored(spark, tmp_path):
    def write_parquet(name, rows, schema):
        create_df(spark, rows, schema).write.parquet(str(tmp_path / name))
        return tmp_path / name

    return write_parquet


@pytest.fixture
def at_warehouse(warehouse):
    return (
        "--warehouse",
        warehouse.location,
        "--catalog-prefix",
        warehouse.catalog_prefix,
    )


def test_refresh_fails_until_invalid_events_are_cleaned_up(
    spark, run, stored, warehouse, at_warehouse, tmp_path
):
    topic_args = "--folder", tmp_path / "topic"
    assert (
        run(
            "publish",
            *topic_args,
            "--events",
            stored(
                "events", [make_event("a"), make_event("a"), make_event(None)], EVENT
            )
        )
        == 0
    )
    update_args = "--marts", "--live", *LIVE_TABLES
    assert (
        run(
            "ingest",
            *topic_args,
            *at_warehouse,
            "--checkpoint",
            tmp_path / "position",
            *update_args
        )
        == 0
    )
    assert (
        run("monitor", *topic_args, *at_warehouse, "--checkpoint", tmp_path / "watch")
        == 0
    )
    assert run("refresh", *at_warehouse) == 1
    assert run("check", *at_warehouse) == 1

    assert run("quarantine", *at_warehouse) == 0
    assert run("compact", *at_warehouse) == 0
    assert (
        run(
            "catch-up", *topic_args, *at_warehouse, "--run-at", "2024-03-02T01:00+01:00"
        )
        == 0
    )

    batches_path = stored(
        "batches", [(0, 0, *make_event("b", product_key=2))], OFFERED_EVENT
    )
    extracts_path = stored(
        "extracts", [(1, "USER-1", "User 1", "Premium", utc(2024, 3, 3))], USER_EXTRACT
    )
    assert (
        run("load", *at_warehouse, "--batches", batches_path, "--load-id", "backfill")
        == 0
    )
    assert run("update-marts", *at_warehouse) == 0
    assert run("merge-users", *at_warehouse, "--extracts", extracts_path) == 0
    assert run("check", *at_warehouse) == 0

    def read_table(name):
        return spark.table(warehouse.catalog_prefix + name)

    assert_same_rows(
        read_table("marts.fact_events").select("event_id"), [("a",), ("b",)]
    )
    assert_same_rows(
        read_table("live.hourly_kpis").select("hour_start", "events"),
        [(utc(2024, 3, 1), 2)],
    )
    assert_same_rows(
        read_table("live.hourly_faults").select("messages", "no_id"), [(3, 1)]
    )
    assert_same_rows(
        read_table("snapshots.dim_user_snapshot").select(
            "segment", "valid_from", "valid_to"
        ),
        [("New", utc(2024, 3, 2), utc(2024, 3, 3)), ("Premium", utc(2024, 3, 3), None)],
    )


def test_named_query_writes_to_output_path(spark, run, awkward_data, tmp_path):
    assert (
        run(
            "query",
            "check_event_contract",
            "--data",
            awkward_data,
            "--output",
            tmp_path / "rules",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "rules")).count() == 8


def test_rejects_warehouse_options_for_jdbc_sink(run):
    with pytest.raises(SystemExit):
        run(
            "ingest",
            "--folder",
            "topic",
            "--jdbc-url",
            "jdbc:derby:none",
            "--checkpoint",
            "position",
            "--quarantine",
        )


def test_loads_checks_and_snapshot_columns_from_settings_file(
    spark, run, stored, warehouse, at_warehouse, tmp_path
):
    warehouse.raw_events.append(create_df(spark, [make_event("a", amount=None)], EVENT))
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        '[snapshots.dim_user_snapshot]\nkey = "user_key"\nchecked = ["segment", "user_name"]'
    )
    assert (
        run(
            "refresh",
            *at_warehouse,
            "--settings",
            settings_path,
            "--run-at",
            "2024-03-02"
        )
        == 0
    )
    extracts_path = stored(
        "extracts", [(1, "USER-1", "Renamed", "New", utc(2024, 3, 3))], USER_EXTRACT
    )
    assert (
        run(
            "merge-users",
            *at_warehouse,
            "--settings",
            settings_path,
            "--extracts",
            extracts_path
        )
        == 0
    )
    versions_df = warehouse.dim_user_snapshot.read().select("user_name", "valid_to")
    assert_same_rows(versions_df, [("User 1", utc(2024, 3, 3)), ("Renamed", None)])

    settings_path.write_text('[checks.fact_events]\namount = ["not_null"]')
    assert run("check", *at_warehouse, "--settings", settings_path) == 1
    assert run("refresh", *at_warehouse, "--settings", settings_path) == 1


@pytest.mark.parametrize(
    ("declaration", "complaint"),
    [
        ('[checks.orders]\nevent_id = ["unique"]', "unknown relation 'orders'"),
        (
            '[checks.stg_events]\nevent_ts = ["unique"]',
            "unknown column of stg_events 'event_ts'",
        ),
        ('[checks.dim_date]\nyear = ["positive"]', "unknown check 'positive'"),
        (
            '[snapshots.mails]\nkey = "mail"\nchecked = ["segment"]',
            "unknown key column 'mail'",
        ),
        (
            '[snapshots.mails]\nkey = "user_id"\nchecked = ["mail"]',
            "unknown checked column 'mail'",
        ),
        (
            '[snapshots."../up"]\nkey = "user_id"\nchecked = ["segment"]',
            "cannot be the name",
        ),
    ],
)
def test_rejects_invalid_settings(run, tmp_path, capsys, declaration, complaint):
    (tmp_path / "settings.toml").write_text(declaration)
    with pytest.raises(SystemExit):
        run(
            "refresh", "--warehouse", tmp_path, "--settings", tmp_path / "settings.toml"
        )
    assert complaint in capsys.readouterr().err


def test_erase_updates_live_tables_and_reports_pending_deletions(
    run, stored, warehouse, at_warehouse, capsys
):
    warehouse.raw_events.append(
        create_df(
            warehouse.spark, [make_event("a"), make_event("b", user_key=2)], EVENT
        )
    )
    (user_totals,) = open_live_tables(warehouse, create=["user_totals"])
    assert (
        run("erase", *at_warehouse, "--users", stored("users", [(2,)], "user_key long"))
        == 1
    )
    assert_same_rows(user_totals.table.view.read().select("user_key"), [(1,)])
    reported_paths = [
        line.rpartition(" ")[2]
        for line in capsys.readouterr().out.splitlines()
        if "still to delete" in line
    ]
    assert sorted(reported_paths) == warehouse.superseded() and len(reported_paths) == 2

    assert run("recover", *at_warehouse) == 0
    assert run("expire", *at_warehouse, "--before", "2025-01-01") == 0
    assert warehouse.raw_events.read().isEmpty()
