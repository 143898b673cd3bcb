"""Warehouse batch jobs that run against the tables in a data directory.

Each job that writes starts from an empty scratch warehouse and reads its output back to return it. The ``load``,
``refresh``, ``update-marts`` and ``merge-users`` commands run the same jobs against a persistent warehouse.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.functions.events import filter_events_with_id
from tillhouse.operators import dedup
from tillhouse.operators.checks import FAIL, PASS
from tillhouse.plans import marts, models, retention, snapshots
from tillhouse.plans.loading import (
    DatabaseSink,
    TableSink,
    load_batch_by_batch,
    load_events,
    warehouse_sink,
)
from tillhouse.plans.refresh import refresh
from tillhouse.plans.settings import USER_SEGMENTS, Settings
from tillhouse.plans.upkeep import quarantine_unkeyed_events
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schema import EVENT_FIELDS, OFFER_ORDER
from tillhouse.sources.inputs import (
    EVENT_BATCHES,
    RAW_EVENTS,
    RUN_AT,
    USER_EXTRACTS,
    USER_HISTORY,
)

EXAMPLES = Path(__file__).with_name("examples")
RETENTION_HORIZON = datetime(2024, 2, 19, tzinfo=timezone.utc)


def _read_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stage(RAW_EVENTS.read(spark, data_dir))


def _warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.dim_user_snapshot.append(USER_HISTORY.read(spark, data_dir))
    return warehouse


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw events as a source in the catalog and read them by name."""
    source = Warehouse.scratch(spark).external_events(RAW_EVENTS.path(data_dir))
    source.publish()
    return source.view.read()


def create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty raw table, load the event batches, and return the table after a second, no-op create."""
    raw_table = Warehouse.scratch(spark).raw_events
    raw_table.create_if_absent()
    load_events(TableSink(raw_table), EVENT_BATCHES.read(spark, data_dir))
    raw_table.create_if_absent()
    return raw_table.view.read()


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the incoming events. Conflicting rows with the same id are all kept."""
    return dedup.distinct_rows(
        EVENT_BATCHES.read(spark, data_dir).select(*EVENT_FIELDS)
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of user, product and date that have at least one event."""
    return dedup.distinct_keys(
        _read_staged_events(spark, data_dir), "user_key", "product_key", "event_date"
    )


def first_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first incoming row for each event id, plus all rows with a null id."""
    return dedup.first_write_wins(
        EVENT_BATCHES.read(spark, data_dir), "event_id", OFFER_ORDER
    )


def new_key_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming rows whose event id is null or not yet in the raw table."""
    incoming_df = EVENT_BATCHES.read(spark, data_dir)
    return dedup.exclude_existing_keys(
        incoming_df, RAW_EVENTS.read(spark, data_dir), "event_id", incoming_df.count()
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event batches and return the raw table. New ids are inserted; existing rows are never updated."""
    raw_table = Warehouse.scratch(spark).raw_events
    raw_table.append(RAW_EVENTS.read(spark, data_dir))
    load_events(TableSink(raw_table), EVENT_BATCHES.read(spark, data_dir))
    return raw_table.read()


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view: raw events with epoch milliseconds converted to a timestamp and a date."""
    warehouse = Warehouse.scratch(spark)
    warehouse.publish_staging(warehouse.external_events(RAW_EVENTS.path(data_dir)))
    return warehouse.stg_events.read()


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view, load the event batches, and then read the view."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_events.append(RAW_EVENTS.read(spark, data_dir))
    warehouse.publish_staging(warehouse.raw_events)
    load_events(TableSink(warehouse.raw_events), EVENT_BATCHES.read(spark, data_dir))
    return warehouse.stg_events.read()


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the event fact table from staging, partitioned by date."""
    warehouse = Warehouse.scratch(spark)
    marts.rebuild_fact(warehouse, _read_staged_events(spark, data_dir))
    return warehouse.fact_events.read()


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, fully rebuild it after loading the event batches, and read it from the catalog."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_events.append(RAW_EVENTS.read(spark, data_dir))
    marts.rebuild_fact(warehouse, models.stage(warehouse.raw_events.read()))
    load_events(TableSink(warehouse.raw_events), EVENT_BATCHES.read(spark, data_dir))
    marts.rebuild_fact(warehouse, models.stage(warehouse.raw_events.read()))
    return warehouse.fact_events.view.read()


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product dimension from the distinct products in the events."""
    warehouse = Warehouse.scratch(spark)
    marts.rebuild_products(warehouse, _read_staged_events(spark, data_dir))
    return warehouse.dim_product.read()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension from the distinct event dates."""
    warehouse = Warehouse.scratch(spark)
    marts.rebuild_dates(warehouse, _read_staged_events(spark, data_dir))
    return warehouse.dim_date.read()


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users in the raw events, with their id, name and segment."""
    return models.current_users(RAW_EVENTS.read(spark, data_dir))


def scd2_initial(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the user history after its initial load: one open version per user in the raw events."""
    warehouse = Warehouse.scratch(spark)
    snapshots.snapshot_users(warehouse, RAW_EVENTS.read(spark, data_dir), run_at)
    return warehouse.dim_user_snapshot.read()


def dim_user_snapshot(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Merge the users in the raw events into the existing user history and return the result."""
    warehouse = _warehouse_with_history(spark, data_dir)
    snapshots.snapshot_users(warehouse, RAW_EVENTS.read(spark, data_dir), run_at)
    return warehouse.dim_user_snapshot.read()


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending extracts in chronological order and return the updated user history."""
    warehouse = _warehouse_with_history(spark, data_dir)
    snapshots.apply_extracts(warehouse, USER_EXTRACTS.read(spark, data_dir))
    return warehouse.dim_user_snapshot.read()


def rejected_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run `scd2_apply` and return the users that would be rejected from each pending extract, with reasons."""
    return snapshots.merge_users(
        USER_HISTORY.read(spark, data_dir), USER_EXTRACTS.read(spark, data_dir)
    ).rejected


def warehouse_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run one hourly refresh and return its report, with one row per relation built and per check run."""
    warehouse = _warehouse_with_history(spark, data_dir)
    return refresh(
        warehouse, run_at, warehouse.external_events(RAW_EVENTS.path(data_dir))
    ).to_frame(spark)


def warehouse_refresh_recovery(
    spark: SparkSession, data_dir: str, first_run_at: datetime = RUN_AT
) -> DataFrame:
    """Return table row counts after each of three hourly refreshes around a backfill.

    The second refresh runs after the event batches are loaded and is blocked by their null event ids. The third
    runs after those rows are quarantined, and catches up.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_events.append(filter_events_with_id(RAW_EVENTS.read(spark, data_dir)))

    def refresh_and_count(run_no: int) -> list[DataFrame]:
        report = refresh(warehouse, first_run_at + timedelta(hours=run_no - 1))
        relations = {
            "raw_events": warehouse.raw_events.read(),
            **warehouse.marts(),
            "dim_user_snapshot": warehouse.dim_user_snapshot.read(),
        }
        return [
            df.agg(
                lit(run_no).alias("run_no"),
                lit(name).alias("relation"),
                lit(PASS if report.built else FAIL).alias("gate"),
                count("*").alias("row_count"),
            )
            for name, df in relations.items()
        ]

    count_dfs = refresh_and_count(1)
    load_events(TableSink(warehouse.raw_events), EVENT_BATCHES.read(spark, data_dir))
    count_dfs += refresh_and_count(2)
    quarantine_unkeyed_events(warehouse)
    count_dfs += refresh_and_count(3)
    return reduce(DataFrame.union, count_dfs)


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the event batches, update the marts incrementally, and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_events.append(filter_events_with_id(RAW_EVENTS.read(spark, data_dir)))
    marts.update_marts(warehouse)
    load_events(
        TableSink(warehouse.raw_events),
        filter_events_with_id(EVENT_BATCHES.read(spark, data_dir)),
    )
    marts.update_marts(warehouse)
    return warehouse.fact_events.read()


def declared_checks_refresh(
    spark: SparkSession,
    data_dir: str,
    settings_files: Sequence[Path] = (
        EXAMPLES / "strict_checks.toml",
        EXAMPLES / "gated_staging.toml",
    ),
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Refresh one warehouse with each settings file's checks in turn and return the reports, numbered by `run_no`."""
    warehouse = _warehouse_with_history(spark, data_dir)
    source = warehouse.external_events(RAW_EVENTS.path(data_dir))
    reports = (
        refresh(warehouse, run_at, source, Settings.from_file(path)).to_frame(spark)
        for path in settings_files
    )
    numbered_reports = (
        report.select(lit(run_no).alias("run_no"), "*")
        for run_no, report in enumerate(reports, 1)
    )
    return reduce(DataFrame.union, numbered_reports)


def declared_snapshots(
    spark: SparkSession,
    data_dir: str,
    settings_file: Path = EXAMPLES / "renames.toml",
    seeded_snapshot: str = "profiles",
) -> DataFrame:
    """Apply all pending extracts to the snapshots a settings file adds and return their histories by `snapshot_name`.

    The snapshot named by `seeded_snapshot` starts from the existing user history; the others start empty.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.history(seeded_snapshot).append(USER_HISTORY.read(spark, data_dir))
    history_dfs = []
    for snapshot in Settings.from_file(settings_file).snapshots:
        if snapshot != USER_SEGMENTS:
            snapshots.apply_extracts(
                warehouse, USER_EXTRACTS.read(spark, data_dir), snapshot
            )
            history_dfs.append(
                warehouse.history(snapshot.name).read().select(lit(snapshot.name), "*")
            )
    return reduce(DataFrame.union, history_dfs).toDF(
        "snapshot_name", *USER_HISTORY.schema.names
    )


def raw_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_HORIZON
) -> DataFrame:
    """Expire events older than `cutoff` before and after loading the event batches; return all-time daily totals."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_events.append(RAW_EVENTS.read(spark, data_dir))
    retention.expire_events(warehouse, cutoff)
    load_events(warehouse_sink(warehouse), EVENT_BATCHES.read(spark, data_dir))
    retention.expire_events(warehouse, cutoff)
    return retention.all_time_totals(warehouse)
