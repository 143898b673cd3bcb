"""Command-line interface. Every command exits with 0 on success, so a scheduler can retry or alert on other codes."""

import argparse
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse import schema
from tillhouse.catalogue import discover_queries
from tillhouse.functions.messages import encode_events
from tillhouse.plans.erasure import erase_users
from tillhouse.plans.loading import (
    DatabaseSink,
    EventSink,
    LoadListener,
    LoadReport,
    load_batch_by_batch,
    load_events,
    warehouse_sink,
)
from tillhouse.plans.marts import update_marts
from tillhouse.plans.refresh import RefreshReport, check_warehouse, refresh
from tillhouse.plans.retention import expire_events
from tillhouse.plans.settings import DEFAULT_SETTINGS, Settings
from tillhouse.plans.snapshots import apply_extracts
from tillhouse.plans.upkeep import (
    DEFAULT_FILE_BYTES,
    compact_by_date,
    quarantine_unkeyed_events,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import build_session
from tillhouse.sources.database import Database, DatabaseEventTable
from tillhouse.sources.tables import ParquetTable
from tillhouse.sources.topics import KafkaTopic, MessageFolder, Topic
from tillhouse.streaming.catch_up import ingest_and_refresh
from tillhouse.streaming.ingest import outcome_listener, quarantining_sink, start_ingest
from tillhouse.streaming.live import LIVE_TABLES, open_live_tables
from tillhouse.streaming.monitor import get_fault_table, start_monitor
from tillhouse.streaming.recovery import recover_quarantine

Arguments = argparse.Namespace


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish every row of an event table as a JSON message."""
    _build_topic(args).publish(
        encode_events(spark.read.schema(schema.EVENT).parquet(args.events))
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream a topic into the raw table, deduplicating by event id."""

    def on_batch(report: LoadReport) -> None:
        if args.marts and report.offered:
            extend_marts(spark, args)

    messages = _build_topic(args).stream(spark)
    sink = _build_ingest_sink(spark, args)
    start_ingest(
        messages, sink, args.checkpoint, args.every, on_batch
    ).awaitTermination()


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Count the topic's faulty messages by hour in live.hourly_faults."""
    fault_table = get_fault_table(_build_warehouse(spark, args))
    start_monitor(
        _build_topic(args).stream(spark), fault_table, args.checkpoint, args.every
    ).awaitTermination()


def load(spark: SparkSession, args: Arguments) -> None:
    """Load batches of parsed events into the raw table, skipping existing event ids."""
    batches = spark.read.schema(schema.OFFERED_EVENT).parquet(args.batches)
    if args.jdbc_url:
        load_batch_by_batch(
            DatabaseSink(_build_database_table(spark, args)), batches, args.load_id
        )
    else:
        warehouse = _build_warehouse(spark, args)
        sink = warehouse_sink(warehouse, open_live_tables(warehouse))
        load_events(sink, batches, load_id=args.load_id)


def refresh_marts(spark: SparkSession, args: Arguments) -> int:
    """Validate the raw table, rebuild the marts, update the user history and validate the marts."""
    warehouse = _build_warehouse(spark, args)
    return _print_report(
        refresh(
            warehouse, args.run_at, _get_external_source(warehouse, args), args.settings
        )
    )


def extend_marts(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the marts with new rows from the raw table."""
    print(f"{update_marts(_build_warehouse(spark, args))} fact rows written")


def catch_up(spark: SparkSession, args: Arguments) -> int:
    """Ingest the topic's new messages with quarantine enabled, then refresh the warehouse."""
    warehouse = _build_warehouse(spark, args)
    return _print_report(
        ingest_and_refresh(
            _build_topic(args), warehouse, args.run_at, args.checkpoint, args.settings
        )
    )


def check(spark: SparkSession, args: Arguments) -> int:
    """Run the data quality checks on the stored raw table, marts and history tables."""
    warehouse = _build_warehouse(spark, args)
    return _print_report(
        check_warehouse(warehouse, _get_external_source(warehouse, args), args.settings)
    )


def merge_users(spark: SparkSession, args: Arguments) -> None:
    """Merge user extracts into each SCD Type 2 history table."""
    extracts = spark.read.schema(schema.USER_EXTRACT).parquet(args.extracts)
    for snapshot in args.settings.snapshots:
        print(
            f"{snapshot.name} holds {apply_extracts(_build_warehouse(spark, args), extracts, snapshot)} versions"
        )


def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Quarantine raw rows without an event id so that the refresh checks can pass again."""
    print(f"{quarantine_unkeyed_events(_build_warehouse(spark, args))} rows moved")


def recover(spark: SparkSession, args: Arguments) -> None:
    """Load the quarantined messages that can be repaired."""
    warehouse = _build_warehouse(spark, args)
    outcome_counts = (
        recover_quarantine(warehouse, open_live_tables(warehouse))
        .groupBy("outcome")
        .count()
    )
    for outcome, message_count in sorted(outcome_counts.collect()):
        print(f"{message_count} {outcome}")


def expire(spark: SparkSession, args: Arguments) -> None:
    """Replace old raw events with daily aggregates."""
    print(f"{expire_events(_build_warehouse(spark, args), args.before)} rows expired")


def erase(spark: SparkSession, args: Arguments) -> int:
    """Permanently erase users. Lists superseded copies that need manual deletion, and fails while any remain."""
    warehouse = _build_warehouse(spark, args)
    user_tables = [
        live_table
        for live_table in open_live_tables(warehouse)
        if "user_key" in live_table.schema.names
    ]
    for live_table in user_tables:
        live_table.undo_abandoned_update()
    users = spark.read.parquet(args.users)
    report = erase_users(
        warehouse,
        users,
        args.settings,
        [live_table.table.changes for live_table in user_tables],
    )
    for live_table in user_tables:
        live_table.table.publish()
    for table, row_count in report.removed.items():
        print(f"{row_count} rows removed from {table}")
    for path in report.copies:
        print(f"still to delete: {path}")
    return 1 if report.copies else 0


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the raw table into files of the target size, by event date."""
    compact_by_date(_build_warehouse(spark, args).raw_events, args.file_mb << 20)


def superseded(spark: SparkSession, args: Arguments) -> None:
    """List directories that are not referenced by the current version of any table."""
    for path in _build_warehouse(spark, args).superseded():
        print(path)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on the tables in a data directory."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A clickstream warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("publish", publish, _add_topic_options).add_argument(
        "--events", required=True, help="Parquet events"
    )

    command_parser = add_command(
        "ingest", ingest, _add_topic_options, _add_target_options, _add_stream_options
    )
    command_parser.add_argument(
        "--quarantine", action="store_true", help="divert messages without an event id"
    )
    command_parser.add_argument(
        "--outcomes",
        action="store_true",
        help="quarantine, and record every message's outcome",
    )
    command_parser.add_argument(
        "--marts", action="store_true", help="update the marts after each batch"
    )
    command_parser.add_argument(
        "--live",
        nargs="+",
        default=[],
        choices=sorted(LIVE_TABLES),
        help="live tables to start",
    )

    add_command(
        "monitor",
        monitor,
        _add_topic_options,
        _add_warehouse_options,
        _add_stream_options,
    )

    command_parser = add_command("load", load, _add_target_options)
    command_parser.add_argument(
        "--batches", required=True, help="Parquet events with batch_id and arrival_no"
    )
    command_parser.add_argument(
        "--load-id",
        required=True,
        help="a new name for this load, and the same for its retries",
    )

    add_command(
        "refresh",
        refresh_marts,
        _add_warehouse_options,
        _add_source_options,
        _add_run_time_option,
        _add_settings_option,
    )
    add_command("update-marts", extend_marts, _add_warehouse_options)
    add_command(
        "check",
        check,
        _add_warehouse_options,
        _add_source_options,
        _add_settings_option,
    )

    command_parser = add_command(
        "catch-up",
        catch_up,
        _add_topic_options,
        _add_warehouse_options,
        _add_run_time_option,
        _add_settings_option,
    )
    command_parser.add_argument(
        "--checkpoint",
        help="where the stream keeps its position; by default in the warehouse",
    )

    command_parser = add_command(
        "merge-users", merge_users, _add_warehouse_options, _add_settings_option
    )
    command_parser.add_argument(
        "--extracts",
        required=True,
        help="Parquet lists of users with their extracted_at",
    )

    command_parser = add_command("compact", compact, _add_warehouse_options)
    command_parser.add_argument(
        "--file-mb",
        type=int,
        default=DEFAULT_FILE_BYTES >> 20,
        help="default: %(default)s",
    )

    command_parser = add_command("expire", expire, _add_warehouse_options)
    command_parser.add_argument(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="ISO time, UTC by default",
    )

    command_parser = add_command(
        "erase", erase, _add_warehouse_options, _add_settings_option
    )
    command_parser.add_argument(
        "--users", required=True, help="Parquet rows with a user_key"
    )

    add_command("quarantine", quarantine, _add_warehouse_options)
    add_command("recover", recover, _add_warehouse_options)
    add_command("superseded", superseded, _add_warehouse_options)

    command_parser = add_command("query", query)
    command_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    command_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    command_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; otherwise its first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    enabled_options = {name for name, value in vars(args).items() if value}
    if "jdbc_url" in enabled_options and enabled_options & {
        "quarantine",
        "outcomes",
        "marts",
        "live",
    }:
        parser.error("--quarantine, --outcomes, --marts and --live need a --warehouse")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return args.run(build_session(), args) or 0


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    topic_group = parser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    topic_group.add_argument("--folder", help="a folder of messages as Parquet")
    parser.add_argument(
        "--topic", default="events", help="the Kafka topic (default: %(default)s)"
    )
    parser.add_argument(
        "--topic-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for the connector",
    )


def _add_warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="the warehouse's location")
    _add_catalog_option(parser)


def _add_catalog_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--catalog-prefix",
        default="",
        help="put before the warehouse's namespaces in the catalog",
    )


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a local file of NAME=VALUE lines, such as the password",
    )


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--raw-events",
        help="read these Parquet events instead of the warehouse's raw table",
    )
    source_group.add_argument(
        "--jdbc-url", help="read raw.events in this database instead"
    )
    _add_database_options(parser)


def _add_target_options(parser: argparse.ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--warehouse", help="load the raw table of the warehouse at this location"
    )
    target_group.add_argument("--jdbc-url", help="load raw.events in this database")
    _add_catalog_option(parser)
    _add_database_options(parser)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="a durable folder for the stream's position"
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="run on, as in '30 seconds'; otherwise stop once caught up",
    )


def _add_run_time_option(parser: argparse.ArgumentParser) -> None:
    now = datetime.now(timezone.utc)
    parser.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=now,
        help="ISO time, UTC unless it has a zone",
    )


def _add_settings_option(parser: argparse.ArgumentParser) -> None:
    def load_settings(path: str) -> Settings:
        try:
            return Settings.from_file(path)
        except (OSError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    help_text = "a local TOML file that declares the checks and snapshots"
    parser.add_argument(
        "--settings", type=load_settings, default=DEFAULT_SETTINGS, help=help_text
    )


def _parse_key_values(lines: Iterable[str]) -> dict[str, str]:
    return dict(line.split("=", 1) for line in lines if line.strip())


def _build_topic(args: Arguments) -> Topic:
    options = _parse_key_values(args.topic_option)
    return (
        KafkaTopic(args.kafka, args.topic, options)
        if args.kafka
        else MessageFolder(args.folder, options)
    )


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.catalog_prefix)


def _build_database_table(spark: SparkSession, args: Arguments) -> DatabaseEventTable:
    lines = (
        args.jdbc_properties.read_text(encoding="utf-8").splitlines()
        if args.jdbc_properties
        else []
    )
    return DatabaseEventTable(spark, Database(args.jdbc_url, _parse_key_values(lines)))


def _get_external_source(warehouse: Warehouse, args: Arguments) -> ParquetTable | None:
    if args.jdbc_url:
        return warehouse.mirrored_events(
            _build_database_table(warehouse.spark, args).read()
        )
    return warehouse.external_events(args.raw_events) if args.raw_events else None


def _build_ingest_sink(spark: SparkSession, args: Arguments) -> EventSink:
    if args.jdbc_url:
        return DatabaseSink(_build_database_table(spark, args))
    warehouse = _build_warehouse(spark, args)
    listeners: list[LoadListener] = [*open_live_tables(warehouse, create=args.live)]
    if args.outcomes:
        listeners.append(outcome_listener(warehouse))
    if args.quarantine or args.outcomes:
        return quarantining_sink(warehouse, listeners)
    return warehouse_sink(warehouse, listeners)


def _print_report(report: RefreshReport) -> int:
    for step in report.steps:
        qualified_name = ".".join(filter(None, (step.relation, step.column_name)))
        print(
            f"{step.status:<8} {step.action:<16} {qualified_name:<26} {'' if step.n is None else step.n}"
        )
    return 0 if report.succeeded else 1
