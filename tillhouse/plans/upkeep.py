"""Maintenance jobs that rewrite the raw table. Stop writers first; a rewrite aborts if it detects a concurrent load."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from tillhouse.functions.clock import event_date
from tillhouse.functions.measures import total
from tillhouse.operators.dedup import split_by_null_key, exclude_existing_keys
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schema import struct_of
from tillhouse.session import materialize
from tillhouse.sources.tables import Load, StoredTable

DEFAULT_FILE_BYTES = 256 << 20

# Hash partitioning is slightly uneven, so let a file exceed its target row count a little before it is split.
_FILE_SLACK = 1.1


class RewriteAborted(RuntimeError):
    """Raised when a rewrite would lose or add rows. The table is left unchanged."""


def quarantine_unkeyed_events(warehouse: Warehouse) -> int:
    """Quarantine raw rows with a null event id, which block every refresh, and return their count.

    The quarantine table is written first, with a load id derived from the raw table's current position, so
    retrying an interrupted run neither loses rows nor quarantines them twice.
    """
    raw_table = warehouse.raw_events
    loads = raw_table.loads()
    valid_df, null_id_df = split_by_null_key(raw_table.read(), "event_id")
    quarantined_count = null_id_df.count()
    if quarantined_count:
        warehouse.quarantined_events.append(null_id_df, f"through-{loads[-1].number}")
        rewrite(raw_table, loads, valid_df, valid_df.count())
    return quarantined_count


def compact_by_date(
    table: StoredTable, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact an event table into files of about `file_bytes`, partitioned by `event_date`.

    Large partitions are salted to use one write task per output file. The row count is validated before the
    rewrite is committed. Returns the compacted rows, including `event_date`.
    """
    loads, table_bytes = table.loads(), table.size()
    events = table.read().withColumn("event_date", event_date())
    rows_per_date = materialize(events.groupBy("event_date").count(), "date-sizes")
    row_count, date_count = rows_per_date.agg(total(col("count")), count("*")).first()
    if not row_count:
        return events
    rows_per_file = max(1, row_count * file_bytes // table_bytes)
    file_counts = rows_per_date.select(
        col("event_date").alias("sized_date"),
        ceil(col("count") / rows_per_file).alias("files"),
    )

    # Salt by source file and row index: this spreads even duplicate rows evenly and is stable across task retries.
    salted_df = events.withColumn(
        "origin", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    joined_df = salted_df.join(
        file_counts, col("event_date").eqNullSafe(col("sized_date"))
    )
    num_partitions = row_count // rows_per_file + max(
        1, min(date_count, table.spark.sparkContext.defaultParallelism)
    )
    repartitioned_df = joined_df.repartition(
        num_partitions, "event_date", pmod("origin", "files")
    )

    partitioned_table = StoredTable(
        table.spark,
        table.folder.path,
        struct_of(table.schema, event_date="date"),
        partition_by="event_date",
    )
    rewrite(
        partitioned_table,
        loads,
        repartitioned_df,
        row_count,
        math.ceil(rows_per_file * _FILE_SLACK),
    )
    table.publish()
    return partitioned_table.read()


def retire_ids(warehouse: Warehouse, events: DataFrame, max_rows: int) -> None:
    """Record the ids of `events` (at most `max_rows` rows) so later loads deduplicate against them after deletion."""
    ids = events.select("event_id").dropna()
    warehouse.retired_ids.append(
        exclude_existing_keys(ids, warehouse.retired_ids.read(), "event_id", max_rows)
    )


def rewrite(
    table: StoredTable,
    loads: list[Load],
    df: DataFrame,
    expected_count: int,
    rows_per_file: int | None = None,
    load_id: str | None = None,
) -> None:
    """Replace the table's `loads` with `df`, aborting on a row count mismatch or a concurrent load.

    `load_id` defaults to the latest load's id, which later jobs use to track the table's load progress.
    """

    def verify(written_df: DataFrame) -> None:
        actual_count = written_df.count()
        if actual_count != expected_count:
            raise RewriteAborted(
                f"{actual_count} rows were written to {table.folder.path} in place of {expected_count}"
            )
        if table.loads() != loads:
            raise RewriteAborted(
                f"{table.folder.path} was loaded while it was being rewritten"
            )

    table.replace(
        df, load_id or loads[-1].load_id, rows_per_file=rows_per_file, verify=verify
    )
