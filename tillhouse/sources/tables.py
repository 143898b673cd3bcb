"""Parquet tables with atomic commits and safely retryable writes.

A stored table uses the layout ``version-<n>/load=<number>-<id>/*.parquet``. Data is staged under ``_pending`` and
committed by rename: an append adds a load to the latest version, and an overwrite creates a new version. Readers
therefore never see a partial write, and a job can overwrite the table it is reading.

Streaming appends would accumulate loads indefinitely, so once a version has enough of them, the small loads are
compacted into a new version. That version references the uncompacted loads through empty marker directories under
``_kept``. Load IDs from all earlier versions are recorded as markers under ``_ids``. This keeps the cost of a write
independent of the number of previous writes.

As with streaming checkpoints, this requires a file system with atomic renames and a single writer per table.
Writes never delete data; `StoredTable.superseded` lists the paths that a retention policy may remove.
"""

import math
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, regexp_extract
from pyspark.sql.types import StructType

from tillhouse.schema import struct_of
from tillhouse.sources.files import Folder, escape_glob
from tillhouse.sources.views import View, select_parquet

# Version and load numbers are zero-padded to this width so that directory names sort in numeric order.
_LOAD_NUMBER_DIGITS = 9

# Compaction starts once a version has MAX_LOADS loads. Loads of at least LARGE_LOAD_BYTES are not compacted.
MAX_LOADS = 16
LARGE_LOAD_BYTES = 128 << 20

# In a compacted load, this column records each row's original load number.
_LOAD_NUMBER_COLUMN = "_load_number"


def new_load_id() -> str:
    """Generate a unique ID for a load that will not be retried."""
    return f"once-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Load:
    """A committed write to a stored table: its table-wide sequence number, ID and relative directory."""

    number: int
    load_id: str
    folder: str

    @property
    def version(self) -> str:
        return self.folder.partition("/")[0]


@dataclass(frozen=True)
class Snapshot:
    """A full or incremental read of a table's `rows`, up to and including load number `position`."""

    rows: DataFrame
    position: int = 0
    is_whole: bool = True


class ParquetTable:
    """A read-only table over existing Parquet data with an explicit schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        view: View | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.view = view

    def read(self) -> DataFrame:
        """Return the table's current rows. Later writes do not affect the returned DataFrame."""
        return self.snapshot().rows

    def snapshot(self) -> Snapshot:
        reader = self.spark.read.schema(self.schema)
        return Snapshot(
            reader.parquet(escape_glob(self.folder.path), recursiveFileLookup=True)
        )

    def publish(self) -> None:
        """Create or replace the table's catalog view, if configured. The view also reflects later appends."""
        if self.view:
            self.view.publish(self.select_sql())

    def select_sql(self) -> str:
        """Build a SQL query over the table's files."""
        return select_parquet(self.schema, escape_glob(self.folder.path))


class StoredTable(ParquetTable):
    """A versioned table managed by this library. It reads as empty until the first write creates it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        view: View | None = None,
        partition_by: str | None = None,
        max_loads: int = MAX_LOADS,
    ):
        super().__init__(spark, path, schema, view)
        self.partition_by = partition_by
        self.max_loads = max_loads
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        return self.folder.holds("version-*")

    def loads(self) -> list[Load]:
        """List the active loads, oldest first. A compacted load takes the number and ID of its latest source load."""
        versions = self.folder.find("version-*")
        load_dirs = (
            self._kept(versions[-1]) + self.folder.find(f"{versions[-1]}/load=*")
            if versions
            else []
        )
        name_parts = (
            load_dir.partition("=")[2].split("-", 1) for load_dir in load_dirs
        )
        loads = (
            Load(int(number), load_id, load_dir)
            for (number, load_id), load_dir in zip(name_parts, load_dirs)
        )
        return sorted(loads, key=lambda load: load.number)

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this ID was committed, even if the table has since been rewritten."""
        return self.count_loads(load_id) > 0

    def count_loads(self, load_id: str) -> int:
        """Count the loads committed with this ID across all versions."""
        prior_numbers = {
            int(marker.rpartition("/")[2])
            for marker in self.folder.find(f"_ids/id-{_validate_load_id(load_id)}/*")
        }
        return len(
            prior_numbers
            | {load.number for load in self.loads() if load.load_id == load_id}
        )

    def snapshot(self, since: int = 0) -> Snapshot:
        """Return rows appended after snapshot position `since`, or all rows if an incremental read is not possible.

        An overwrite is treated as a rewrite of existing rows, so it yields no new rows for a fully caught-up reader.
        """
        loads = self.loads()
        position = loads[-1].number if loads else 0
        if 0 < since <= position and since >= loads[0].number - 1:
            recent_df = self._scan(
                [load.folder for load in loads[1:] if load.number > since],
                with_origin=True,
            )
            incremental_df = recent_df.where(
                col(_LOAD_NUMBER_COLUMN).isNull() | (col(_LOAD_NUMBER_COLUMN) > since)
            )
            return Snapshot(incremental_df.drop(_LOAD_NUMBER_COLUMN), position, False)
        return Snapshot(self._scan([load.folder for load in loads]), position)

    def select_sql(self) -> str:
        if not self._has_files():
            return select_parquet(self.schema, None)
        version = self._version()
        retained_dirs = self._kept(version)
        dir_glob = (
            "{" + ",".join([*retained_dirs, version]) + "}"
            if retained_dirs
            else version
        )
        return select_parquet(
            self.schema,
            f"{escape_glob(self.folder.path)}/{dir_glob}",
            self.partition_by is not None,
        )

    def size(self) -> int:
        """Return the total size of the active loads in bytes."""
        return sum(self.folder.size(load.folder) for load in self.loads())

    def superseded(self) -> list[str]:
        """List the paths of unreferenced versions, unreferenced loads and uncommitted writes."""
        return [
            f"{self.folder.path}/{relative_path}" for relative_path in self._unused()
        ]

    def discard_own_superseded(self) -> None:
        """Delete superseded directories that contain only data written by this instance."""
        for unused_dir in self._unused():
            if self._own_folders.issuperset(
                [unused_dir, *self.folder.find(f"{unused_dir}/load=*")]
            ):
                self.folder.delete(unused_dir)

    def create_if_absent(self) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.replace(self.read())

    def append(
        self, df: DataFrame, load_id: str | None = None, again: bool = False
    ) -> int:
        """Append `df` and return the row count. An already committed `load_id` is a no-op unless `again` is set."""
        if load_id and self.has_load(load_id) and not again:
            return 0
        loads = self.loads()
        if not loads:
            return self.replace(df, load_id)
        version = loads[-1].version
        if (
            not self.partition_by
            and sum(load.version == version for load in loads) >= self.max_loads
        ):
            version = self._merge_small(loads)
        had_files = self._has_files()
        staging_dir = f"_pending/{uuid.uuid4().hex}"
        target_dir = f"{version}/{_load_folder(loads[-1].number + 1, load_id)}"
        rows_written = self._write(self._conformed(df), staging_dir)
        self.folder.rename(staging_dir, target_dir)
        self._own_folders.add(target_dir)
        if not had_files:
            # Republish the view, which had no data directory to reference until this write.
            self.publish()
        return rows_written

    def replace(
        self,
        df: DataFrame,
        load_id: str | None = None,
        *,
        rows_per_file: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Overwrite the table with `df` and return the number of rows written.

        `verify` receives the staged rows before the commit. If it raises, the table keeps its existing data.
        """
        loads = self.loads()
        staging_dir = f"_pending/{uuid.uuid4().hex}"
        load_number = loads[-1].number + 1 if loads else 1
        load_dir = f"{staging_dir}/{_load_folder(load_number, load_id)}"
        rows_written = self._write(self._conformed(df), load_dir, rows_per_file)
        if verify:
            verify(self._scan([load_dir]))
        self._start_version(staging_dir, load_number, loads)
        return rows_written

    def _merge_small(self, loads: list[Load]) -> str:
        """Compact small loads into a new version if enough qualify, and return the current version.

        A previously compacted load is included only once newer data reaches half its size, which keeps write
        amplification logarithmic. The first load is excluded because it marks the table's last overwrite.
        """
        latest_load = loads[-1]
        loads_to_compact = []
        total_bytes = 0
        for load in reversed(loads[1:]):
            load_bytes = self.folder.size(load.folder)
            if load_bytes >= LARGE_LOAD_BYTES or (
                load.version != latest_load.version and load_bytes > 2 * total_bytes
            ):
                break
            loads_to_compact.append(load)
            total_bytes += load_bytes
        if len(loads_to_compact) < max(2, self.max_loads // 2):
            return latest_load.version

        staging_dir = f"_pending/{uuid.uuid4().hex}"
        load_number_from_path = regexp_extract(
            "_metadata.file_path", r".*/load=(\d+)-", 1
        ).cast("long")
        df = self._scan([load.folder for load in loads_to_compact], with_origin=True)
        df = df.withColumn(
            _LOAD_NUMBER_COLUMN, coalesce(_LOAD_NUMBER_COLUMN, load_number_from_path)
        )
        num_files = max(1, math.ceil(total_bytes / LARGE_LOAD_BYTES))
        self._write(
            df.coalesce(num_files),
            f"{staging_dir}/{_load_folder(latest_load.number, latest_load.load_id)}",
        )
        for load in loads[: -len(loads_to_compact)]:
            self.folder.mark(f"{staging_dir}/_kept/{load.folder}")
        return self._start_version(staging_dir, latest_load.number, loads)

    def _start_version(
        self, staging_dir: str, version_number: int, prior_loads: list[Load]
    ) -> str:
        for load in prior_loads:
            if load.version == prior_loads[-1].version:
                self.folder.mark(f"_ids/id-{load.load_id}/{load.number}")
        version = f"version-{version_number:0{_LOAD_NUMBER_DIGITS}d}"
        self.folder.rename(staging_dir, version)
        self._own_folders.update([version, *self.folder.find(f"{version}/load=*")])
        self.publish()
        return version

    def _version(self) -> str:
        return self.folder.find("version-*")[-1]

    def _kept(self, version: str) -> list[str]:
        """List the load directories from earlier versions that `version` still references."""
        return [
            marker.partition("/_kept/")[2]
            for marker in self.folder.find(f"{version}/_kept/*/*")
        ]

    def _unused(self) -> list[str]:
        loads, candidate_dirs = self.loads(), []
        active_dirs = {load.folder for load in loads}
        active_versions = {load.version for load in loads}
        for version in self.folder.find("version-*"):
            candidate_dirs += (
                self.folder.find(f"{version}/load=*")
                if version in active_versions
                else [version]
            )
        return [
            path for path in candidate_dirs if path not in active_dirs
        ] + self.folder.find("_pending/*")

    def _has_files(self) -> bool:
        """Return whether the table has data files. An empty write still produces a file unless it is partitioned."""
        if self.partition_by:
            return any(self.folder.holds(f"{load.folder}/*=*") for load in self.loads())
        return self.exists()

    def _scan(self, load_dirs: Sequence[str], with_origin: bool = False) -> DataFrame:
        """Read the given load directories, which must share a parent if the table is partitioned."""
        schema = (
            struct_of(self.schema, **{_LOAD_NUMBER_COLUMN: "long"})
            if with_origin
            else self.schema
        )
        if not load_dirs:
            return self.spark.sql(select_parquet(schema, None))
        paths = [f"{self.folder.path}/{load_dir}" for load_dir in load_dirs]
        options = (
            {"basePath": paths[0].rpartition("/")[0]}
            if self.partition_by
            else {"recursiveFileLookup": True}
        )
        reader = self.spark.read.schema(schema).options(**options)
        return reader.parquet(*map(escape_glob, paths)).select(*schema.names)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _write(
        self, df: DataFrame, output_dir: str, rows_per_file: int | None = None
    ) -> int:
        self._own_folders.update([output_dir, output_dir.partition("/load=")[0]])
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(
            f"{self.folder.path}/{output_dir}", partitionBy=self.partition_by
        )
        return observation.get["rows"]


def _load_folder(load_number: int, load_id: str | None) -> str:
    return f"load={load_number:0{_LOAD_NUMBER_DIGITS}d}-{_validate_load_id(load_id or new_load_id())}"


def _validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[\w.-]+", load_id):
        raise ValueError(
            f"a load id may hold only letters, digits, '_', '.' and '-', not {load_id!r}"
        )
    return load_id
