"""Warehouse table definitions and their data quality checks."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schema
from tillhouse.operators.checks import AcceptedValues, NotNull, Unique
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.scd2 import latest_open_versions
from tillhouse.plans.models import STAGING_COLUMNS
from tillhouse.session import new_scratch_path
from tillhouse.sources.files import Folder
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.tables import ParquetTable, StoredTable
from tillhouse.sources.views import View

RAW_CHECKS = (
    Unique("raw_events", "event_id"),
    NotNull("raw_events", "event_id"),
)
MART_CHECKS = (
    Unique("fact_events", "event_id"),
    NotNull("fact_events", "event_id"),
    AcceptedValues("fact_events", "event_type", schema.EVENT_TYPES),
    Unique("dim_product", "product_key"),
    NotNull("dim_product", "product_key"),
    AcceptedValues("dim_product", "category", schema.CATEGORIES),
    Unique("dim_date", "event_date"),
    NotNull("dim_date", "event_date"),
    AcceptedValues("dim_date", "day_type", schema.DAY_TYPES),
)

MESSAGE_OUTCOME = schema.struct_of(
    partition_no="long", log_offset="long", event_id="string", outcome="string"
)
DAILY_TOTAL = schema.struct_of(
    date_key="date",
    product_key="long",
    event_type="string",
    events="long",
    units="long",
    amount="double",
)


class Warehouse:
    """Tables under one root location, organized into the raw, staging, marts, snapshots and live namespaces.

    The files are the source of truth, so any application can open the same location. Each table is also registered
    in the catalog (e.g. as ``<catalog_prefix>marts.fact_events``) when it is created or replaced.
    """

    def __init__(self, spark: SparkSession, location: str, catalog_prefix: str = ""):
        self.spark = spark
        self.location = Folder(spark, location).path
        self.catalog_prefix = catalog_prefix
        self._tables: dict[str, StoredTable] = {}

        self.raw_events = self.table("raw", "events", schema.EVENT)
        self.event_mirror = self.table("raw", "event_mirror", schema.EVENT)
        self.quarantined_messages = self.table(
            "raw", "quarantined_messages", schema.MESSAGE
        )
        self.quarantined_events = self.table("raw", "quarantined_events", schema.EVENT)
        self.message_outcomes = self.table("raw", "message_outcomes", MESSAGE_OUTCOME)
        self.retired_ids = self.table(
            "raw", "retired_ids", schema.struct_of(event_id="string")
        )
        self.erased_users = self.table(
            "raw", "erased_users", schema.struct_of(user_key="long")
        )
        self.expired_totals = self.table("raw", "expired_totals", DAILY_TOTAL)
        self.expiring_totals = self.table("raw", "expiring_totals", DAILY_TOTAL)
        self.stg_events = self.view("staging", "stg_events")
        self.fact_events = self.table(
            "marts", "fact_events", schema.FACT_EVENT, partition_by="date_key"
        )
        self.dim_product = self.table("marts", "dim_product", schema.PRODUCT)
        self.dim_date = self.table("marts", "dim_date", schema.DATE)
        self.dim_user_snapshot = self.history("dim_user_snapshot")
        self.rejected_users = self.rejections("dim_user_snapshot", "user_key")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space with a unique catalog prefix."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def view(self, namespace: str, name: str) -> View:
        return View(
            self.spark,
            self.catalog_prefix + namespace,
            f"{self.location}/{namespace}",
            name,
        )

    def table(
        self,
        namespace: str,
        name: str,
        table_schema: StructType,
        partition_by: str | None = None,
    ) -> StoredTable:
        path = f"{self.location}/{namespace}/{name}"
        if path not in self._tables:
            self._tables[path] = StoredTable(
                self.spark, path, table_schema, self.view(namespace, name), partition_by
            )
        return self._tables[path]

    def history(self, snapshot: str) -> StoredTable:
        """Return the SCD Type 2 user history table for the named snapshot."""
        return self.table("snapshots", snapshot, schema.USER_VERSION)

    def rejections(self, snapshot: str, key: str) -> StoredTable:
        """Return the table of a snapshot's rejected keys, with the run timestamp and reason for each."""
        name = (
            "users"
            if (snapshot, key) == ("dim_user_snapshot", "user_key")
            else f"{snapshot}_by_{key}"
        )
        table_schema = schema.struct_of(
            StructType([schema.USER[key]]), run_at="timestamp", reason="string"
        )
        return self.table("snapshots", f"rejected_{name}", table_schema)

    def live_table(
        self,
        name: str,
        table_schema: StructType,
        keys: Sequence[str],
        sort_by: str | None = None,
    ) -> KeyedTable:
        path = f"{self.location}/live/{name}"
        return KeyedTable(
            self.spark,
            path,
            table_schema,
            keys,
            self.view("live", name),
            sort_by=sort_by,
        )

    def checkpoint(self, stream: str) -> str:
        """Return the default checkpoint location for the named stream."""
        return f"{self.location}/checkpoints/{stream}"

    def existing_raw_events(self) -> StoredTable:
        """Return the raw table. Raise if it is missing, since it would pass every check and empty the marts."""
        if not self.raw_events.exists():
            raise FileNotFoundError(
                f"there is no raw table at {self.raw_events.folder.path}"
            )
        return self.raw_events

    def external_events(self, path: str) -> ParquetTable:
        """Return an external Parquet table of raw events, which builds read in place."""
        return ParquetTable(
            self.spark, path, schema.EVENT, view=self.view("raw", "external_events")
        )

    def mirrored_events(self, events: DataFrame) -> ParquetTable:
        """Overwrite the mirror table with external events (e.g. from a database) so a build reads the source once."""
        self.event_mirror.replace(events)
        return self.event_mirror

    def publish_staging(self, raw_table: ParquetTable) -> None:
        """Publish the staging view. It is not materialized, so it reflects later loads into the raw table."""
        raw_table.publish()
        self.stg_events.publish(
            f"SELECT {', '.join(STAGING_COLUMNS)} FROM {raw_table.view.qualified_name}"
        )

    def publish(self) -> None:
        """Register the existing tables and the staging view, for sessions without a persistent catalog."""
        for table in self._tables.values():
            if table.exists():
                table.publish()
        self.publish_staging(self.raw_events)

    def superseded(self) -> list[str]:
        """List the directories that no current table version references, for cleanup by a retention policy."""
        table_paths = {
            version.rpartition("/")[0]
            for version in Folder(self.spark, self.location).find("*/*/version-*")
        }
        return [
            stale_path
            for table_path in sorted(table_paths)
            for stale_path in StoredTable(
                self.spark, f"{self.location}/{table_path}", StructType()
            ).superseded()
        ]

    def marts(self) -> dict[str, DataFrame]:
        """Return the stored marts, keyed by the relation names used in `MART_CHECKS`."""
        return {
            table.view.name: table.read()
            for table in (self.fact_events, self.dim_product, self.dim_date)
        }

    def star(self) -> DataFrame:
        """Enrich the fact table with product category and price, day type and the user's current segment.

        A null join key matches the dimension's unknown member.
        """
        products = self.dim_product.read().select("product_key", "category", "price")
        dates = self.dim_date.read().selectExpr("event_date AS date_key", "day_type")
        users = latest_open_versions(
            self.dim_user_snapshot.read(), "user_key", ["segment"]
        )
        joined_df = self.fact_events.read()
        for dimension, join_key in (
            (products, "product_key"),
            (dates, "date_key"),
            (users, "user_key"),
        ):
            joined_df = null_safe_join(joined_df, dimension, [join_key], "left")
        return joined_df
