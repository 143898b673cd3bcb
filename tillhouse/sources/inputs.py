"""Input tables in a data directory, each stored as ``<name>.parquet``."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schema

# Default run timestamp for queries that accept one: the hour at which the data directory's raw table was extracted.
RUN_AT = datetime(2024, 3, 11, tzinfo=timezone.utc)


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory with an explicit schema."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


# Ingested events; non-null event_id values are unique.
RAW_EVENTS = InputTable("raw_events", schema.EVENT)
# Messages retained in the topic.
TOPIC_MESSAGES = InputTable("topic_messages", schema.MESSAGE)
# Parsed events waiting to be loaded, including duplicates.
EVENT_BATCHES = InputTable("event_batches", schema.OFFERED_EVENT)
# The SCD Type 2 user dimension.
USER_HISTORY = InputTable("user_history", schema.USER_VERSION)
# Full snapshots of current users that have not yet been merged into the history.
USER_EXTRACTS = InputTable("user_extracts", schema.USER_EXTRACT)
