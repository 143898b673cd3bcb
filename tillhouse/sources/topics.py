"""Topics backed by Kafka or by a directory of Parquet files with the same message schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.schema import MESSAGE
from tillhouse.sources.files import Folder, escape_glob

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_NUMBER_BITS = 33


class Topic(Protocol):
    """An append-only log of unkeyed messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with the `MESSAGE` schema, starting at the earliest retained message."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the currently retained messages as a batch DataFrame with the `MESSAGE` schema."""

    def publish(self, payloads: DataFrame) -> None:
        """Append one message per binary `payload`, blocking until all are delivered."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options` are passed to the connector, for example security settings or ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def publish(self, payloads: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        payloads.select(col("payload").alias("value")).write.format("kafka").options(
            **options
        ).save()

    def reader_options(self) -> dict[str, str]:
        """Return connector options that by default start at the earliest offset and skip expired offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Map Kafka connector records to the `MESSAGE` schema."""
        return records.select(
            col("partition").cast("long").alias("partition_no"),
            col("offset").alias("log_offset"),
            col("timestamp").alias("appended_at"),
            col("value").alias("payload"),
        )


@dataclass(frozen=True)
class MessageFolder:
    """A Parquet-backed topic: either a landing directory or a single archived file.

    By default each micro-batch reads all available files, so message order across those files does not
    matter. Set ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` in `options` only if older files contain
    older messages.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        parent, _, name = Folder(spark, self.path).path.rpartition("/")
        if not Folder(spark, f"{parent}/").holds(escape_glob(name)):
            raise FileNotFoundError(f"there are no messages at {self.path}")
        # The streaming file source accepts a single file only when its path is a glob pattern.
        pattern = f"{escape_glob(parent)}/{{{escape_glob(name)}}}"
        return spark.readStream.schema(MESSAGE).options(**self.options).parquet(pattern)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE).parquet(escape_glob(self.path))

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have partitions and offsets, such as those exported from a broker."""
        messages.select(*MESSAGE.names).write.mode("append").parquet(self.path)

    def publish(self, payloads: DataFrame) -> None:
        spark = payloads.sparkSession
        next_offset = 0
        if Folder(spark, self.path).holds("*.parquet"):
            next_offset = self.read(spark).agg(F.max("log_offset") + 1).first()[0] or 0
        partition_row_index = monotonically_increasing_id().bitwiseAND(
            (1 << _ROW_NUMBER_BITS) - 1
        )
        metadata_columns = {
            "partition_no": spark_partition_id().cast("long"),
            "log_offset": partition_row_index + next_offset,
            "appended_at": current_timestamp(),
        }
        self.deliver(payloads.withColumns(metadata_columns))
