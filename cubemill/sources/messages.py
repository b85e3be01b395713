"""Message sources. Both produce the schema in :data:`cubemill.schema.MESSAGE_TYPES`."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cubemill.folders import Folder
from cubemill.functions.times import time_literal
from cubemill.operators.parsing import parse_messages
from cubemill.schema import MESSAGE_TYPES, to_ddl
from cubemill.sources.files import UNLIMITED_FILE_AGE

DEFAULT_TOPICS = "yellow"

# Small enough for the parsed lines of one micro-batch to be cached.
READ_BYTES_PER_CORE = 64 * 2**20


def default_read_bytes(spark: SparkSession) -> int:
    return READ_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


@dataclass(frozen=True)
class MessageLog:
    """A broker's retained log, stored as Parquet and read from the earliest message.

    Attributes:
        path: A Parquet file, or a directory to which files may be added.
        topics: Comma-separated topic names, matched exactly.
        until: Read only the messages that arrived before this time.
        max_files_per_read: Maximum number of files per micro-batch.
        max_bytes_per_read: Approximate size limit per micro-batch, as an alternative to the file
            limit. Files are read oldest first, so leave both limits unset for outputs that rely on
            arrival order unless the files were written in that order.
        slice_bytes: Each trigger's input is processed in arrival order, in slices of about this
            size. The default scales with the cluster size.
    """

    path: str
    topics: str = DEFAULT_TOPICS
    until: datetime | None = None
    max_files_per_read: int | None = None
    max_bytes_per_read: int | None = None
    slice_bytes: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(to_ddl(MESSAGE_TYPES)).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if self.max_files_per_read:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_read)
        if self.max_bytes_per_read:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_read)
        path = self.path
        if Folder(spark, path).is_file():
            # A file stream requires a directory or a glob, so use a glob matching only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return self._subscribed(reader.parquet(path))

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Return the currently retained messages as a batch DataFrame."""
        return self._subscribed(
            spark.read.schema(to_ddl(MESSAGE_TYPES)).parquet(self.path)
        )

    def parse(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages)

    def slice_limit(self, spark: SparkSession) -> int:
        return self.slice_bytes or default_read_bytes(spark)

    def _subscribed(self, messages: DataFrame) -> DataFrame:
        if self.until:
            messages = messages.filter(f"arrived_at < {time_literal(self.until)}")
        return messages.filter(col("topic").isin(self.topics.split(",")))


@dataclass(frozen=True)
class KafkaTopics:
    """Topics of a live Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package.

    Attributes:
        brokers: Comma-separated ``host:port`` pairs.
        topics: Comma-separated topic names.
        max_messages_per_read: Maximum number of messages per micro-batch. With a limit, partitions
            advance unevenly, so leave it unset for outputs that rely on arrival order.
        extra_options: Additional source options, such as ``kafka.security.protocol``.
        slice_bytes: See :class:`MessageLog`.
    """

    brokers: str
    topics: str = DEFAULT_TOPICS
    max_messages_per_read: int | None = None
    extra_options: Mapping[str, str] = field(default_factory=dict)
    slice_bytes: int | None = None

    def options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topics,
            "startingOffsets": "earliest",
            # Split a hot topic partition across multiple tasks.
            "maxRecordsPerPartition": "250000",
        }
        if self.max_messages_per_read:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_read)
        return {**options, **self.extra_options}

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.options()).load()
        )

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Return the currently retained messages as a batch DataFrame."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self.options()).load()
        )

    def parse(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages)

    def slice_limit(self, spark: SparkSession) -> int:
        return self.slice_bytes or default_read_bytes(spark)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka columns to the message schema. Arrival times use the session time zone."""
    return records.selectExpr(
        "topic",
        "CAST(`partition` AS BIGINT) AS partition_no",
        "`offset` AS msg_offset",
        "CAST(`timestamp` AS TIMESTAMP_NTZ) AS arrived_at",
        "key AS msg_key",
        "value AS msg_value",
    )
