"""The transaction topic, backed by Kafka or by a directory of Parquet files.

Both backends return rows of ``message_id``, ``value`` and ``published_at``, and can publish any
DataFrame that has a ``value`` column.
"""

import os
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    regexp_replace,
    shiftleft,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from riskweir.schemas import MESSAGE, TEXT, layout
from riskweir.sources import storage
from riskweir.sources.commits import CommitTable

# The environment variable holding the bootstrap servers, and the default topic name.
BROKERS_ENV_VAR = "KAFKA_BOOTSTRAP_SERVERS"
DEFAULT_TOPIC = "transactions"
# Maximum micro-batch size when a ``FolderTopic`` has a backlog.
BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once writes.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or security settings.
    """

    brokers: str
    name: str = DEFAULT_TOPIC
    options: dict[str, str] = field(default_factory=dict)

    def replay(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""
        return self._load(spark.read, "earliest")

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offsets."""
        return self._load(spark.readStream, "earliest")

    def subscribe_at_latest(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream messages published after the query first starts. Spark checkpoints the offsets."""
        return self._load(spark.readStream, "latest")

    def publish(self, messages: DataFrame) -> None:
        """Append unkeyed messages."""
        self._address(messages.select("value").write).mode("append").save()

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream to the topic."""
        return self._address(messages.select("value").writeStream)

    def _address(self, writer):
        options = {"kafka.bootstrap.servers": self.brokers, "topic": self.name}
        return writer.format("kafka").options(**options | self.options)

    def _load(self, reader, starting_offsets: str) -> DataFrame:
        options = {"kafka.bootstrap.servers": self.brokers, "subscribe": self.name}
        options |= {"startingOffsets": starting_offsets, **self.options}
        records = reader.format("kafka").options(**options).load()
        message_id = shiftleft(col("partition").cast("long"), 47) + col("offset")
        return records.select(
            message_id.alias("message_id"),
            "value",
            col("timestamp").alias("published_at"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A directory-backed topic. Either batch jobs or one stream may publish to it, but not both."""

    path: str
    batch_bytes: int = BATCH_BYTES

    def replay(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the directory as a batch."""
        if not storage.exists(spark, self.path):
            return storage.empty_dataframe(spark, MESSAGE)
        return spark.read.schema(MESSAGE).parquet(self.path, recursiveFileLookup=True)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest message."""
        return stream_parquet_folder(
            spark, self.path, MESSAGE, maxBytesPerTrigger=self.batch_bytes
        )

    def subscribe_at_latest(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream messages from files added after the query first starts.

        Pre-existing file paths are stored under ``checkpoint``, and Spark skips those files without
        opening them.
        """
        file_path = regexp_replace("_metadata.file_path", "^[^/]*/+", "").alias("file")
        backlog = CommitTable(spark, f"{checkpoint}/backlog", layout(file=TEXT))
        messages = self.subscribe(spark)
        backlog.add_once(
            lambda: self.replay(spark).select(file_path).distinct(), "attached"
        )
        return messages.filter(
            ~file_path.isin([name for (name,) in backlog.read().collect()])
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages, generating a random ``message_id`` if the column is missing."""
        _to_topic_records(messages).write.mode("append").parquet(self.path)

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream with exactly-once semantics."""
        return (
            _to_topic_records(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )


Topic = KafkaTopic | FolderTopic


def open_topic(location: str | None = None) -> Topic:
    """Open a topic from a ``kafka://brokers/name?options`` URL or a directory path.

    If ``location`` is None, use the default topic on the brokers set in the environment.
    """
    if location is None:
        if not os.environ.get(BROKERS_ENV_VAR):
            raise ValueError(f"name a topic or set {BROKERS_ENV_VAR}")
        return KafkaTopic(os.environ[BROKERS_ENV_VAR])
    if location.startswith("kafka://"):
        _, brokers, name, options, _ = urlsplit(location)
        return KafkaTopic(
            brokers, name.strip("/") or DEFAULT_TOPIC, dict(parse_qsl(options))
        )
    return FolderTopic(location)


def stream_parquet_folder(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory or its subdirectories."""
    storage.make_folder(spark, path)
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(path, recursiveFileLookup=True)


def _to_topic_records(messages: DataFrame) -> DataFrame:
    if "message_id" not in messages.columns:
        messages = messages.withColumn("message_id", xxhash64(expr("uuid()")))
    return messages.select(
        "message_id", "value", current_timestamp().alias("published_at")
    )
