"""Message topics backed by Kafka or a file system.

Every backend returns `MESSAGE_SCHEMA`, so consumer jobs work with any of them.
"""

import re
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.sources.locations import Location, escape_glob

MESSAGE_SCHEMA = "topic string, partition_no int, offset_no bigint, sent_at timestamp, payload string"

# Number of low bits in which `monotonically_increasing_id` stores the row index within a partition.
_POSITION_BITS = 33

# Producer settings that trade a little latency for far fewer, smaller requests.
_PRODUCER_BATCHING = {
    "kafka.linger.ms": 100,
    "kafka.batch.size": 262_144,
    "kafka.compression.type": "lz4",
}


class TopicReader(Protocol):
    def messages(self, *topics: str) -> DataFrame:
        """Read the retained messages of the given topics (all topics by default) as a batch DataFrame."""

    def replay_topic(self, *topics: str) -> DataFrame:
        """Stream the given topics (all topics by default) from the earliest offset of every partition."""


class Topics(TopicReader, Protocol):
    def publish(self, topic: str, payloads: DataFrame, batch_name: str) -> None:
        """Publish the `payload` column as messages without keys. `batch_name` must be unique within the topic."""

    def has_batch(self, topic: str, batch_name: str) -> bool:
        """Return whether the named batch has been fully published."""


class MessageLog:
    """Reads retained messages from a Parquet file, or recursively from a directory of Parquet files."""

    def __init__(self, spark: SparkSession, path: str, files_per_batch: int = 10_000):
        self.spark = spark
        self.root = Location(spark, path)
        self.files_per_batch = files_per_batch

    def messages(self, *topics: str) -> DataFrame:
        reader = self.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return self._only(reader.parquet(self._pattern(topics)), topics)

    def replay_topic(self, *topics: str) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA)
        reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=self.files_per_batch
        )
        return self._only(reader.parquet(self._pattern(topics)), topics)

    def _pattern(self, topics: tuple[str, ...]) -> str:
        # The streaming file source treats a plain path as a directory; a glob can also match a single file.
        parent, separator, name = escape_glob(self.root.path.rstrip("/")).rpartition(
            "/"
        )
        return f"{parent}{separator}{{{name}}}"

    @staticmethod
    def _only(messages: DataFrame, topics: tuple[str, ...]) -> DataFrame:
        return messages.filter(F.col("topic").isin(*topics)) if topics else messages


class FolderTopics(MessageLog):
    """File-backed topics with one directory per topic. Each batch is committed by a rename once fully written."""

    def __init__(self, spark: SparkSession, path: str, files_per_batch: int = 10_000):
        super().__init__(spark, path, files_per_batch)
        self.root.make_folder()

    def publish(self, topic: str, payloads: DataFrame, batch_name: str) -> None:
        # Each task writes one topic partition and assigns its own offsets, so publishing needs no shuffle.
        messages = payloads.select(
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("partition_no"),
            F.monotonically_increasing_id()
            .bitwiseAND(2**_POSITION_BITS - 1)
            .alias("offset_no"),
            F.current_timestamp().alias("sent_at"),
            "payload",
        )
        if (self.root / topic).names("[^_]*", last=1):
            messages = self._after_earlier(messages, topic)
        temp_dir = (self.root / topic).new_folder("_pending")
        messages.write.mode("append").parquet(temp_dir.path)
        temp_dir.move_to(self.root / topic / batch_name)

    def has_batch(self, topic: str, batch_name: str) -> bool:
        return (self.root / topic / batch_name).exists()

    def _after_earlier(self, messages: DataFrame, topic: str) -> DataFrame:
        # Safe to broadcast: one small row per topic partition, bounded by the task count of previous batches.
        end_offsets = (
            self.messages(topic)
            .groupBy("partition_no")
            .agg((F.max("offset_no") + 1).alias("end"))
        )
        shifted_offset = F.col("offset_no") + F.coalesce("end", F.lit(0))
        joined_df = messages.join(F.broadcast(end_offsets), "partition_no", "left")
        return joined_df.withColumn("offset_no", shifted_offset).select(
            *messages.columns
        )

    def _pattern(self, topics: tuple[str, ...]) -> str:
        if len(topics) == 1 and (self.root / topics[0]).exists():
            return escape_glob((self.root / topics[0]).path)
        return escape_glob(self.root.path)


def from_kafka_records(records: DataFrame, prefix: str = "") -> DataFrame:
    """Convert Kafka source records to `MESSAGE_SCHEMA`, stripping `prefix` from topic names."""
    return records.select(
        F.substr(F.col("topic"), F.lit(len(prefix) + 1)).alias("topic"),
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("sent_at"),
        F.coalesce(F.col("value").cast("string"), F.lit("")).alias("payload"),
    )


class KafkaTopics:
    """Kafka-backed topics, named `prefix` + topic. Requires Spark's Kafka connector on the classpath.

    A commit marker in `marker_dir` records each fully published batch. Spark's Kafka sink provides at-least-once
    delivery, so task retries can produce duplicate messages; a deduplicated refresh removes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        marker_dir: str,
        prefix: str = "",
        messages_per_batch: int = 10**9,
    ):
        self.spark = spark
        self.prefix = prefix
        self.messages_per_batch = messages_per_batch
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}
        self._receipts = Location(spark, marker_dir)

    def messages(self, *topics: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.source_options(topics))
        return from_kafka_records(reader.load(), self.prefix)

    def replay_topic(self, *topics: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(topics)
        )
        return from_kafka_records(
            reader.option("maxOffsetsPerTrigger", self.messages_per_batch).load(),
            self.prefix,
        )

    def publish(self, topic: str, payloads: DataFrame, batch_name: str) -> None:
        writer = payloads.select(F.col("payload").alias("value")).write.format("kafka")
        writer.options(
            **self._connection, **_PRODUCER_BATCHING, topic=self.prefix + topic
        ).save()
        (self._receipts / topic / batch_name).write_text("")

    def has_batch(self, topic: str, batch_name: str) -> bool:
        return (self._receipts / topic / batch_name).exists()

    def source_options(self, topics: tuple[str, ...]) -> dict[str, str]:
        """Return the Kafka source options. With `subscribePattern`, a missing topic reads as empty without failing."""
        topic_regex = "|".join(map(re.escape, topics)) or ".*"
        pattern = f"{re.escape(self.prefix)}(?:{topic_regex})"
        return {
            **self._connection,
            "subscribePattern": pattern,
            "startingOffsets": "earliest",
        }
