"""Data quality audits for retained topic messages."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.measures import sum_or_zero
from nightledger.operators.grouping import count_by_key
from nightledger.operators.messages import parse_payload
from nightledger.operators.ordered import running_max
from nightledger.sources.scratch import written

_PARTITION_KEY = ["topic", "partition_no"]

# Offsets are unique within a partition, so each offset block holds at most 2**13 messages.
_OFFSET_BLOCK_BITS = 13

# Multiplier that packs partition and offset into one number, so Spark can compute the minimum without sorting.
_OFFSET_RANGE = Decimal(2**64)


def audit_topic_log(messages: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Count missing offsets, late messages and replayed payloads per topic partition.

    A message is late if a message at a lower offset was sent more than `late_after_seconds` after it. It is a
    replay if the same payload was sent earlier to any partition of its topic.
    """
    send_times = messages.select(
        *_PARTITION_KEY, "offset_no", F.unix_micros("sent_at").alias("sent")
    )
    offset_block = F.shiftright("offset_no", _OFFSET_BLOCK_BITS)
    min_offset = F.min("offset_no")
    max_offset = F.max("offset_no")
    partition_stats = (
        running_max(send_times, _PARTITION_KEY, "offset_no", offset_block, "sent")
        .groupBy(*_PARTITION_KEY)
        .agg(
            F.count("*").alias("message_count"),
            min_offset.alias("first_offset"),
            max_offset.alias("last_offset"),
            (max_offset - min_offset - F.count("*") + 1).alias("missing_offsets"),
            F.count_if(
                F.col("max_before") - F.col("sent") > late_after_seconds * 1_000_000
            ).alias("late_count"),
        )
    )
    # Group by SHA-256 hash to avoid shuffling the full payload.
    payload_groups = messages.groupBy("topic", F.unhex(F.sha2("payload", 256)))
    first_occurrences = payload_groups.agg(
        F.min(F.struct("sent_at", "partition_no"))["partition_no"].alias("partition_no")
    )
    audit_df = partition_stats.join(
        count_by_key(first_occurrences, _PARTITION_KEY, "originals"),
        _PARTITION_KEY,
        "left",
    )
    return audit_df.withColumn(
        "replayed_count", F.col("message_count") - F.zeroifnull("originals")
    ).drop("originals")


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report when each field was first and last seen per topic, and whether the topic's first JSON object has it."""
    parsed_df = parse_payload(messages).filter(F.col("fields").isNotNull())
    # Append a null sentinel field name to every message to compute topic totals in the same pass.
    field_names = F.array_append(
        F.array_distinct(F.map_keys("fields")), F.lit(None).cast("string")
    )
    field_stats = (
        parsed_df.withColumn("field_name", F.explode(field_names))
        .groupBy("topic", "field_name")
        .agg(
            F.count("*").alias("message_count"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
            F.min(
                F.col("partition_no").cast("decimal(10,0)") * _OFFSET_RANGE
                + F.col("offset_no")
            ).alias("position"),
        )
    )
    field_stats = written(field_stats)
    topic_totals = field_stats.filter(F.col("field_name").isNull()).select(
        "topic",
        F.col("message_count").alias("objects"),
        F.col("position").alias("first_position"),
    )
    return (
        field_stats.filter(F.col("field_name").isNotNull())
        .join(topic_totals, "topic")
        .select(
            "topic",
            "field_name",
            "message_count",
            (F.col("objects") - F.col("message_count")).alias("absent_count"),
            "first_seen",
            "last_seen",
            (F.col("position") == F.col("first_position")).alias("in_first_message"),
        )
    )


def summarize_message_fields(messages: DataFrame) -> DataFrame:
    """Return the message count, null or empty value count and total value length per topic and field."""
    field_values = parse_payload(messages, strict=True).select(
        "topic", F.explode("fields").alias("field_name", "value")
    )
    return field_values.groupBy("topic", "field_name").agg(
        F.count("*").alias("message_count"),
        F.count_if(F.col("value").isNull() | (F.col("value") == "")).alias(
            "empty_count"
        ),
        sum_or_zero(F.length("value")).alias("total_chars"),
    )
