"""Topic traffic monitoring. Payloads are not decoded, and late messages are counted by event time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nightledger.history.merges import get_partition_values, upsert
from nightledger.sources.scratch import written
from nightledger.sources.warehouse import GOLD, Warehouse
from nightledger.streaming.runs import DAY, epoch_day, build_foreach_batch_writer

TOPIC_THROUGHPUT = "topic_throughput"
PUBLISH_SESSIONS = "publish_sessions"

_SECONDS_PER_WEEK = 7 * 24 * 3600


def topic_throughput(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain message and byte counts per topic and minute. State grows with elapsed time, not message volume."""
    table = warehouse.table(GOLD, TOPIC_THROUGHPUT)
    size = F.octet_length("payload").cast("bigint")
    throughput = messages.groupBy(
        "topic", F.date_trunc("minute", "sent_at").alias("minute_start")
    ).agg(
        F.count("*").alias("message_count"),
        F.sum(size).alias("payload_bytes"),
        F.max(size).alias("max_payload_bytes"),
    )
    throughput = throughput.withColumn(
        "week_no", F.floor(F.unix_seconds("minute_start") / _SECONDS_PER_WEEK)
    )

    def process_batch(batch: DataFrame, _label: str) -> None:
        upsert(table, batch, ["topic", "minute_start"], ["message_count"], "week_no")

    return build_foreach_batch_writer(throughput, process_batch, table).outputMode(
        "update"
    )


def _merge_intervals(
    intervals: DataFrame, gap_seconds: int, *group_cols: str
) -> DataFrame:
    """Merge each topic's intervals that overlap or are at most `gap_seconds` apart, and add their end day."""
    window = Window.partitionBy("topic", *group_cols).orderBy(
        "first_sent_at", "last_sent_at"
    )
    previous_end = F.max(F.unix_micros("last_sent_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens", F.unix_micros("first_sent_at") - previous_end > gap_seconds * 1_000_000
    )
    sessionized = flagged.withColumn("session", F.count_if("opens").over(window))
    sessions = sessionized.groupBy("topic", *group_cols, "session").agg(
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.sum("message_count").alias("message_count"),
    )
    return sessions.drop("session", *group_cols).withColumn(
        DAY, epoch_day("last_sent_at")
    )


def publish_sessions(
    messages: DataFrame, warehouse: Warehouse, gap_seconds: int = 10
) -> DataStreamWriter:
    """Sessionize each topic's messages. A session ends after more than `gap_seconds` of inactivity.

    `session_window` would sort all of a topic's messages in one task. Instead, messages are pre-aggregated into
    tumbling windows of `gap_seconds`, which cannot span two sessions. This leaves one row per topic and window
    regardless of volume. Windows are merged within each day, then with existing sessions from the affected
    day partitions only.
    """
    table = warehouse.table(GOLD, PUBLISH_SESSIONS)

    def process_batch(batch: DataFrame, label: str) -> None:
        if table.label() == label:
            return
        windows = batch.groupBy(
            "topic", F.window("sent_at", f"{gap_seconds} seconds")
        ).agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.count("*").alias("message_count"),
        )
        intervals = written(
            _merge_intervals(
                windows.withColumn(DAY, epoch_day("last_sent_at")), gap_seconds, DAY
            )
        )
        days = []
        if table.exists():
            start, end = intervals.agg(
                F.min(F.unix_micros("first_sent_at")),
                F.max(F.unix_micros("last_sent_at")),
            ).first()
            gap = F.make_dt_interval(secs=F.lit(gap_seconds))
            ends_after = (
                F.col("last_sent_at") >= F.timestamp_micros(F.lit(start or 0)) - gap
            )
            starts_before = (
                F.col("first_sent_at") <= F.timestamp_micros(F.lit(end or 0)) + gap
            )
            days = get_partition_values(
                table.read().filter(ends_after & starts_before).unionByName(intervals),
                DAY,
            )
            intervals = table.read(days).unionByName(intervals)
        table.replace_partitions(
            _merge_intervals(intervals, gap_seconds), DAY, days, label
        )

    return build_foreach_batch_writer(
        messages.select("topic", "sent_at"), process_batch, table
    )
