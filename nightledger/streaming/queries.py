"""Streaming queries that run a job to completion over a data folder in a scratch warehouse and return its final table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nightledger.operators.filters import filter_by_segment
from nightledger.plans.entities import CALENDAR, REVIEWS
from nightledger.plans.queries import clean_listings
from nightledger.plans.silver import parse_messages
from nightledger.sources.dataset import load_table, message_log
from nightledger.sources.scratch import create_scratch_folder
from nightledger.sources.topics import MessageLog
from nightledger.sources.warehouse import GOLD, SILVER, Warehouse
from nightledger.streaming import changes, ingest, marts, monitoring
from nightledger.streaming.ledger import SHARD
from nightledger.streaming.runs import DAY, run_available_now


def _run_job_to_completion(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    *inputs: DataFrame
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    messages = message_log(spark, data_dir).replay_topic()
    run_available_now(
        job(messages, *inputs, warehouse),
        create_scratch_folder(spark, "checkpoint").path,
    )
    return warehouse


def _split_into_two_batches(
    rows: DataFrame, order_col: Column
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into an earlier and a later batch at the approximate median of `order_col`."""
    in_first_batch = order_col <= F.lit(
        rows.agg(F.percentile_approx(order_col, 0.5)).first()[0]
    )
    return rows.filter(in_first_batch), rows.filter(~in_first_batch)


def stream_silver_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally append calendar messages to silver, restarting from the checkpoint halfway through.

    Keeps every version of each night as a typed row, without replaying the topic for each refresh.
    """
    log_dir = create_scratch_folder(spark, "log")
    run_dir = create_scratch_folder(spark, "stream")
    calendar_stream = parse_messages(
        MessageLog(spark, log_dir.path).replay_topic(), CALENDAR
    )
    sink = ingest.ParquetAppendSink(calendar_stream, (run_dir / "calendar").path)
    messages = filter_by_segment(
        load_table(spark, data_dir, "topic_messages"), "topic", CALENDAR.topic
    )
    for batch_df in _split_into_two_batches(messages, F.unix_micros("sent_at")):
        batch_df.write.mode("append").parquet(log_dir.path)
        run_available_now(sink.writer(), (run_dir / "checkpoint").path)
    return sink.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to its entity table or, with a reason, to the dead-letter table; return the latter.

    Unlike the strict loader, which fails on an invalid message, this continues and retains the message for repair.
    """
    return _run_job_to_completion(spark, data_dir, ingest.route_messages).read_layer(
        SILVER, ingest.DEAD_LETTERS_TABLE
    )


def stream_neighbourhood_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pricing mart from the latest message for each listing.

    Prices update with each new scrape, and a resent listing is counted only once.
    """
    return (
        _run_job_to_completion(spark, data_dir, marts.neighbourhood_pricing)
        .read_layer(GOLD, marts.LIVE_PRICING)
        .drop(SHARD)
    )


def stream_monthly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly availability from the latest message for each night.

    Calendars change daily, long before the next snapshot.
    """
    warehouse = _run_job_to_completion(
        spark, data_dir, marts.monthly_availability, clean_listings(spark, data_dir)
    )
    return warehouse.read_layer(GOLD, marts.LIVE_AVAILABILITY)


def stream_host_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings and verified reviews per host from the listings and reviews topics.

    The topics are not synchronised, so a review may be buffered until its listing arrives.
    """
    return (
        _run_job_to_completion(spark, data_dir, marts.host_review_counts)
        .read_layer(GOLD, marts.LIVE_HOST_REVIEWS)
        .drop(SHARD)
    )


def stream_review_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per neighbourhood in sliding four-week windows.

    Provides a demand signal that updates weekly and is smoother than single-week counts.
    """
    warehouse = _run_job_to_completion(
        spark, data_dir, marts.review_demand, clean_listings(spark, data_dir)
    )
    return warehouse.read_layer(GOLD, marts.LIVE_REVIEW_DEMAND).drop("year")


def stream_calendar_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar messages that book, release or reprice a night.

    A snapshot shows only that a night is booked; successive messages show when it happened.
    """
    return (
        _run_job_to_completion(spark, data_dir, changes.calendar_changes)
        .read_layer(GOLD, changes.CALENDAR_CHANGES)
        .drop(DAY)
    )


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per topic and minute.

    Helps detect a producer that has stalled or is duplicating its messages.
    """
    warehouse = _run_job_to_completion(spark, data_dir, monitoring.topic_throughput)
    return warehouse.read_layer(GOLD, monitoring.TOPIC_THROUGHPUT).drop("week_no")


def stream_publish_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each topic's messages into session windows with a ten-second inactivity gap.

    A consumer that treats such a gap as the end of a run would miss the later sessions.
    """
    warehouse = _run_job_to_completion(spark, data_dir, monitoring.publish_sessions)
    return warehouse.read_layer(GOLD, monitoring.PUBLISH_SESSIONS).drop(DAY)
