"""Tests for publishing records and replaying topics into bronze. Malformed payloads are synthetic."""

import json
import re

import pytest
from nightledger.sources.local import create_local_dataframe
from nightledger.sources.topics import KafkaTopics, MessageLog, from_kafka_records
from tests.builders import BASE_TIME, make_message, make_messages_df
from tests.support import collect_sorted


def make_message_log(spark, log_dir, messages):
    make_messages_df(spark, messages).write.parquet(str(log_dir))
    return MessageLog(spark, str(log_dir), files_per_batch=2)


def test_kafka_records_are_converted_to_message_schema(spark):
    records = [
        ("shop.reviews", 2, 5, BASE_TIME, '{"id": "é"}'.encode()),
        ("shop.reviews", 2, 6, BASE_TIME, None),
    ]
    kafka_df = create_local_dataframe(
        spark,
        records,
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    expected = make_messages_df(
        spark,
        [
            make_message("reviews", 5, '{"id": "é"}', 0, 2),
            make_message("reviews", 6, "", 0, 2),
        ],
    )
    messages = from_kafka_records(kafka_df, prefix="shop.")
    assert (messages.dtypes, collect_sorted(messages)) == (
        expected.dtypes,
        collect_sorted(expected),
    )


def test_kafka_source_subscribes_to_exact_topics_from_earliest_offset(spark, tmp_path):
    options = KafkaTopics(
        spark, "broker.invalid:9092", str(tmp_path), prefix="shop."
    ).source_options(("reviews",))
    topic_names = ["shop.reviews", "shopXreviews", "shop.reviews2", "shop.listings"]
    assert [
        name for name in topic_names if re.fullmatch(options["subscribePattern"], name)
    ] == ["shop.reviews"]
    assert options["startingOffsets"] == "earliest"
