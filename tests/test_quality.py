"""Tests for data quality checks, using valid data and synthetic defects."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from nightledger.plans.entities import CALENDAR, LISTINGS, REVIEWS
from nightledger.plans.night_sets import count_nights
from nightledger.plans.silver import clean_listings, cast_leniently
from nightledger.quality import (
    checks,
    contract,
    listing_health,
    reconciliation,
    topic_audit,
)
from nightledger.quality.contract import PRICING_CONTRACT
from nightledger.quality.quarantine import find_malformed_values, stage_or_quarantine
from nightledger.sources.local import create_local_dataframe
from nightledger.sources.warehouse import SILVER
from tests.builders import (
    make_listing,
    make_message,
    make_messages_df,
    make_calendar_row,
    make_bronze_df,
    make_review,
)
from tests.support import collect_sorted

VALID_ROWS = [(f"Area {index}", "Private room", Decimal(80)) for index in range(9)]


def make_pricing_mart(spark, rows):
    mart = create_local_dataframe(
        spark, rows, "neighbourhood string, room_type string, avg_price decimal(18,2)"
    )
    null_decimal = F.lit(None).cast("decimal(18,2)")
    return mart.withColumns(
        {
            "neighbourhood_group": F.lit(None).cast("string"),
            "listing_count": F.lit(1).cast("bigint"),
            "median_price": F.col("avg_price"),
            "avg_rating": null_decimal,
            "avg_reviews_per_month": null_decimal,
        }
    )


def failures(report, column):
    return sorted(row[column] for row in report.collect() if not row.passed)


@pytest.mark.parametrize(
    ("rows", "failed"),
    [
        (VALID_ROWS, []),
        ([*VALID_ROWS, (None, "Private room", Decimal(80))], ["completeness"]),
        ([*VALID_ROWS, VALID_ROWS[0]], ["uniqueness"]),
        ([*VALID_ROWS, ("", "Private room", Decimal(0))], ["validity"]),
        ([], ["completeness", "uniqueness", "validity"]),
    ],
)
def test_contract_metrics_fail_only_on_matching_defects(spark, rows, failed):
    assert (
        failures(
            contract.build_contract_report(
                make_pricing_mart(spark, rows), PRICING_CONTRACT
            ),
            "metric",
        )
        == failed
    )


def test_metric_is_compared_to_threshold_before_rounding(spark):
    rows = [(str(index), "Private room", Decimal(index >= 3)) for index in range(299)]
    report = contract.build_contract_report(
        make_pricing_mart(spark, rows), PRICING_CONTRACT
    )
    assert collect_sorted(report)[-1] == ("validity", 99, 99, False)


def test_check_columns_detects_type_mismatches_nulls_and_disallowed_values(spark):
    assert (
        failures(
            contract.check_columns(
                make_pricing_mart(spark, VALID_ROWS), PRICING_CONTRACT
            ),
            "column_name",
        )
        == []
    )
    invalid_df = make_pricing_mart(
        spark, [(None, "private room", Decimal(1)), ("A", None, Decimal(1))]
    )
    invalid_df = invalid_df.withColumn("listing_count", F.lit(1.0)).drop("avg_rating")
    failed_columns = failures(
        contract.check_columns(invalid_df, PRICING_CONTRACT), "column_name"
    )
    assert failed_columns == [
        "avg_rating",
        "listing_count",
        "neighbourhood",
        "room_type",
    ]
    disallowed_df = checks.check_allowed_values(
        invalid_df, "room_type", contract.ROOM_TYPES
    )
    assert collect_sorted(disallowed_df, "room_type") == [("private room",)]


def test_schema_tests_count_null_rows_and_duplicate_values(spark):
    tables = {
        "stg_listings": create_local_dataframe(
            spark, [(1,), (1,), (1,), (2,), (None,), (None,)], "listing_id bigint"
        ),
        "stg_reviews": create_local_dataframe(spark, [], "review_id bigint"),
    }
    assert [row[2:] for row in collect_sorted(checks.run_tests(tables))] == [
        ("not_null", 2, False),
        ("unique", 1, False),
        ("not_null", 0, True),
    ]


def test_each_row_with_key_is_staged_or_quarantined(spark, warehouse):
    rows = [
        make_listing(1, neighbourhood=""),
        make_listing(2, "on request", beds="1.0"),
        make_listing("", "on request"),
    ]
    staging_table = warehouse.table(SILVER, "good")
    quarantine_table = warehouse.table(SILVER, "bad")

    stage_or_quarantine(
        make_bronze_df(spark, LISTINGS, rows), LISTINGS, staging_table, quarantine_table
    )

    assert collect_sorted(staging_table.read(), "listing_id", "neighbourhood") == [
        (1, "")
    ]
    assert collect_sorted(quarantine_table.read()) == collect_sorted(
        make_bronze_df(spark, LISTINGS, [rows[1]])
    )
    malformed_values = collect_sorted(
        find_malformed_values(quarantine_table.read(), LISTINGS),
        "column_name",
        "raw_value",
    )
    assert malformed_values == [("beds", "1.0"), ("price", "on request")]


def test_reconciliation_accounts_for_every_bronze_row(spark):
    listings = clean_listings(
        make_bronze_df(spark, LISTINGS, [make_listing(1)]), through="listing_id"
    )
    rows = [
        make_review(1, 1),
        make_review(1, 1),
        make_review(1, 2),
        make_review(9, 2),
        make_review(9, 3),
        make_review("x", 4),
        make_review(1, 5, day=""),
    ]
    report = reconciliation.reconcile_layers(
        make_bronze_df(spark, REVIEWS, rows), REVIEWS, listings
    )
    assert collect_sorted(report) == [("reviews_raw", 7, 2, 2, 2, 1, 1)]


def test_night_counts_and_coverage_match_python_reference(spark):
    rng = random.Random(7)
    offsets = {
        1: range(-70, 130),
        2: rng.choices(range(-200, 200), k=300),
        3: [63],
        4: [0, 63, 64, 9000],
    }
    rows = [
        make_calendar_row(
            listing_id, date(1970, 1, 1) + timedelta(offset), rng.choice(["t", "f", ""])
        )
        for listing_id, day_offsets in offsets.items()
        for offset in day_offsets
    ]
    expected_counts, expected_coverage = [], []
    for listing_id in offsets:
        listing_nights = [
            (date.fromisoformat(row["date"]), row["available"])
            for row in rows
            if row["listing_id"] == str(listing_id)
        ]
        availability = dict(sorted(listing_nights))
        gaps = [(later - earlier).days - 1 for earlier, later in pairwise(availability)]
        expected_counts.append(
            (
                listing_id,
                len(availability),
                *map(list(availability.values()).count, "tf"),
            )
        )
        gap_stats = sum(gaps), sum(map(bool, gaps)), max(gaps, default=0)
        expected_coverage.append(
            (
                listing_id,
                min(availability),
                max(availability),
                len(availability),
                *gap_stats,
            )
        )

    calendar = cast_leniently(make_bronze_df(spark, CALENDAR, rows), CALENDAR)
    listings = spark.range(1, 6).toDF("listing_id")
    assert collect_sorted(count_nights(calendar)) == expected_counts
    assert collect_sorted(
        listing_health.compute_calendar_coverage(listings, calendar)
    ) == [*expected_coverage, (5, None, None, 0, 0, 0, 0)]


def test_topic_audit_handles_large_offset_gaps_and_multiple_partitions(spark):
    large_offset = 2**40
    messages = [
        make_message("a", 5, "x", second=100),
        make_message("a", 6, "y", second=40),
        make_message("a", large_offset, "z", second=39.5),
        make_message("a", 0, "x", second=0, partition_no=1),
        make_message("b", 0, "x", second=200),
    ]
    assert collect_sorted(
        topic_audit.audit_topic_log(make_messages_df(spark, messages))
    ) == [
        ("a", 0, 3, 5, large_offset, large_offset - 7, 1, 1),
        ("a", 1, 1, 0, 0, 0, 0, 0),
        ("b", 0, 1, 0, 0, 0, 0, 0),
    ]


def test_schema_drift_uses_first_parseable_message_as_baseline(spark):
    payloads = ['{"cut": ', {"old": None}, {}, {"new": "1", "old": ""}]
    messages = make_messages_df(
        spark,
        [make_message("a", offset, payload) for offset, payload in enumerate(payloads)],
    )
    drift = topic_audit.detect_schema_drift(messages)
    assert collect_sorted(
        drift, "field_name", "message_count", "absent_count", "in_first_message"
    ) == [
        ("new", 1, 2, False),
        ("old", 2, 1, True),
    ]
