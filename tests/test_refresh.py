"""End-to-end refresh tests: idempotent reruns, mid-run failures and synthetic malformed input."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from nightledger.plans import refresh
from nightledger.plans.entities import CALENDAR, LISTINGS, REVIEWS
from nightledger.sources.landing import LandingArea
from nightledger.sources.topics import FolderTopics
from nightledger.sources.warehouse import GOLD, SILVER
from tests.builders import (
    SAMPLE_TABLES,
    write_csv_files,
    make_listing,
    make_calendar_row,
)
from tests.support import collect_sorted

EXPECTED_TOTALS = [
    ("bronze", "calendar_raw", 6, None),
    ("bronze", "listings_raw", 6, None),
    ("bronze", "reviews_raw", 6, None),
    ("gold", "host_performance", 3, 10),
    ("gold", "monthly_availability", 2, Decimal("133.33")),
    ("gold", "neighbourhood_pricing", 2, Decimal("1350.08")),
    ("silver", "stg_calendar", 5, Decimal("206.01")),
    ("silver", "stg_listings", 5, Decimal("1450.15")),
    ("silver", "stg_reviews", 5, None),
]


class FailingCalendarPublisher(FolderTopics):
    def publish(self, topic, payloads, batch):
        if topic == CALENDAR.topic:
            raise ConnectionError("topic unavailable")
        super().publish(topic, payloads, batch)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingArea(spark, str(tmp_path / "landing"))


@pytest.fixture
def delivery(tmp_path):
    return write_csv_files(tmp_path / "delivery", SAMPLE_TABLES)


def test_daily_refresh_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, delivery, landing, warehouse
):
    topics_dir = str(tmp_path / "topics")
    with pytest.raises(ConnectionError):
        refresh.daily_refresh(
            delivery, landing, FailingCalendarPublisher(spark, topics_dir), warehouse
        )
    assert warehouse.tables() == {}

    for _ in range(2):
        assert (
            collect_sorted(
                refresh.daily_refresh(
                    delivery, landing, FolderTopics(spark, topics_dir), warehouse
                )
            )
            == EXPECTED_TOTALS
        )


def test_malformed_value_fails_refresh_and_preserves_silver_and_gold(
    tmp_path, delivery, landing, warehouse
):
    assert (
        collect_sorted(refresh.batch_refresh(delivery, landing, warehouse))
        == EXPECTED_TOTALS
    )
    assert collect_sorted(
        warehouse.read_layer(GOLD, "monthly_availability"), "neighbourhood_group"
    ) == [("",), ("",)]

    write_csv_files(
        tmp_path / "delivery" / "later",
        {LISTINGS: [make_listing(6)], CALENDAR: [make_calendar_row(6, "2025-02-30")]},
    )
    with pytest.raises(PySparkException, match="Malformed date: '2025-02-30'"):
        refresh.batch_refresh(delivery, landing, warehouse)

    assert (
        collect_sorted(refresh.compute_control_totals(warehouse, [SILVER, GOLD]))
        == EXPECTED_TOTALS[3:]
    )


def test_missing_entity_file_fails_refresh(tmp_path, landing, warehouse):
    with pytest.raises(FileNotFoundError, match="reviews.csv"):
        refresh.batch_refresh(
            write_csv_files(tmp_path / "delivery", {LISTINGS: SAMPLE_TABLES[LISTINGS]}),
            landing,
            warehouse,
        )
    assert warehouse.tables() == {}


def test_header_only_file_produces_empty_table(spark, tmp_path, landing, warehouse):
    delivery = write_csv_files(tmp_path / "delivery", SAMPLE_TABLES | {REVIEWS: []})
    totals = refresh.daily_refresh(
        delivery, landing, FolderTopics(spark, str(tmp_path / "topics")), warehouse
    )
    counts = dict(collect_sorted(totals, "table_name", "row_count"))
    assert (len(counts), counts["reviews_raw"], counts["stg_listings"]) == (9, 0, 5)


def test_newer_snapshot_replaces_previous_and_corrections_overwrite_matching_files(
    tmp_path, landing, warehouse
):
    older_date = date(2025, 12, 9)
    newer_date = date(2026, 3, 10)

    def run_refresh(snapshot_date, folder):
        action = (
            refresh.refresh_latest_snapshot(
                {snapshot_date: str(tmp_path / folder)}, landing, warehouse
            )
            .first()
            .action
        )
        return action, [
            listing_id
            for (listing_id,) in collect_sorted(
                warehouse.read_layer(SILVER, "stg_listings"), "listing_id"
            )
        ]

    write_csv_files(tmp_path / "first" / "north", SAMPLE_TABLES)
    assert run_refresh(older_date, "first") == ("replaced", [1, 2, 3, 4, 5])

    write_csv_files(tmp_path / "second" / "south", {LISTINGS: [make_listing(6)]})
    with pytest.raises(FileNotFoundError, match="reviews.csv"):
        run_refresh(newer_date, "second")
    assert warehouse.read_layer(SILVER, "stg_listings").count() == 5
    write_csv_files(
        tmp_path / "second" / "east",
        {LISTINGS: [make_listing(7)], REVIEWS: [], CALENDAR: []},
    )
    assert run_refresh(newer_date, "second") == ("replaced", [6, 7])

    write_csv_files(tmp_path / "third one" / "south", {LISTINGS: [make_listing(8)]})
    assert (
        run_refresh(newer_date, "third one")
        == run_refresh(newer_date, "third one")
        == ("added", [7, 8])
    )
    assert run_refresh(older_date, "third one") == ("ignored", [7, 8])


def test_bronze_cannot_be_rebuilt_from_stored_tables(warehouse):
    with pytest.raises(ValueError, match="bronze"):
        refresh.refresh(warehouse, ["bronze"])
