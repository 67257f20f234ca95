"""Tests for archives, merges and backfills with late-arriving loads, snapshot gaps and reruns."""

from datetime import date

import pytest

from nightledger.history import archive, backfill, merges
from nightledger.plans.entities import CALENDAR, REVIEWS
from nightledger.plans.silver import clean_calendar, clean_reviews
from nightledger.sources.warehouse import SILVER
from tests.builders import (
    make_listing,
    make_message,
    make_messages_df,
    make_calendar_row,
    make_archive_df,
    make_bronze_df,
    make_review,
)
from tests.support import collect_sorted

SPRING, SUMMER, AUTUMN, WINTER = (date(2024, month, 10) for month in (3, 6, 9, 12))

# Listing 1 is corrected, is missing in autumn and reappears unchanged. The spring snapshot arrives last.
LOADS = [
    (SUMMER, 1, make_listing(1, "$999")),
    (SUMMER, 1, make_listing(2, "$50")),
    (SUMMER, 2, make_listing(1, "$100")),
    (AUTUMN, 3, make_listing(2, "$200")),
    (WINTER, 4, make_listing(1, "$100")),
    (WINTER, 4, make_listing(2, "", "South")),
    (SPRING, 5, make_listing(1, "$100")),
]


@pytest.fixture
def table(warehouse):
    return warehouse.table(SILVER, "merged")


@pytest.fixture
def snapshots(spark):
    return archive.clean_archive(make_archive_df(spark, LOADS * 2))


def test_snapshot_gap_closes_listing_version(snapshots):
    assert collect_sorted(
        archive.listing_history(snapshots),
        "listing_id",
        "version_no",
        "valid_from",
        "valid_to",
    ) == [
        (1, 1, SPRING, AUTUMN),
        (1, 2, WINTER, None),
        (2, 1, SUMMER, AUTUMN),
        (2, 2, AUTUMN, WINTER),
        (2, 3, WINTER, None),
    ]


def test_churn_counts_relisting_as_added_and_null_price_as_not_repriced(snapshots):
    assert collect_sorted(archive.snapshot_churn(snapshots)) == [
        (SUMMER, "North", 1, 0, 1, 0),
        (AUTUMN, "North", 0, 1, 1, 1),
        (WINTER, "North", 1, 0, 0, 0),
        (WINTER, "South", 0, 0, 1, 0),
    ]


def test_price_index_ignores_listing_mix_changes(snapshots):
    index_df = archive.same_listing_price_index(snapshots).filter(
        "neighbourhood = 'North'"
    )
    assert [
        row[1] for row in collect_sorted(index_df, "snapshot_date", "price_index")
    ] == pytest.approx([100, 100, 400, 400])


def test_snapshot_reload_overwrites_only_its_partition(spark, table):
    archive.store_snapshots(make_archive_df(spark, LOADS), table)
    winter_files = table.read([WINTER]).inputFiles()
    archive.store_snapshots(
        make_archive_df(spark, [(SUMMER, 9, make_listing(3))]), table
    )
    assert collect_sorted(table.read([SUMMER]), "listing_id") == [(3,)]
    assert table.read([WINTER]).inputFiles() == winter_files


@pytest.mark.parametrize("batch_count", [1, 3])
def test_late_arriving_load_does_not_overwrite_newer_records(spark, table, batch_count):
    batches = merges.split_into_load_batches(make_archive_df(spark, LOADS), batch_count)
    assert (len(batches), sum(batch.count() for batch in batches)) == (
        batch_count,
        len(LOADS),
    )
    for batch in [*batches, batches[0]]:
        merges.upsert_listings(table, batch)
    state = collect_sorted(
        table.read(), "listing_id", "first_snapshot", "snapshot_date", "price"
    )
    assert state == [(1, SPRING, WINTER, 100), (2, SUMMER, WINTER, None)]


def test_review_merge_is_insert_only_and_idempotent(spark, table):
    merges.seed_reviews(
        table,
        clean_reviews(
            make_bronze_df(spark, REVIEWS, [make_review(1, 1, reviewer_id=5)])
        ),
    )
    messages = [
        make_message("reviews", 0, make_review(1, 1, reviewer_id=6)),
        make_message("reviews", 1, make_review(1, 2, reviewer_id=7), second=9),
        make_message("reviews", 2, make_review(1, 2, reviewer_id=8), second=5),
        make_message("reviews", 3, make_review(1, 2, day="")),
        make_message("reviews", 4, "[]"),
    ]
    for _ in range(2):
        merges.merge_new_reviews(table, make_messages_df(spark, messages))
    assert collect_sorted(table.read(), "review_id", "reviewer_id", "origin") == [
        (1, 5, "snapshot"),
        (2, 8, "topic"),
    ]


def test_calendar_upsert_rewrites_only_affected_partitions_and_keeps_latest_record(
    spark, table
):
    september = date(2025, 9, 1)
    october = date(2025, 10, 1)
    calendar_rows = [
        make_calendar_row(1, "2025-09-30"),
        make_calendar_row(1, "2025-10-01"),
        make_calendar_row(1, "2025-10-02"),
    ]
    merges.seed_calendar(
        table, clean_calendar(make_bronze_df(spark, CALENDAR, calendar_rows))
    )
    september_files = table.read([september]).inputFiles()
    newer_message = make_message(
        "calendar", 0, make_calendar_row(1, "2025-10-01", "f", None), second=9
    )
    older_message = make_message(
        "calendar", 1, make_calendar_row(1, "2025-10-01", "t", "$5")
    )

    for message in (newer_message, older_message, newer_message):
        assert merges.upsert_calendar(table, make_messages_df(spark, [message])) == [
            october
        ]

    assert collect_sorted(table.read([october]), "available", "price") == [
        (False, None),
        (True, 100),
    ]
    assert table.read([september]).inputFiles() == september_files


def test_backfill_is_idempotent(snapshots, table):
    for _ in range(2):
        backfill.pricing_backfill(snapshots, table)
    changes = collect_sorted(
        table.read(), "snapshot_date", "median_price", "median_change"
    )
    assert changes == [
        (SPRING, 100, None),
        (SUMMER, 75, -25),
        (AUTUMN, 200, 125),
        (WINTER, 100, -100),
    ]


def test_malformed_snapshot_preserves_last_known_good_table(spark, table):
    loads = [
        (SPRING, 1, make_listing(1, beds="1.0")),
        (SUMMER, 2, make_listing(1)),
        (SUMMER, 2, make_listing("", beds="1.0")),
        (AUTUMN, 3, make_listing(2)),
        (AUTUMN, 3, make_listing(3, review_scores_value="4,8")),
    ]
    report_df = backfill.rebuild_keeps_last_good(make_archive_df(spark, loads), table)
    assert collect_sorted(report_df) == [
        (SPRING, False, None, None),
        (SUMMER, True, SUMMER, 1),
        (AUTUMN, False, SUMMER, 1),
    ]
    assert collect_sorted(table.read(), "listing_id") == [(1,)]


def test_mart_violating_data_contract_is_not_published(spark, tmp_path, table):
    loads = [
        (SPRING, 1, make_listing(1, "$0")),
        (SUMMER, 2, make_listing(1, "$70")),
        (AUTUMN, 3, make_listing(1)),
        (AUTUMN, 3, make_listing(2, neighbourhood_group_cleansed="Uptown")),
    ]
    csv_path = tmp_path / "pricing.csv"
    report_df = backfill.publish_if_contract_passes(
        archive.clean_archive(make_archive_df(spark, loads)), table, str(csv_path)
    )
    assert collect_sorted(report_df) == [
        (SPRING, 0, "completeness,uniqueness,validity", False, None),
        (SUMMER, 1, "", True, SUMMER),
        (AUTUMN, 2, "uniqueness", False, SUMMER),
    ]
    assert collect_sorted(table.read(), "median_price") == [(70,)]
    assert csv_path.read_text().splitlines()[1:] == [
        "North,,Entire home/apt,1,70.00,70.00,,"
    ]
