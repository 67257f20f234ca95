"""Tests for the silver and gold layers on a dataset small enough to verify by hand."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from nightledger.plans import gold, queries, review_counts, silver
from nightledger.plans.entities import CALENDAR, LISTINGS, REVIEWS
from tests.builders import (
    SAMPLE_TABLES,
    make_listing,
    make_calendar_row,
    make_bronze_df,
    make_review,
)
from tests.support import sort_rows, collect_sorted


def make_staged_df(spark, entity, rows=None):
    return silver.stage(
        make_bronze_df(spark, entity, SAMPLE_TABLES[entity] if rows is None else rows),
        entity,
    )


def test_pricing_counts_only_positive_prices_and_rounds_half_cents_up(spark):
    assert collect_sorted(
        gold.neighbourhood_pricing(make_staged_df(spark, LISTINGS))
    ) == [
        (
            "North",
            None,
            "Entire home/apt",
            2,
            Decimal("100.08"),
            Decimal("100.08"),
            4,
            1,
        ),
        ("South", None, "Private room", 1, 1250, 1250, 5, None),
    ]


@pytest.mark.parametrize(
    ("weighting", "measures"),
    [
        ("joined", (10, Decimal("4.25"), Decimal("387.55"))),
        ("listing", (4, Decimal("4.50"), Decimal("675.04"))),
    ],
)
def test_host_measures_are_weighted_per_review_or_per_listing(
    spark, weighting, measures
):
    hosts_df = gold.host_performance(
        make_staged_df(spark, LISTINGS), make_staged_df(spark, REVIEWS), weighting
    )
    assert collect_sorted(
        hosts_df.drop("host_name", "host_is_superhost", "host_response_rate")
    ) == [
        (10, 2, *measures, 3),
        (20, 2, 0, None, Decimal("50.04"), 0),
        (30, 1, 0, None, None, 0),
    ]


def test_review_id_shared_across_listings_counts_once_per_host_variant(spark):
    listings = [
        make_listing(1),
        make_listing(2),
        make_listing(2, host_response_rate="50%"),
        make_listing(3, host_id=None),
    ]
    reviews = [
        make_review(1, 100),
        make_review(2, 100),
        make_review(3, 100),
        make_review(2, 101),
        make_review(99, 101),
    ]
    hosts_df = gold.host_performance(
        make_staged_df(spark, LISTINGS, listings),
        make_staged_df(spark, REVIEWS, reviews),
    )
    counts = collect_sorted(
        hosts_df,
        "host_id",
        "host_response_rate",
        "total_listings",
        "review_count_verified",
    )
    assert counts == [(10, 50, 1, 2), (10, None, 2, 2), (None, None, 1, 1)]


def test_host_counts_match_naive_join_with_duplicate_keys_on_both_sides(spark):
    rng = random.Random(10)

    def sample_skewed_id(id_count):
        return rng.choice([0, rng.randrange(id_count), rng.randrange(id_count)])

    listing_hosts = [(sample_skewed_id(30), sample_skewed_id(25)) for _ in range(80)]
    listing_reviews = [
        (sample_skewed_id(35), sample_skewed_id(150)) for _ in range(400)
    ]
    expected = []
    for host_id in sorted({host_id for _, host_id in listing_hosts}):
        listing_ids = [
            listing_id for listing_id, owner_id in listing_hosts if owner_id == host_id
        ]
        joined_review_ids = [
            matched_id
            for listing_id in listing_ids
            for matched_id in [
                review_id
                for review_listing_id, review_id in listing_reviews
                if review_listing_id == listing_id
            ]
            or [None]
        ]
        expected.append(
            (
                host_id,
                len(set(listing_ids)),
                len(joined_review_ids),
                len(set(joined_review_ids) - {None}),
            )
        )

    listings_df = make_staged_df(
        spark,
        LISTINGS,
        [
            make_listing(listing_id, host_id=host_id, number_of_reviews=1)
            for listing_id, host_id in listing_hosts
        ],
    )
    hosts_df = gold.host_performance(
        listings_df,
        make_staged_df(spark, REVIEWS, [make_review(*row) for row in listing_reviews]),
    )
    assert (
        collect_sorted(
            hosts_df,
            "host_id",
            "total_listings",
            "total_reviews",
            "review_count_verified",
        )
        == expected
    )


def test_hot_listings_with_shared_review_ids_and_hosts_avoid_join_explosion(
    spark, monkeypatch
):
    materialize = review_counts.written
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(review_counts, "written", materialize_and_count)
    listings = [
        make_listing(listing_id, host_id=host_id)
        for listing_id in (1, 2)
        for host_id in range(100)
    ]
    reviews = [
        make_review(listing_id, review_id)
        for listing_id in (1, 2)
        for review_id in range(100)
    ]
    hosts_df = gold.host_performance(
        make_staged_df(spark, LISTINGS, listings),
        make_staged_df(spark, REVIEWS, reviews),
    )
    assert (
        collect_sorted(hosts_df, "review_count_verified") == [(100,)] * 100
        and max(row_counts) <= 200
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_availability_counts_every_joined_calendar_and_listing_row(spark, copies):
    listings_df = make_staged_df(spark, LISTINGS, SAMPLE_TABLES[LISTINGS] * copies)
    assert collect_sorted(
        gold.monthly_availability(make_staged_df(spark, CALENDAR), listings_df)
    ) == [
        (
            "North",
            None,
            date(2025, 9, 1),
            3 * copies,
            copies,
            Decimal("33.33"),
            Decimal("100.51"),
        ),
        ("South", None, date(2025, 10, 1), copies, copies, 100, None),
    ]


def test_top_neighbourhoods_break_ties_by_name_with_nulls_last(spark):
    rows = [
        make_listing(1, "$9", None),
        make_listing(2, "$9", "b"),
        make_listing(3, "$9", "B"),
        make_listing(4, "$1", "A"),
    ]
    pricing_df = gold.neighbourhood_pricing(
        make_staged_df(
            spark, LISTINGS, [*rows, make_listing(5, room_type="Private room")]
        )
    )
    top_df = gold.top_neighbourhoods(pricing_df, count=3)
    assert collect_sorted(top_df, "rank_no", "neighbourhood") == [
        (1, "B"),
        (2, "b"),
        (3, None),
    ]


def test_staging_raises_on_malformed_value_unless_row_is_filtered_out(spark):
    assert (
        collect_sorted(
            make_staged_df(spark, LISTINGS, [make_listing("", "on request")])
        )
        == []
    )
    with pytest.raises(PySparkException, match="Malformed host_id: ''"):
        make_staged_df(spark, LISTINGS, [make_listing(1, host_id="")]).collect()


def test_clean_listings_keeps_latest_scrape_and_tolerates_malformed_values(spark):
    rows = [
        make_listing(1, "$900", last_scraped="2025-09-22"),
        make_listing(" 01", "on request", "", last_scraped="2025-09-23"),
        make_listing(1, "$999", last_scraped="later"),
        make_listing("one"),
    ]
    clean_df = silver.clean_listings(make_bronze_df(spark, LISTINGS, rows))
    assert collect_sorted(clean_df, "listing_id", "neighbourhood", "price") == [
        (1, None, None)
    ]


def test_calendar_deduplication_prefers_available_row_without_merging_values(spark):
    rows = [
        make_calendar_row(1, "2025-10-01", "f", "$500"),
        make_calendar_row(1, "2025-10-01", "t", ""),
        make_calendar_row(1, "2025-10-02", "", "$7"),
    ]
    clean_df = silver.clean_calendar(make_bronze_df(spark, CALENDAR, rows))
    assert collect_sorted(clean_df, "available", "price") == [(True, None), (None, 7)]


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (
            queries.neighbourhood_pricing,
            ["neighbourhood_group", "neighbourhood", "room_type"],
        ),
        (
            queries.monthly_availability,
            ["month", "neighbourhood_group", "neighbourhood"],
        ),
    ],
)
def test_neighbourhood_marts_are_sorted_with_nulls_last(spark, data_dir, query, keys):
    actual = [
        tuple(row[key] for key in keys) for row in query(spark, data_dir).collect()
    ]
    assert actual == sort_rows(actual)


def test_host_mart_is_sorted_by_total_reviews_descending(spark, data_dir):
    actual = [
        (row.total_reviews,)
        for row in queries.host_performance(spark, data_dir).collect()
    ]
    assert actual == sort_rows(actual)[::-1]
