"""Tests for analytics and quality queries on a synthetic dataset small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from nightledger.analytics import queries as analytics
from nightledger.plans import steps
from nightledger.plans.entities import CALENDAR, LISTINGS, REVIEWS
from nightledger.quality import queries as quality
from tests.builders import (
    write_bronze_tables,
    make_listing,
    make_calendar_row,
    make_review,
)
from tests.support import collect_sorted

HOME, ROOM = "Entire home/apt", "Private room"
SEPTEMBER = date(2025, 9, 1)
OCTOBER = date(2025, 10, 1)

_HOST_ANN = {
    "host_name": "Ann",
    "host_is_superhost": "t",
    "host_response_rate": "90%",
    "host_since": "2020-01-01",
}
_HOST_ANN_LOWERCASE = {"host_name": "ann", "host_since": "2019-05-05"}
_REPORTED_REVIEW_STATS = {
    "number_of_reviews": 2,
    "first_review": "2024-09-24",
    "last_review": "2025-09-23",
}
_REVIEW_SCORES = {"review_scores_rating": "4.505", "review_scores_location": 4}
_FIRST_LISTING = make_listing(
    1,
    "$100",
    accommodates=1,
    amenities='["Wifi", " wifi ", "Pool"]',
    **_HOST_ANN,
    **_REPORTED_REVIEW_STATS,
    **_REVIEW_SCORES
)

TABLES = {
    LISTINGS: [
        _FIRST_LISTING,
        _FIRST_LISTING | {"price": "100.00", "amenities": '["Gym"]'},
        make_listing(
            2,
            "$400",
            number_of_reviews=1,
            amenities='["WIFI", null, ""]',
            **_HOST_ANN_LOWERCASE
        ),
        make_listing(3, "$200", host_id=5, number_of_reviews=None, amenities='["Pool"'),
        make_listing(4, "$0", host_id=5),
        make_listing(
            5, "$50.01", "South", host_id=None, room_type=ROOM, review_scores_location=4
        ),
        make_listing(6, "$10,000.01", None, host_id=7, room_type=ROOM),
    ],
    REVIEWS: [
        *[make_review(1, 101, "2024-09-24", 70)] * 2,
        make_review(1, 102, "2025-09-23", 70),
        make_review(2, 103, "2024-09-23", 71),
        make_review(3, 104, "2024-09-22", None),
        make_review(99, 105, "2024-01-01", 72),
    ],
    CALENDAR: [
        make_calendar_row(1, "2025-09-30", "t", "$10", minimum_nights=3),
        make_calendar_row(1, "2025-10-01", "t", "$20"),
        make_calendar_row(1, "2025-10-01", "f", "$99"),
        make_calendar_row(1, "2025-10-02", "f", "$30", adjusted_price="$25"),
        make_calendar_row(1, "2025-10-03", "t", "$60", minimum_nights=1),
        make_calendar_row(1, "2025-10-05", "t", ""),
        make_calendar_row(2, "2025-10-01", "f", "$0"),
        make_calendar_row(3, "2025-09-22", "t", ""),
        make_calendar_row(3, "2025-09-23", None, ""),
        make_calendar_row(4, "2025-10-01", "f", ""),
        make_calendar_row(5, "2025-09-23", "t", "$7"),
        make_calendar_row(99, "2025-10-01", "t", "$1"),
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    bronze_dir = write_bronze_tables(spark, tmp_path_factory.mktemp("worked"), TABLES)
    return lambda query, *columns: collect_sorted(query(spark, bronze_dir), *columns)


def test_duplicate_listing_causes_join_fanout(result):
    assert (
        sum(copies for (copies,) in result(steps.calendar_listing_pairs, "copies"))
        == 2 * 6 + 5
    )
    assert (
        sum(copies for (copies,) in result(steps.listing_review_pairs, "copies"))
        == 2 * 3 + 5
    )


def test_nightly_price_uses_first_positive_price_source(result):
    assert result(
        analytics.listing_day_facts, "listing_id", "nightly_price", "price_source"
    ) == [
        (1, 10, "calendar"),
        (1, 20, "calendar"),
        (1, 25, "adjusted"),
        (1, 60, "calendar"),
        (1, 100, "listing"),
        (2, 400, "listing"),
        *[(3, 200, "listing")] * 2,
        (4, None, None),
        (5, 7, "calendar"),
    ]


def test_availability_streak_ends_at_unavailable_missing_or_null_night(result):
    assert result(
        analytics.open_stretches,
        "listing_id",
        "first_night",
        "nights",
        "bookable",
        "total_price",
    ) == [
        (1, date(2025, 9, 30), 2, False, 30),
        (1, date(2025, 10, 3), 1, True, 60),
        (1, date(2025, 10, 5), 1, True, None),
        (3, date(2025, 9, 22), 1, True, None),
        (5, date(2025, 9, 23), 1, True, 7),
        (99, OCTOBER, 1, True, 1),
    ]


def test_host_attribute_ties_resolve_to_max_value(result):
    assert result(analytics.host_directory) == [
        (5, None, None, False, None, 2, 1, 1),
        (7, None, None, False, None, 1, 0, 1),
        (10, "ann", date(2019, 5, 5), True, 90, 2, 1, 2),
    ]


def test_top_host_ties_resolve_to_lowest_id(result):
    assert result(analytics.host_concentration) == [
        ("North", 4, 2, 1, 5, 0.5, 0.5),
        (None, 1, 1, 0, 7, 1, 1),
    ]


def test_revenue_sums_priced_blocked_nights(result):
    assert result(analytics.host_monthly_revenue) == [
        (5, SEPTEMBER, 1, 1, 0, 0, 0, 0),
        (5, OCTOBER, 1, 1, 1, 100, 0, 1),
        (10, SEPTEMBER, 1, 1, 0, 0, 0, 0),
        (10, OCTOBER, 2, 5, 2, 40, 425, 0),
    ]


def test_rollup_interpolates_percentiles_and_separates_null_neighbourhood_from_totals(
    result,
):
    rows = result(analytics.pricing_rollup)
    grand_total = (5, 2150, 100, 200, 400)
    assert (
        [row[1:] for row in rows if row[0] == "market"]
        == [row[1:] for row in rows if row[0] == "group"]
        == [
            (False, None, None, HOME, 3, Decimal("233.33"), 150, 200, 300),
            (
                False,
                None,
                None,
                ROOM,
                2,
                *map(Decimal, ("5025.01", "2537.51", "5025.01", "7512.51")),
            ),
            (True, None, None, None, *grand_total),
        ]
    )
    neighbourhood_counts = [
        (row[3], row[5]) for row in rows if row[:2] == ("neighbourhood", True)
    ]
    assert neighbourhood_counts == [("North", 3), ("South", 1), (None, 1)]


def test_rank_correlation_uses_average_rank_for_ties(result):
    correlations = {
        row[:2]: row[2:] for row in result(analytics.price_factor_correlations)
    }
    assert len(correlations) == 16
    assert correlations[HOME, "accommodates"] == (3, round(3**0.5 / 2, 9))
    undefined_correlations = [
        correlations[HOME, factor]
        for factor in ("minimum_nights", "host_response_rate", "beds")
    ]
    assert undefined_correlations == [(3, None), (1, None), (0, None)]


def test_amenity_premium_is_relative_to_peer_geometric_mean(result):
    assert result(analytics.amenity_price_premium) == [
        ("gym", 1, pytest.approx(0.5)),
        ("pool", 1, pytest.approx(0.5)),
        ("wifi", 2, pytest.approx(1)),
    ]


def test_price_seasonality_is_relative_to_listing_mean(result):
    assert result(analytics.price_seasonality) == [
        ("North", SEPTEMBER, False, 1, 10, pytest.approx(1 / 3)),
        ("North", OCTOBER, False, 2, 25, pytest.approx(5 / 6)),
        ("North", OCTOBER, True, 1, 60, pytest.approx(2)),
        ("South", SEPTEMBER, False, 1, 7, pytest.approx(1)),
    ]


def test_recent_reviews_use_exact_one_year_lookback(result):
    assert result(analytics.superhost_comparison) == [
        ("North", False, 3, 2, 300, None, 0, 25),
        ("North", True, 1, 1, 100, Decimal("4.51"), 2, 80),
        ("South", False, 1, 0, Decimal("50.01"), None, 0, 100),
        (None, False, 1, 1, Decimal("10000.01"), None, 0, None),
    ]


def test_tied_scores_get_same_rank(result):
    ranking = result(analytics.neighbourhood_desirability)
    assert ranking == [("North", 4, 4, 0.5, 37.5, 3, 1), ("South", 1, 4, 0, 0, 5, 2)]


def test_months_without_reviews_are_zero_filled(result):
    counts = [row[2:] for row in result(analytics.review_demand_trend)]
    assert counts == [(3, 3, None), *[(0, 3, None)] * 11, (1, 1, Decimal("-66.67"))]


def test_cohorts_include_guests_of_unknown_listings(result):
    assert result(analytics.guest_cohorts) == [
        (2024, 0, 3, 3, 100),
        (2024, 1, 1, 1, Decimal("33.33")),
    ]


def test_implausible_prices_are_excluded_from_quartiles(result):
    outliers = result(
        quality.price_outliers, "listing_id", "reason", "segment_q1", "segment_q3"
    )
    assert outliers == [(4, "not_positive", 150, 300), (6, "extreme", None, None)]


def test_price_on_iqr_boundary_is_not_an_outlier(spark, tmp_path):
    prices = ["69.99", "70", "100", "110", "110", "110", "120", "150", "150.01"]
    bronze_dir = write_bronze_tables(
        spark, tmp_path, {LISTINGS: [make_listing(*row) for row in enumerate(prices)]}
    )
    assert collect_sorted(
        quality.price_outliers(spark, bronze_dir), "listing_id", "reason"
    ) == [(0, "low"), (8, "high")]


def test_listing_reviewed_within_one_year_or_available_today_is_not_abandoned(result):
    assert result(quality.abandoned_listings) == [
        (3, 5, "North", date(2024, 9, 22), 366, 1),
        (4, 5, "North", None, None, 1),
        (6, 7, None, None, None, 0),
    ]


def test_duplicate_key_versions_are_compared_after_casting(result):
    assert result(quality.repeated_keys) == [
        ("stg_calendar", 1, OCTOBER, 2, 2),
        ("stg_listings", 1, None, 2, 1),
        ("stg_reviews", 101, None, 2, 1),
    ]


def test_review_reconciliation_reports_first_finding_per_mismatch(result):
    assert result(
        quality.review_count_reconciliation,
        "listing_id",
        "finding",
        "reported_count",
        "verified_count",
    ) == [
        (2, "dates_differ", 1, 1),
        (3, "count_differs", None, 1),
        (99, "unknown_listing", None, 1),
    ]


def test_null_neighbourhood_is_included_in_row_count_but_not_distinct_count(result):
    assert result(quality.pricing_volume_freshness) == [
        (3, 2, 6, SEPTEMBER, date(2026, 5, 10), 251)
    ]
