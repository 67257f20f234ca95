"""Tests comparing approximate aggregations with exact results."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from nightledger.analytics.queries import approx_distinct_guests, approx_price_quantiles
from nightledger.plans.duckdb_sql import CLEAN_CALENDAR, CLEAN_LISTINGS, CLEAN_REVIEWS
from nightledger.plans.entities import CALENDAR, LISTINGS
from tests.builders import write_bronze_tables, make_listing, make_calendar_row
from tests.support import run_sql


def assert_heavy_hitters(heavy_hitters, values):
    counts = Counter(filter(None, values))
    total = counts.total()
    estimates = {row.key_value: row.estimated_rows for row in heavy_hitters}
    assert {value for value, count in counts.items() if count >= 0.01 * total} <= set(
        estimates
    )
    assert all(row.total_rows == total for row in heavy_hitters)
    for value, estimate in estimates.items():
        assert (
            counts[value] >= 0.005 * total
            and abs(estimate - counts[value]) <= 0.005 * total
        )


def test_approx_price_quantiles_have_rank_error_within_one_percent(spark, any_data_dir):
    query = f"""
        SELECT neighbourhood, CAST(date_trunc('month', calendar_date) AS DATE) AS month, list(nights.price) AS prices
        FROM ({CLEAN_CALENDAR}) nights JOIN ({CLEAN_LISTINGS}) USING (listing_id) WHERE nights.price > 0 GROUP BY ALL"""
    exact_rows = run_sql(query, any_data_dir).to_pylist()
    prices_by_group = {
        (row["neighbourhood"], row["month"]): row["prices"] for row in exact_rows
    }
    estimates = approx_price_quantiles(spark, any_data_dir).collect()

    assert {row[:2]: row.nights for row in estimates} == {
        key: len(prices) for key, prices in prices_by_group.items()
    }
    for row in estimates:
        prices = np.array(prices_by_group[row[:2]])
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            assert estimate in prices
            assert (prices < estimate).mean() <= quantile + 0.01 and (
                prices <= estimate
            ).mean() >= quantile - 0.01


def test_approx_distinct_guests_and_totals_are_within_five_percent(spark, any_data_dir):
    query = f"""
        SELECT neighbourhood, year(review_date) AS review_year,
               count(*) AS reviews, count(DISTINCT reviewer_id) AS guests
        FROM ({CLEAN_REVIEWS}) JOIN ({CLEAN_LISTINGS}) USING (listing_id)
        WHERE reviewer_id IS NOT NULL AND neighbourhood IS NOT NULL GROUP BY CUBE (1, 2)"""
    exact_pdf = run_sql(query, any_data_dir).to_pandas()
    joined_pdf = pd.merge(
        approx_distinct_guests(spark, any_data_dir).toPandas(), exact_pdf, how="outer"
    )
    assert (
        len(joined_pdf) == len(exact_pdf)
        and (joined_pdf.review_count == joined_pdf.reviews).all()
    )
    assert (
        (joined_pdf.guest_estimate - joined_pdf.guests).abs()
        <= np.maximum(0.05 * joined_pdf.guests, 3)
    ).all()


def test_approx_price_quantiles_preserve_decimal_precision(spark, tmp_path):
    price = "123456789012.345678"
    bronze_dir = write_bronze_tables(
        spark,
        tmp_path,
        {
            LISTINGS: [make_listing(1)],
            CALENDAR: [make_calendar_row(1, "2025-10-01", price=price)],
        },
    )
    assert (
        approx_price_quantiles(spark, bronze_dir).first()[3:] == (Decimal(price),) * 3
    )
