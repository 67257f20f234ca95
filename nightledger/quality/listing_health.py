"""Listing health checks for price outliers, calendar gaps and inactivity.

Listings and reviews must already be cleaned. The calendar must be typed, but may contain duplicate nights.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.operators.filters import (
    EXTREME_PRICE_THRESHOLD,
    has_plausible_price,
    drop_missing_values,
)
from nightledger.operators.joins import salted_join
from nightledger.operators.quantiles import quantile, ranked_distribution
from nightledger.plans.night_sets import count_nights, build_night_bitmaps
from nightledger.sources.scratch import written

SEGMENT_KEY = ("neighbourhood", "room_type")


def find_price_outliers(
    listings: DataFrame, iqr_multiplier: Decimal = Decimal("1.5")
) -> DataFrame:
    """Find prices that are non-positive, extreme, or over `iqr_multiplier` IQRs outside their segment's Q1-Q3 range."""
    priced_listings = written(
        drop_missing_values(listings, ["price"]).select(
            "listing_id", *SEGMENT_KEY, "price"
        )
    )
    quartiles = (
        ranked_distribution(
            priced_listings.filter(has_plausible_price()), SEGMENT_KEY, "price"
        )
        .groupBy(*SEGMENT_KEY)
        .agg(
            quantile("price", 0.25).cast("decimal(18,4)").alias("segment_q1"),
            quantile("price", 0.75).cast("decimal(18,4)").alias("segment_q3"),
        )
    )
    price = F.col("price")
    q1 = F.col("segment_q1")
    q3 = F.col("segment_q3")
    margin = (q3 - q1) * F.lit(iqr_multiplier)
    reason = (
        F.when(price <= 0, "not_positive")
        .when(price > EXTREME_PRICE_THRESHOLD, "extreme")
        .when(price < q1 - margin, "low")
        .when(price > q3 + margin, "high")
    )
    classified_listings = salted_join(
        priced_listings, quartiles, SEGMENT_KEY, "left"
    ).select(*priced_listings.columns, reason.alias("reason"), q1, q3)
    return drop_missing_values(classified_listings, ["reason"])


def compute_calendar_coverage(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each listing's calendar date range and gap statistics. Listings without a calendar get zero counts."""
    # A bitmap's binary string runs from its last night back to `start`. A gap is a run of zeros between set bits.
    bit_string = F.bin("present")
    zero_run_lengths = F.transform(
        F.split(bit_string, "1"), lambda zeros: F.length(zeros)
    )
    date_ranges = build_night_bitmaps(calendar).select(
        "listing_id",
        F.date_add("start", F.element_at(zero_run_lengths, -1)).alias("first_date"),
        F.date_add("start", F.length(bit_string) - 1).alias("last_date"),
        F.slice(zero_run_lengths, 2, F.bit_count("present") - 1).alias("inner_gaps"),
    )
    # Each listing has one bitmap per 64 dates, which bounds the window partition size.
    prev_last_date = F.lag("last_date").over(
        Window.partitionBy("listing_id").orderBy("last_date")
    )
    date_ranges = date_ranges.withColumn(
        "gaps",
        F.array_append("inner_gaps", F.datediff("first_date", prev_last_date) - 1),
    )
    night_gaps = date_ranges.withColumn("gap", F.explode("gaps"))
    coverage = night_gaps.groupBy("listing_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("*").alias("days_present"),
        F.sum("gap").alias("days_missing"),
        F.count_if(F.col("gap") > 0).alias("gap_count"),
        F.max("gap").cast("bigint").alias("longest_gap"),
    )
    return listings.select("listing_id").join(coverage, "listing_id", "left").fillna(0)


def find_abandoned_listings(
    listings: DataFrame, reviews: DataFrame, calendar: DataFrame, snapshot_date: date
) -> DataFrame:
    """Find listings with no reviews in the year before `snapshot_date` and no available nights on or after it."""
    as_of_date = F.lit(snapshot_date)
    latest_reviews = reviews.groupBy("listing_id").agg(
        F.max("review_date").alias("latest_review")
    )
    future_night_counts = count_nights(
        calendar.filter(F.col("calendar_date") >= as_of_date)
    )
    activity = listings.join(latest_reviews, "listing_id", "left").join(
        future_night_counts, "listing_id", "left"
    )
    has_no_recent_review = F.col("latest_review").isNull() | (
        F.col("latest_review") < F.add_months(as_of_date, -12)
    )
    return activity.filter(
        has_no_recent_review & (F.zeroifnull("open_nights") == 0)
    ).select(
        "listing_id",
        "host_id",
        "neighbourhood",
        "latest_review",
        F.datediff(as_of_date, "latest_review").alias("days_since_review"),
        F.zeroifnull("nights").alias("calendar_days"),
    )
