"""Neighbourhood comparisons by review scores and demand.

Listings and reviews are clean tables. The calendar is typed but may still contain duplicate nights.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.measures import (
    rounded_mean,
    rounded_percent,
    rounded_ratio,
    sum_or_zero,
)
from nightledger.functions.parsing import month_start
from nightledger.operators.filters import filter_positive_price, drop_missing_values
from nightledger.operators.grouping import count_by_key, sum_by_key
from nightledger.operators.joins import null_safe_join
from nightledger.operators.quantiles import exact_median, with_rank
from nightledger.plans.night_sets import count_nights
from nightledger.sources.scratch import written


def _with_activity(
    listings: DataFrame, reviews: DataFrame, calendar: DataFrame, snapshot_date: date
) -> DataFrame:
    """Add each listing's review count for the year up to the snapshot and its night counts; null if it has none."""
    end_date = F.lit(snapshot_date)
    review_date = F.col("review_date")
    recent_reviews = reviews.filter(
        (review_date > F.add_months(end_date, -12)) & (review_date <= end_date)
    )
    review_counts = count_by_key(recent_reviews, ["listing_id"], "recent_reviews")
    return listings.join(review_counts, "listing_id", "left").join(
        count_nights(calendar), "listing_id", "left"
    )


def superhost_comparison(
    listings: DataFrame, reviews: DataFrame, calendar: DataFrame, snapshot_date: date
) -> DataFrame:
    """Aggregate price, rating, recent reviews and availability by neighbourhood and superhost status."""
    keys = ["neighbourhood", "host_is_superhost"]
    listings = written(
        listings.select("listing_id", "host_id", *keys, "price", "review_scores_rating")
    )
    stats = (
        _with_activity(listings, reviews, calendar, snapshot_date)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("listing_count"),
            F.count_distinct("host_id").alias("host_count"),
            rounded_mean("review_scores_rating").alias("avg_rating"),
            sum_or_zero("recent_reviews").alias("recent_reviews"),
            rounded_percent(F.sum("open_nights"), F.sum("nights")).alias(
                "availability_pct"
            ),
        )
    )
    return null_safe_join(
        stats,
        exact_median(filter_positive_price(listings), keys, "price"),
        keys,
        "left",
    ).select(
        *keys,
        "listing_count",
        "host_count",
        "median_price",
        "avg_rating",
        "recent_reviews",
        "availability_pct"
    )


def neighbourhood_desirability(
    listings: DataFrame, reviews: DataFrame, calendar: DataFrame, snapshot_date: date
) -> DataFrame:
    """Rank neighbourhoods by the sum of their ranks on location score, recent reviews and blocked nights."""
    activity = _with_activity(
        drop_missing_values(listings, ["neighbourhood"]),
        reviews,
        calendar,
        snapshot_date,
    )
    blocked_nights = F.sum("blocked_nights")
    measures = {
        "location_score": rounded_mean("review_scores_location"),
        "reviews_per_listing": rounded_ratio(
            sum_or_zero("recent_reviews"), F.count("*")
        ),
        "blocked_pct": rounded_percent(
            blocked_nights, blocked_nights + F.sum("open_nights")
        ),
    }
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    stats = written(
        activity.groupBy("neighbourhood").agg(
            F.count("*").alias("listing_count"), *agg_exprs
        )
    )
    scores = stats.unpivot("neighbourhood", list(measures), "measure", "value")
    ranks = with_rank(scores, ["measure"], "value", "rank_sum", descending=True)
    rank_sums = written(sum_by_key(ranks, ["neighbourhood"], "rank_sum"))
    return stats.join(
        with_rank(rank_sums, [], "rank_sum", "desirability_rank"), "neighbourhood"
    )


def monthly_review_counts(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Return `review_count` per non-null neighbourhood and `month`, omitting months with no reviews."""
    by_listing = count_by_key(
        reviews,
        ["listing_id", month_start("review_date").alias("month")],
        "review_count",
    )
    neighbourhood_lookup = drop_missing_values(listings, ["neighbourhood"]).select(
        "listing_id", "neighbourhood"
    )
    return sum_by_key(
        by_listing.join(neighbourhood_lookup, "listing_id"),
        ["neighbourhood", "month"],
        "review_count",
    )


def review_demand_trend(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Return zero-filled monthly review counts per neighbourhood, with trailing 12-month totals and YoY growth."""
    counts = written(monthly_review_counts(reviews, listings))
    last_month = F.lit(counts.agg(F.max("month")).first()[0]).cast("date")
    months = F.sequence(F.min("month"), last_month, F.expr("INTERVAL 1 MONTH"))
    month_ranges = counts.groupBy("neighbourhood").agg(months.alias("months"))
    series = month_ranges.select("neighbourhood", F.explode("months").alias("month"))
    series = series.join(counts, ["neighbourhood", "month"], "left").fillna(0)

    # One row per month, so neither window grows with the number of reviews.
    month_window = Window.partitionBy("neighbourhood").orderBy("month")
    prior_year_count = F.lag("review_count", 12).over(month_window)
    return series.select(
        "*",
        F.sum("review_count")
        .over(month_window.rowsBetween(-11, 0))
        .alias("trailing_year_count"),
        rounded_percent(
            F.col("review_count") - prior_year_count, prior_year_count
        ).alias("growth_pct"),
    )
