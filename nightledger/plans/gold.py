"""Gold marts for neighbourhood pricing, host performance and monthly availability.

The host and availability marts are defined over joins that fan out on duplicate keys. To avoid the fan-out,
each side is pre-aggregated per listing, and its sums are weighted by the other side's row count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.measures import (
    count_true,
    partial_mean_aggs,
    merge_partial_means,
    round_cents,
    rounded_percent,
)
from nightledger.functions.parsing import month_start
from nightledger.operators.filters import filter_by_segment, filter_positive_price
from nightledger.operators.grouping import count_by_key
from nightledger.operators.quantiles import FREQUENCY, quantile, rank_values
from nightledger.operators.sorting import (
    ascending,
    descending,
    sort_ascending,
    sort_descending,
    rank_top_n,
)
from nightledger.plans.entities import CALENDAR, LISTINGS, REVIEWS, Entity
from nightledger.plans.review_counts import aggregate_with_reviews
from nightledger.sources.scratch import written

ENTIRE_HOME = "Entire home/apt"
AREA_KEY = ("neighbourhood", "neighbourhood_group")
PRICING_KEY = (*AREA_KEY, "room_type")
PRICING_ORDER = ("neighbourhood_group", "neighbourhood", "room_type")
HOST_KEY = ("host_id", "host_name", "host_is_superhost", "host_response_rate")

PRICING_MEAN_COLUMNS = ("price", "review_scores_rating", "reviews_per_month")
# Additive measures produced by `aggregate_by_price` and `availability_aggregates`, respectively.
PRICING_MEASURES = (
    FREQUENCY,
    *(
        f"{name}_{suffix}"
        for name in PRICING_MEAN_COLUMNS
        for suffix in ("sum", "count")
    ),
)
AVAILABILITY_MEASURES = ("days", "available_days", "price_sum", "price_count")


def join_calendar_to_listings(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Inner join the calendar to listings, returning the detail rows that define the availability mart.

    Listings are materialized first so Spark can decide whether to broadcast them, or otherwise split a skewed key.
    """
    return calendar.join(written(listings), "listing_id")


def join_listings_to_reviews(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join listings to reviews, returning the detail rows that define the host mart."""
    listings = written(listings)
    # Use an anti join plus an inner join: reviews are skewed, and Spark cannot split the right side of a left join.
    unreviewed = listings.join(
        reviews.select("listing_id").distinct(), "listing_id", "anti"
    )
    return unreviewed.unionByName(
        reviews.join(listings, "listing_id"), allowMissingColumns=True
    )


def neighbourhood_pricing(listings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute listing count, mean and median price, rating and review frequency per neighbourhood and room type.

    Only rows with a positive price are included. `within` adds grouping columns, such as a snapshot date.
    """
    keys = [*within, *PRICING_KEY]
    return build_pricing_from_counts(aggregate_by_price(listings, keys), keys)


def aggregate_by_price(
    listings: DataFrame, keys: Sequence[str] = PRICING_KEY, weight: Column | None = None
) -> DataFrame:
    """Compute `PRICING_MEASURES` per group and distinct positive price, optionally weighting rows by `weight`."""
    mean_aggs = [
        agg for name in PRICING_MEAN_COLUMNS for agg in partial_mean_aggs(name, weight)
    ]
    frequency = F.count("*") if weight is None else F.sum(weight)
    return (
        filter_positive_price(listings)
        .groupBy(*keys, "price")
        .agg(frequency.alias(FREQUENCY), *mean_aggs)
    )


def build_pricing_from_counts(
    price_counts: DataFrame, keys: Sequence[str] = PRICING_KEY
) -> DataFrame:
    """Build the pricing mart from the output of `aggregate_by_price`."""
    return (
        rank_values(price_counts, keys, "price")
        .groupBy(*keys)
        .agg(
            F.sum(FREQUENCY).alias("listing_count"),
            merge_partial_means("price").alias("avg_price"),
            round_cents(quantile("price", 0.5)).alias("median_price"),
            merge_partial_means("review_scores_rating").alias("avg_rating"),
            merge_partial_means("reviews_per_month").alias("avg_reviews_per_month"),
        )
    )


def top_neighbourhoods(
    pricing: DataFrame, room_type: str = ENTIRE_HOME, count: int = 10
) -> DataFrame:
    """Return the neighbourhoods with the highest median price for one room type."""
    sort_order = descending("median_price") + ascending(*AREA_KEY)
    ranked = rank_top_n(
        filter_by_segment(pricing, "room_type", room_type), sort_order, count
    )
    return ranked.select(
        "rank_no", "neighbourhood", "median_price", "avg_rating", "listing_count"
    )


def host_performance(
    listings: DataFrame, reviews: DataFrame, weighting: str = "joined"
) -> DataFrame:
    """Compute listing count, reported and verified review counts, and mean rating and price per host.

    With `weighting="joined"` (the published definition), the sum and means weight each listing row by its number
    of review rows, or 1 if it has none. With `"listing"`, every row has weight 1. A host whose attributes differ
    between listings gets a row for each variant.
    """
    if weighting not in ("joined", "listing"):
        raise ValueError(f"weighting must be 'joined' or 'listing', not {weighting!r}")
    host_listings = listings.groupBy("listing_id", *HOST_KEY).agg(
        F.sum("number_of_reviews").alias("reported"),
        *partial_mean_aggs("review_scores_rating"),
        *partial_mean_aggs("price"),
    )
    weight = F.coalesce("review_rows", F.lit(1)) if weighting == "joined" else F.lit(1)
    return aggregate_with_reviews(
        host_listings,
        reviews,
        HOST_KEY,
        F.count("*").alias("total_listings"),
        F.sum(F.col("reported") * weight).alias("total_reviews"),
        merge_partial_means("review_scores_rating", weight).alias("avg_rating"),
        merge_partial_means("price", weight).alias("avg_listing_price"),
    )


def monthly_availability(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute listing-days, availability rate and mean calendar price per neighbourhood and month."""
    monthly_counts = calendar.groupBy(
        "listing_id", month_start("calendar_date").alias("month")
    ).agg(*availability_aggregates())
    counts_with_area = monthly_counts.join(
        count_by_key(listings, ["listing_id", *AREA_KEY], "copies"), "listing_id"
    )
    return build_availability_from_counts(counts_with_area, F.col("copies"))


def availability_aggregates(weight: Column | None = None) -> list[Column]:
    """Return aggregate expressions for `AVAILABILITY_MEASURES`, optionally weighting calendar rows by `weight`."""
    if weight is None:
        days = F.count("*")
        available_days = count_true("available")
    else:
        days = F.sum(weight)
        available_days = F.sum(F.when(F.col("available"), weight).otherwise(0))
    return [
        days.alias("days"),
        available_days.alias("available_days"),
        *partial_mean_aggs("price", weight),
    ]


def build_availability_from_counts(
    counts: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Build the availability mart by rolling up `AVAILABILITY_MEASURES` per area and month, weighted by `weight`."""
    total_days = F.sum(F.col("days") * weight)
    available_days = F.sum(F.col("available_days") * weight)
    return counts.groupBy(*AREA_KEY, "month").agg(
        total_days.alias("total_days"),
        available_days.alias("available_days"),
        rounded_percent(available_days, total_days).alias("availability_pct"),
        merge_partial_means("price", weight).alias("avg_daily_price"),
    )


@dataclass(frozen=True)
class Mart:
    """A gold table definition: silver inputs, build function, sort order and reconciliation column."""

    name: str
    inputs: tuple[Entity, ...]
    build: Callable[..., DataFrame]
    sort: Callable[[DataFrame], DataFrame]
    control_column: str


PRICING = Mart(
    name="neighbourhood_pricing",
    inputs=(LISTINGS,),
    build=neighbourhood_pricing,
    sort=partial(sort_ascending, keys=PRICING_ORDER),
    control_column="median_price",
)
HOSTS = Mart(
    name="host_performance",
    inputs=(LISTINGS, REVIEWS),
    build=host_performance,
    sort=partial(sort_descending, keys=["total_reviews"]),
    control_column="total_reviews",
)
AVAILABILITY = Mart(
    name="monthly_availability",
    inputs=(CALENDAR, LISTINGS),
    build=monthly_availability,
    sort=partial(
        sort_ascending, keys=["month", "neighbourhood_group", "neighbourhood"]
    ),
    control_column="availability_pct",
)
MARTS = (PRICING, HOSTS, AVAILABILITY)
