"""Entry points that run the market analytics queries against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger.analytics import guests, hosts, neighbourhoods, nights, places, prices
from nightledger.plans.entities import CALENDAR, LISTINGS
from nightledger.plans.queries import (
    clean_calendar,
    clean_listings,
    clean_reviews,
    load_typed,
)
from nightledger.sources.dataset import SNAPSHOT_DATE, load_table
from nightledger.sources.warehouse import GOLD, Warehouse


def _load_listings_with_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listings(spark, data_dir, through="neighbourhood")


def _load_listings_with_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listings(spark, data_dir, through="price")


def _load_reviews_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reviews(spark, data_dir, through="review_date")


def _load_reviews_with_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reviews(spark, data_dir, through="reviewer_id")


def _load_calendar_with_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_calendar(spark, data_dir, through="price")


def _load_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    calendar = clean_calendar(spark, data_dir, through="adjusted_price")
    return nights.listing_day_facts(
        calendar, _load_listings_with_price(spark, data_dir)
    )


def listing_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the calendar enriched with listing attributes and an effective nightly price.

    Partitioned by month. Night-level analyses can reuse it instead of repeating the join and choosing among three prices.
    """
    return Warehouse.scratch(spark).materialize(
        _load_day_facts(spark, data_dir), "listing_day_facts", GOLD, "month"
    )


def open_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's runs of consecutive available nights.

    A run that is shorter than the minimum stay looks like supply but cannot be booked.
    """
    return nights.open_stretches(
        clean_calendar(spark, data_dir, through="minimum_nights")
    )


def host_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per host, derived from the listings.

    The source feeds have no host table. The result also shows which hosts have multiple rows in the host mart.
    """
    return hosts.host_directory(_load_listings_with_neighbourhood(spark, data_dir))


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each neighbourhood's supply is among large hosts.

    Distinguishes commercial operators from residents who rent out a room.
    """
    return hosts.host_concentration(_load_listings_with_neighbourhood(spark, data_dir))


def host_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly occupancy and revenue per host.

    The estimates are upper bounds because blocked nights are indistinguishable from booked nights.
    """
    return hosts.host_monthly_revenue(_load_day_facts(spark, data_dir))


def host_review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of hosts who review each other.

    Reciprocal reviews inflate a host's apparent popularity.
    """
    return hosts.host_review_rings(
        clean_listings(spark, data_dir, through="host_id"),
        _load_reviews_with_reviewer(spark, data_dir),
    )


def pricing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price distribution at every rollup level from neighbourhood to market.

    Medians are not additive, so each level is computed directly from the listings.
    """
    return prices.pricing_rollup(_load_listings_with_price(spark, data_dir))


def price_factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations between price and listing attributes per room type.

    Useful for quickly screening candidate features for a price model.
    """
    return prices.price_factor_correlations(
        clean_listings(spark, data_dir, through="review_scores_location")
    )


def amenity_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amenity's price premium relative to comparable local listings.

    Comparing against local peers controls for price differences between areas.
    """
    amenities = prices.listing_amenities(
        load_table(spark, data_dir, LISTINGS.bronze_table)
    )
    return prices.amenity_price_premium(
        _load_listings_with_price(spark, data_dir), amenities
    )


def price_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal and weekend price patterns per neighbourhood.

    Prices are normalized by each listing's own mean so that differences in calendar coverage do not bias the result.
    """
    return prices.price_seasonality(
        _load_calendar_with_price(spark, data_dir),
        _load_listings_with_neighbourhood(spark, data_dir),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate nightly price percentiles per neighbourhood and month.

    Intended for charts, where a quantile sketch is accurate enough and cheaper than ranking every night.
    """
    return prices.approx_price_quantiles(
        _load_calendar_with_price(spark, data_dir),
        _load_listings_with_neighbourhood(spark, data_dir),
    )


def superhost_comparison(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compare superhost listings with other listings in each neighbourhood.

    Shows whether superhost status is associated with higher prices, ratings or occupancy.
    """
    listings = clean_listings(spark, data_dir, through="review_scores_rating")
    reviews = _load_reviews_with_date(spark, data_dir)
    calendar = load_typed(spark, data_dir, CALENDAR)
    return neighbourhoods.superhost_comparison(
        listings, reviews, calendar, snapshot_date
    )


def neighbourhood_desirability(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Rank neighbourhoods by location score, recent reviews and occupancy.

    The three metrics have different units, so they are combined by summing their ranks.
    """
    listings = clean_listings(spark, data_dir, through="review_scores_location")
    reviews = _load_reviews_with_date(spark, data_dir)
    calendar = load_typed(spark, data_dir, CALENDAR)
    return neighbourhoods.neighbourhood_desirability(
        listings, reviews, calendar, snapshot_date
    )


def review_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly review volume per neighbourhood, with trailing 12-month volume and growth.

    Bookings are not public, so reviews are the closest available proxy.
    """
    return neighbourhoods.review_demand_trend(
        _load_reviews_with_date(spark, data_dir),
        _load_listings_with_neighbourhood(spark, data_dir),
    )


def guest_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each yearly cohort of first-time reviewers.

    Distinguishes markets with repeat guests from those that rely on first-time visitors.
    """
    return guests.guest_cohorts(_load_reviews_with_reviewer(spark, data_dir))


def guest_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each listing by how strongly it attracts returning guests.

    Unlike a review count, the score favours listings that guests choose after staying elsewhere.
    """
    listings = clean_listings(spark, data_dir, through="listing_id")
    return guests.guest_flow_rank(
        listings, _load_reviews_with_reviewer(spark, data_dir)
    )


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a guest sketch per neighbourhood and year, and return approximate distinct counts and totals.

    Distinct counts are not additive, but sketches can be merged without rescanning the reviews.
    """
    sketches = guests.guest_sketches(
        _load_reviews_with_reviewer(spark, data_dir),
        _load_listings_with_neighbourhood(spark, data_dir),
    )
    return guests.approx_distinct_guests(
        Warehouse.scratch(spark).materialize(sketches, "guest_sketches", GOLD)
    )


def nearby_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest competitors within 250 metres.

    Guests see these listings side by side, which makes them the relevant pricing benchmarks.
    """
    return places.nearby_comparables(_load_listings_with_price(spark, data_dir))


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of listings, regardless of neighbourhood boundaries.

    Neighbourhood averages hide street-level housing pressure.
    """
    return places.listing_hotspots(clean_listings(spark, data_dir, through="longitude"))
