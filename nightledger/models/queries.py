"""Entry points that fit each model on a data directory. Listings are materialised for multi-pass models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger.analytics.neighbourhoods import monthly_review_counts
from nightledger.models import demand, prices, reputation, segments, themes
from nightledger.plans.entities import REVIEWS
from nightledger.plans.queries import clean_listings, clean_reviews
from nightledger.sources.dataset import load_table
from nightledger.sources.scratch import written


def price_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of size, room type, rating and host status on price within a neighbourhood.

    Unlike a correlation, each coefficient controls for location and the other factors.
    """
    return prices.price_factor_model(clean_listings(spark, data_dir))


def price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair nightly price for every listing.

    Used to impute missing or implausible prices. One listing in five is held out to measure the error.
    """
    return prices.price_prediction(written(clean_listings(spark, data_dir)))


def rating_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a rating for every listing, including those without review scores.

    Many listings are unrated, and excluding them biases averages towards established listings.
    """
    return reputation.rating_imputation(written(clean_listings(spark, data_dir)))


def superhost_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each host's probability of being a superhost.

    Identifies hosts who are close to gaining or losing superhost status.
    """
    return reputation.superhost_prediction(clean_listings(spark, data_dir))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into six market segments.

    Long-term rentals, family homes and budget rooms are separate markets that room types don't capture.
    """
    return segments.market_segments(written(clean_listings(spark, data_dir)))


def review_demand_forecast(
    spark: SparkSession, data_dir: str, first_month: date = date(2024, 9, 1)
) -> DataFrame:
    """Forecast a year of monthly review counts per neighbourhood.

    Actual counts are included so that forecast accuracy can be evaluated.
    """
    reviews = clean_reviews(spark, data_dir, through="review_date")
    monthly_counts = monthly_review_counts(
        reviews, clean_listings(spark, data_dir, through="neighbourhood")
    )
    return demand.review_demand_forecast(monthly_counts, first_month)


def review_comment_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from review comments and compute their shares in each neighbourhood.

    Complements review scores, which measure guest satisfaction but not the reasons for it.
    """
    reviews_raw = load_table(spark, data_dir, REVIEWS.bronze_table)
    listings = clean_listings(spark, data_dir, through="neighbourhood")
    return themes.extract_comment_themes(
        themes.tokenize_review_comments(reviews_raw, listings)
    )
