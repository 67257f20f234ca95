"""DuckDB SQL equivalents of the individual refresh steps, run against the raw tables."""

from collections.abc import Callable

from nightledger.functions import duckdb_sql as sql
from nightledger.plans.duckdb_sql import (
    NEIGHBOURHOOD_PRICING,
    STG_CALENDAR,
    STG_LISTINGS,
    STG_REVIEWS,
    build_decode_sql,
    build_file_records_sql,
)
from nightledger.plans.entities import CALENDAR
from nightledger.quality.duckdb_sql import METRIC_COUNTS, UNKNOWN_ROOM_TYPE


def _build_conversion_profile_sql(
    table: str, column: str, convert: Callable[[str], str]
) -> str:
    return f"SELECT {column} AS input, {convert(column)} AS output, count(*) AS row_count FROM {table} GROUP BY {column}"


def _build_pricing_metric_sql(metric: str) -> str:
    passing_count = METRIC_COUNTS[metric]
    return f"""
        SELECT {passing_count} AS passing, count(*) AS row_count, {sql.rounded_ratio(f"100 * {passing_count}", "count(*)")} AS value_pct
        FROM ({NEIGHBOURHOOD_PRICING})"""


CALENDAR_FILE_RECORDS = build_file_records_sql(CALENDAR, CALENDAR.sources)
REPLAYED_LISTING_MESSAGES = "SELECT * FROM topic_messages WHERE topic = 'listings'"
DECODED_CALENDAR_MESSAGES = f"SELECT * EXCLUDE (sent_at) FROM ({build_decode_sql('calendar', CALENDAR.sources)})"
NORMALIZED_REVIEWS = f"SELECT {sql.to_single_line('COLUMNS(*)')} FROM reviews_raw"
BRONZE_REVIEWS = "SELECT * FROM reviews_raw"

EMPTY_TEXT_CONVERSIONS = _build_conversion_profile_sql(
    "calendar_raw", "minimum_nights", "nullif({}, '')".format
)
RESPONSE_TIME_CONVERSIONS = _build_conversion_profile_sql(
    "listings_raw", "host_response_time", "nullif({}, 'N/A')".format
)
PRICE_CONVERSIONS = _build_conversion_profile_sql("calendar_raw", "price", sql.money)
RESPONSE_RATE_CONVERSIONS = _build_conversion_profile_sql(
    "listings_raw", "host_response_rate", sql.percent
)
SUPERHOST_FLAG_CONVERSIONS = _build_conversion_profile_sql(
    "listings_raw", "host_is_superhost", "coalesce({} = 't', false)".format
)
AVAILABILITY_FLAG_CONVERSIONS = _build_conversion_profile_sql(
    "calendar_raw", "available", "{} = 't'".format
)
MAXIMUM_STAY_CONVERSIONS = _build_conversion_profile_sql(
    "calendar_raw", "maximum_nights", sql.integer
)
RATING_CONVERSIONS = _build_conversion_profile_sql(
    "listings_raw", "review_scores_rating", sql.decimal
)
REVIEW_DATE_CONVERSIONS = _build_conversion_profile_sql("reviews_raw", "date", sql.day)
CALENDAR_MONTHS = _build_conversion_profile_sql(
    f"({STG_CALENDAR})", "calendar_date", "CAST(date_trunc('month', {}) AS DATE)".format
)
PRICES_PER_GUEST = f"""
    SELECT listing_id, price, accommodates, {sql.rounded_ratio("price", "accommodates")} AS price_per_guest
    FROM ({STG_LISTINGS})"""

REVIEWS_WITH_REQUIRED_FIELDS = (
    "SELECT * FROM reviews_raw WHERE listing_id || id IS NOT NULL AND length(date) > 0"
)
PRICED_LISTINGS = f"SELECT * FROM ({STG_LISTINGS}) WHERE price > 0"
ENTIRE_HOMES = f"SELECT * FROM ({STG_LISTINGS}) WHERE room_type = 'Entire home/apt'"
DISTINCT_REVIEWS = f"SELECT DISTINCT * FROM ({STG_REVIEWS})"
CALENDAR_LISTING_PAIRS = f"""
    SELECT listing_id, calendar_date, available, nights.price, neighbourhood, neighbourhood_group, count(*) AS copies
    FROM (SELECT *, row_number() OVER () AS row_no FROM ({STG_CALENDAR})) nights
    JOIN ({STG_LISTINGS}) USING (listing_id)
    GROUP BY 1, 2, 3, 4, 5, 6, row_no"""
LISTING_REVIEW_PAIRS = f"""
    SELECT listing_id, host_id, count(*) AS copies, review_id, review_date
    FROM ({STG_LISTINGS}) LEFT JOIN (SELECT *, row_number() OVER () AS row_no FROM ({STG_REVIEWS})) USING (listing_id)
    GROUP BY 1, 2, 4, 5, row_no"""
LISTINGS_BY_AREA = f"""
    SELECT neighbourhood_group, neighbourhood, room_type, listing_id FROM ({STG_LISTINGS}) ORDER BY ALL"""
LISTINGS_BY_REVIEWS = f"SELECT number_of_reviews, listing_id FROM ({STG_LISTINGS}) ORDER BY ALL DESC NULLS FIRST"

LISTINGS_PER_SEGMENT = f"""
    SELECT neighbourhood, neighbourhood_group, room_type, count(*) AS row_count FROM ({STG_LISTINGS}) GROUP BY ALL"""
MEAN_NIGHTLY_PRICES = f"SELECT listing_id, {sql.mean('price')} AS avg_price FROM ({STG_CALENDAR}) GROUP BY ALL"
MEDIAN_NIGHTLY_PRICES = f"""
    SELECT listing_id, {sql.quantile("price", 0.5)} AS median_price
    FROM ({STG_CALENDAR}) WHERE price IS NOT NULL GROUP BY ALL"""
REPORTED_REVIEWS_PER_HOST = f"""
    SELECT host_id, CAST(sum(number_of_reviews) AS BIGINT) AS number_of_reviews FROM ({STG_LISTINGS}) GROUP BY ALL"""
REVIEWS_AND_GUESTS_PER_LISTING = f"""
    SELECT listing_id, count(DISTINCT review_id) AS review_count, count(DISTINCT reviewer_id) AS guest_count
    FROM ({STG_REVIEWS}) GROUP BY ALL"""
AVAILABLE_DAYS_PER_LISTING = f"""
    SELECT listing_id, {sql.count_where("available")} AS available_days FROM ({STG_CALENDAR}) GROUP BY ALL"""
AVAILABILITY_PER_DATE = f"""
    SELECT calendar_date, {sql.percent_where("available")} AS availability_pct FROM ({STG_CALENDAR}) GROUP BY ALL"""

UNPRICED_LISTINGS = f"SELECT * FROM ({STG_LISTINGS}) WHERE price IS NULL"
DUPLICATE_LISTING_IDS = f"SELECT listing_id, count(*) AS row_count FROM ({STG_LISTINGS}) GROUP BY 1 HAVING count(*) > 1"
UNKNOWN_ROOM_TYPES = (
    f"SELECT * FROM ({NEIGHBOURHOOD_PRICING}) WHERE {UNKNOWN_ROOM_TYPE}"
)
PRICING_COMPLETENESS = _build_pricing_metric_sql("completeness")
PRICING_UNIQUENESS = _build_pricing_metric_sql("uniqueness")
PRICING_VALIDITY = _build_pricing_metric_sql("validity")
