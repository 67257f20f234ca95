"""Individual steps of the refresh pipeline, each runnable in isolation against a data directory.

Use these to debug a mart: they show how each raw value is parsed, which rows a filter or join keeps, and what an
aggregation or check returns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions import measures, parsing
from nightledger.operators import filters, grouping, messages, quantiles, sorting
from nightledger.plans import gold
from nightledger.plans.entities import CALENDAR, ENTITIES, LISTINGS, REVIEWS, Entity
from nightledger.plans.queries import clean_reviews, pricing_rows, load_staged
from nightledger.quality import checks, contract
from nightledger.quality.contract import PRICING_CONTRACT
from nightledger.sources import csv_files
from nightledger.sources.dataset import extract_snapshot_files, load_table, message_log
from nightledger.sources.local import create_local_dataframe
from nightledger.sources.scratch import create_scratch_folder
from nightledger.sources.warehouse import BRONZE, Warehouse
from nightledger.streaming.ingest import ParquetAppendSink
from nightledger.streaming.runs import run_available_now


def _load_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return load_table(spark, data_dir, entity.bronze_table)


def _profile_conversion(
    df: DataFrame, column: str, convert: Callable[[Column], Column]
) -> DataFrame:
    """Return each distinct `input` value of a column with its converted `output` and `row_count`."""
    value_counts = grouping.count_by_key(df, [F.col(column).alias("input")])
    return value_counts.select(
        "input", convert(F.col("input")).alias("output"), "row_count"
    )


# Files, topics and tables


def listing_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing CSV files, converting empty fields to null."""
    snapshot_files = extract_snapshot_files(spark, data_dir, [LISTINGS.file_name])
    return csv_files.read_csv_text(spark, snapshot_files, LISTINGS.file_name).values()


def calendar_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the calendar CSV files, preserving empty fields as empty strings."""
    snapshot_files = extract_snapshot_files(spark, data_dir, [CALENDAR.file_name])
    return csv_files.read_csv_keep_empty(
        spark, snapshot_files, CALENDAR.file_name
    ).select(CALENDAR.sources, absent="")


def replayed_listing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listings topic as a stream from the earliest offset and return its messages."""
    run_dir = create_scratch_folder(spark, "stream")
    sink = ParquetAppendSink(
        message_log(spark, data_dir).replay_topic(LISTINGS.topic),
        (run_dir / "messages").path,
    )
    run_available_now(sink.writer(), (run_dir / "checkpoint").path)
    return sink.read()


def first_message_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each topic's bronze columns from its first message."""
    log = message_log(spark, data_dir)
    columns = [
        (entity.topic, position, name)
        for entity in ENTITIES
        for position, name in enumerate(
            messages.infer_columns(log.messages(entity.topic)) or [], start=1
        )
    ]
    return create_local_dataframe(
        spark, columns, "topic string, column_no int, column_name string"
    )


def decoded_calendar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each calendar message into string columns."""
    calendar_messages = message_log(spark, data_dir).messages(CALENDAR.topic)
    return messages.decode_messages(
        calendar_messages, CALENDAR.sources, messages.POSITION_COLUMNS
    )


def normalized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw review values to single-line text, as the topic loader does."""
    return messages.normalize_text(_load_raw(spark, data_dir, REVIEWS))


def bronze_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw reviews to the bronze layer and read them back through a new `Warehouse` instance."""
    root = create_scratch_folder(spark, "warehouse").path
    Warehouse(spark, root).replace_tables(
        BRONZE, {REVIEWS.bronze_table: _load_raw(spark, data_dir, REVIEWS)}
    )
    return Warehouse(spark, root).read_layer(BRONZE, REVIEWS.bronze_table)


def materialized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cleaned reviews in the default layer."""
    return Warehouse.scratch(spark).materialize(
        clean_reviews(spark, data_dir), "clean_reviews"
    )


# Parsing and type conversion


def empty_text_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the conversion of empty calendar `minimum_nights` values to null."""
    return _profile_conversion(
        _load_raw(spark, data_dir, CALENDAR), "minimum_nights", parsing.empty_to_null
    )


def response_time_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the conversion of N/A host response times to null."""
    return _profile_conversion(
        _load_raw(spark, data_dir, LISTINGS),
        "host_response_time",
        parsing.sentinel_to_null,
    )


def price_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the conversion of raw calendar prices to numeric amounts."""
    return _profile_conversion(
        _load_raw(spark, data_dir, CALENDAR), "price", parsing.clean_money
    )


def response_rate_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the conversion of raw host response rates to numbers."""
    return _profile_conversion(
        _load_raw(spark, data_dir, LISTINGS),
        "host_response_rate",
        parsing.clean_percent,
    )


def superhost_flag_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the conversion of raw superhost flags to booleans."""
    return _profile_conversion(
        _load_raw(spark, data_dir, LISTINGS), "host_is_superhost", parsing.flag_or_false
    )


def availability_flag_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the conversion of raw availability flags to nullable booleans."""
    return _profile_conversion(
        _load_raw(spark, data_dir, CALENDAR), "available", parsing.flag_or_null
    )


def maximum_stay_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the conversion of raw calendar `maximum_nights` values to integers."""
    return _profile_conversion(
        _load_raw(spark, data_dir, CALENDAR),
        "maximum_nights",
        parsing.cast_integer.optional(),
    )


def rating_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the conversion of raw ratings to decimals."""
    return _profile_conversion(
        _load_raw(spark, data_dir, LISTINGS),
        "review_scores_rating",
        parsing.cast_decimal.optional(),
    )


def review_date_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the conversion of raw review date strings to dates."""
    return _profile_conversion(
        _load_raw(spark, data_dir, REVIEWS), "date", parsing.cast_date.optional()
    )


def calendar_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the truncation of calendar dates to the start of the month."""
    return _profile_conversion(
        load_staged(spark, data_dir, CALENDAR), "calendar_date", parsing.month_start
    )


def prices_per_guest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each staged listing's price per guest, rounded to the cent."""
    price_per_guest = measures.round_cents(F.try_divide("price", "accommodates")).alias(
        "price_per_guest"
    )
    return load_staged(spark, data_dir, LISTINGS).select(
        "listing_id", "price", "accommodates", price_per_guest
    )


# Filters, joins and sorts


def reviews_with_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reviews that have all fields required for staging."""
    return filters.drop_missing_values(
        _load_raw(spark, data_dir, REVIEWS), REVIEWS.not_null, REVIEWS.not_empty
    )


def priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged listings with a positive price, as used by the pricing mart."""
    return filters.filter_positive_price(load_staged(spark, data_dir, LISTINGS))


def entire_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the staged listings to entire homes."""
    return filters.filter_by_segment(
        load_staged(spark, data_dir, LISTINGS), "room_type", gold.ENTIRE_HOME
    )


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the staged reviews."""
    return grouping.deduplicate(load_staged(spark, data_dir, REVIEWS))


def calendar_listing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staged calendar rows to their staged listing's areas. `copies` is the multiplicity of each output row."""
    listings = grouping.count_by_key(
        load_staged(spark, data_dir, LISTINGS), ["listing_id", *gold.AREA_KEY], "copies"
    )
    calendar = load_staged(spark, data_dir, CALENDAR).select(
        *CALENDAR.key, "available", "price"
    )
    return gold.join_calendar_to_listings(calendar, listings)


def listing_review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join staged listing-host pairs to staged reviews. `copies` is the multiplicity of each output row."""
    listings = grouping.count_by_key(
        load_staged(spark, data_dir, LISTINGS), ["listing_id", "host_id"], "copies"
    )
    reviews = load_staged(spark, data_dir, REVIEWS).select(
        "listing_id", "review_id", "review_date"
    )
    return gold.join_listings_to_reviews(listings, reviews)


def listings_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the staged listings by the pricing mart's sort keys."""
    sort_keys = [*gold.PRICING_ORDER, "listing_id"]
    return sorting.sort_ascending(
        load_staged(spark, data_dir, LISTINGS).select(*sort_keys), sort_keys
    )


def listings_by_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the staged listings by review count descending, nulls first."""
    sort_keys = ["number_of_reviews", "listing_id"]
    return sorting.sort_descending(
        load_staged(spark, data_dir, LISTINGS).select(*sort_keys), sort_keys
    )


# Aggregations


def listings_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged listing rows per area and room type, including unpriced listings."""
    return grouping.count_by_key(
        load_staged(spark, data_dir, LISTINGS), gold.PRICING_KEY
    )


def mean_nightly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean calendar price per listing."""
    by_listing = load_staged(spark, data_dir, CALENDAR).groupBy("listing_id")
    return by_listing.agg(measures.rounded_mean("price").alias("avg_price"))


def median_nightly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median calendar price per listing."""
    return quantiles.exact_median(
        load_staged(spark, data_dir, CALENDAR), ["listing_id"], "price"
    )


def reported_reviews_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the reported review counts of staged listing rows per host."""
    return grouping.sum_by_key(
        load_staged(spark, data_dir, LISTINGS), ["host_id"], "number_of_reviews"
    )


def reviews_and_guests_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reviews and guests per reviewed listing."""
    reviews = load_staged(spark, data_dir, REVIEWS)
    return grouping.count_distinct_by_key(
        reviews, ["listing_id"], review_count="review_id", guest_count="reviewer_id"
    )


def available_days_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count available calendar rows per listing."""
    by_listing = load_staged(spark, data_dir, CALENDAR).groupBy("listing_id")
    return by_listing.agg(measures.count_true("available").alias("available_days"))


def availability_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of available calendar rows per date, across all listings."""
    by_date = load_staged(spark, data_dir, CALENDAR).groupBy("calendar_date")
    return by_date.agg(measures.percent_true("available").alias("availability_pct"))


# Data quality checks


def unpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged listings with a null price."""
    return checks.check_not_null(load_staged(spark, data_dir, LISTINGS), "price")


def duplicate_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing IDs that fail the uniqueness test, with their row counts."""
    return checks.check_unique(load_staged(spark, data_dir, LISTINGS), "listing_id")


def unknown_room_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pricing mart rows whose room type is not allowed by the data contract."""
    return checks.check_allowed_values(
        pricing_rows(spark, data_dir), "room_type", contract.ROOM_TYPES
    )


def _compute_pricing_metric(
    spark: SparkSession, data_dir: str, passing_count: Column
) -> DataFrame:
    percentage = measures.rounded_percent(passing_count, F.count("*")).alias(
        "value_pct"
    )
    return pricing_rows(spark, data_dir).agg(
        passing_count.alias("passing"), F.count("*").alias("row_count"), percentage
    )


def pricing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pricing mart's completeness metric and its underlying counts."""
    return _compute_pricing_metric(
        spark, data_dir, contract.count_complete_rows(PRICING_CONTRACT.complete_columns)
    )


def pricing_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pricing mart's uniqueness metric and its underlying counts."""
    return _compute_pricing_metric(
        spark, data_dir, contract.count_distinct_keys(PRICING_CONTRACT.unique_key)
    )


def pricing_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pricing mart's validity metric and its underlying counts."""
    return _compute_pricing_metric(
        spark, data_dir, contract.count_valid_rows(PRICING_CONTRACT.valid_when)
    )
