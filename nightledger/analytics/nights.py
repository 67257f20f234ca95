"""Night-level views of the clean calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.measures import round_cents
from nightledger.functions.parsing import month_start

# Source columns for the nightly price, in priority order.
_PRICE_SOURCES = {
    "adjusted": "adjusted_price",
    "calendar": "price",
    "listing": "listing_price",
}


def listing_day_facts(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Inner-join calendar nights to listing attributes and select the first positive price in priority order."""
    attributes = ("host_id", "neighbourhood", "room_type")
    listing_details = listings.select(
        "listing_id", *attributes, F.col("price").alias("listing_price")
    )
    prices = {source: F.col(column) for source, column in _PRICE_SOURCES.items()}
    return calendar.join(listing_details, "listing_id").select(
        "listing_id",
        "calendar_date",
        month_start("calendar_date").alias("month"),
        *attributes,
        "available",
        F.coalesce(*[F.when(price > 0, price) for price in prices.values()]).alias(
            "nightly_price"
        ),
        F.coalesce(
            *[F.when(price > 0, source) for source, price in prices.items()]
        ).alias("price_source"),
    )


def open_stretches(calendar: DataFrame) -> DataFrame:
    """Find each listing's runs of consecutive available nights and flag those that meet the minimum stay."""
    # Gaps and islands: date minus row number is constant within a run. Each window partition has one row per date,
    # regardless of skew in the raw data.
    row_number = F.row_number().over(
        Window.partitionBy("listing_id").orderBy("calendar_date")
    )
    available_nights = calendar.filter("available").withColumn(
        "run", F.unix_date("calendar_date") - row_number
    )
    run_length = F.count("*")
    minimum_stay = F.min_by("minimum_nights", "calendar_date")
    runs = available_nights.groupBy("listing_id", "run").agg(
        F.min("calendar_date").alias("first_night"),
        F.max("calendar_date").alias("last_night"),
        run_length.cast("int").alias("nights"),
        minimum_stay.alias("minimum_nights"),
        (minimum_stay.isNull() | (minimum_stay <= run_length)).alias("bookable"),
        F.when(F.count("price") == run_length, round_cents(F.sum("price"))).alias(
            "total_price"
        ),
    )
    return runs.drop("run")
