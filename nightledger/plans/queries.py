"""Entry points that run the refresh and its stages from a data folder into a scratch warehouse.

Source files come from the folder's `snapshot_files` table and topics from its `topic_messages` table. To persist
the output tables, call the underlying jobs with your own warehouse, or use the CLI.
"""

from collections.abc import Iterator
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.measures import CENTS_TYPE
from nightledger.operators.filters import filter_by_segment
from nightledger.operators.grouping import keep_max_row_per_key
from nightledger.operators.messages import (
    POSITION_COLUMNS,
    decode_messages,
    normalize_text,
)
from nightledger.plans import gold, refresh, silver
from nightledger.plans.clean_store import load_clean_table
from nightledger.plans.entities import (
    CALENDAR,
    ENTITIES,
    FILE_NAMES,
    LISTINGS,
    REVIEW_RECORD_COLUMNS,
    REVIEWS,
    Entity,
)
from nightledger.quality.contract import PRICING_CONTRACT
from nightledger.quality.topic_audit import summarize_message_fields
from nightledger.sources.dataset import extract_snapshot_files, load_table, message_log
from nightledger.sources.landing import LandingArea
from nightledger.sources.local import create_local_dataframe
from nightledger.sources.scratch import create_scratch_folder
from nightledger.sources.topics import FolderTopics
from nightledger.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse

_EXPORT_NAME = "neighbourhood_pricing.csv"
_PRICING_COLUMNS = [rule.name for rule in PRICING_CONTRACT.columns]


def load_staged(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Load an entity's staged rows without materializing them. Only the columns that a query uses are parsed."""
    return silver.stage(load_table(spark, data_dir, entity.bronze_table), entity)


def load_typed(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Load an entity's valid rows, cast leniently as in its clean table but not deduplicated."""
    return silver.cast_leniently(
        load_table(spark, data_dir, entity.bronze_table), entity
    )


def _materialize_silver(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    return Warehouse.scratch(spark).materialize(
        load_staged(spark, data_dir, entity), entity.silver_table, SILVER
    )


def _materialize_mart(spark: SparkSession, data_dir: str, mart: gold.Mart) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    refresh.build_silver(warehouse, mart.inputs, partial(load_table, spark, data_dir))
    refresh.build_gold(warehouse, [mart])
    return mart.sort(warehouse.read_layer(GOLD, mart.name))


def _create_scratch_landing(spark: SparkSession) -> LandingArea:
    return LandingArea(spark, create_scratch_folder(spark, "landing").path)


def _create_scratch_topics(spark: SparkSession) -> FolderTopics:
    return FolderTopics(spark, create_scratch_folder(spark, "topics").path)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files through topics into all three layers and return each table's control totals.

    This is the scheduled job. Rerunning it on the same delivery produces the same totals.
    """
    delivery_dir = extract_snapshot_files(spark, data_dir, FILE_NAMES, gzipped=True)
    return refresh.daily_refresh(
        delivery_dir,
        _create_scratch_landing(spark),
        _create_scratch_topics(spark),
        Warehouse.scratch(spark),
    )


def batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files directly into all three layers and return the stored availability mart.

    Use this when no broker is available. Empty fields remain empty strings, so a missing area is '' and not null.
    """
    warehouse = Warehouse.scratch(spark)
    refresh.batch_refresh(
        extract_snapshot_files(spark, data_dir, FILE_NAMES, gzipped=True),
        _create_scratch_landing(spark),
        warehouse,
    )
    return gold.AVAILABILITY.sort(warehouse.read_layer(GOLD, gold.AVAILABILITY.name))


def refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold in separate runs and return the control totals.

    The gold run reads only stored silver tables, so changing a mart only requires rebuilding gold.
    """
    warehouse_root = create_scratch_folder(spark, "warehouse").path
    refresh.refresh(
        Warehouse(spark, warehouse_root), [SILVER], partial(load_table, spark, data_dir)
    )
    refresh.refresh(Warehouse(spark, warehouse_root), [GOLD])
    return refresh.compute_control_totals(
        Warehouse(spark, warehouse_root), [SILVER, GOLD]
    )


def refresh_all(
    spark: SparkSession, data_dir: str, drop_copies: bool = False
) -> DataFrame:
    """Rebuild silver and gold from the raw tables in one run and return the control totals.

    Typically run after another process has loaded bronze.
    """
    warehouse = Warehouse.scratch(spark)
    refresh.refresh(
        warehouse, bronze=partial(load_table, spark, data_dir), drop_copies=drop_copies
    )
    return refresh.compute_control_totals(warehouse, [SILVER, GOLD])


def refresh_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold without exact duplicates and return the control totals.

    Repairs the marts after a snapshot was delivered twice. Rows that share an id but differ elsewhere are kept.
    """
    return refresh_all(spark, data_dir, drop_copies=True)


def decode_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode review messages into string columns, normalizing free text to a single line.

    The schema is explicit, so no column is lost if the first message is missing a field.
    """
    messages = filter_by_segment(
        load_table(spark, data_dir, "topic_messages"), "topic", REVIEWS.topic
    )
    return normalize_text(
        decode_messages(messages, REVIEW_RECORD_COLUMNS, POSITION_COLUMNS)
    )


def stg_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver listings.

    Casts strings to the numbers and dates the marts need. Duplicates are kept, and a malformed value fails the build.
    """
    return _materialize_silver(spark, data_dir, LISTINGS)


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver reviews.

    Only the ids, date and reviewer are kept, because no mart reads the large comments column.
    """
    return _materialize_silver(spark, data_dir, REVIEWS)


def stg_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver calendar.

    This is by far the largest table, so it is parsed once for all downstream consumers.
    """
    return _materialize_silver(spark, data_dir, CALENDAR)


def clean_listings(
    spark: SparkSession, data_dir: str, through: str | None = None
) -> DataFrame:
    """Return one typed row per listing, tolerating malformed values and overlapping scrapes.

    Analyses read this table to avoid double-counting listings that were scraped more than once.
    """
    return load_clean_table(spark, data_dir, LISTINGS, silver.clean_listings, through)


def clean_reviews(
    spark: SparkSession, data_dir: str, through: str | None = None
) -> DataFrame:
    """Return one typed row per review.

    Duplicates from overlapping scrapes would otherwise overstate demand.
    """
    return load_clean_table(spark, data_dir, REVIEWS, silver.clean_reviews, through)


def clean_calendar(
    spark: SparkSession, data_dir: str, through: str | None = None
) -> DataFrame:
    """Return one typed row per listing and night.

    Hotels send a row per room, which would otherwise outweigh whole neighbourhoods.
    """
    return load_clean_table(spark, data_dir, CALENDAR, silver.clean_calendar, through)


def neighbourhood_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the pricing mart, sorted by area and room type.

    Reports nightly prices by area. The median is included because a few extreme outliers distort the mean.
    """
    return _materialize_mart(spark, data_dir, gold.PRICING)


def host_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the host mart, sorted by total reviews in descending order.

    Compares the review counts reported by listings with the reviews actually loaded.
    """
    return _materialize_mart(spark, data_dir, gold.HOSTS)


def monthly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the availability mart, sorted by month and area.

    A falling availability rate is the earliest indicator of a busy season.
    """
    return _materialize_mart(spark, data_dir, gold.AVAILABILITY)


def host_performance_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host mart with listing rows weighted equally, regardless of review count.

    Use this to compare hosts: in the published mart, one heavily reviewed listing dominates its host's means.
    """
    return gold.host_performance(
        load_staged(spark, data_dir, LISTINGS),
        load_staged(spark, data_dir, REVIEWS),
        "listing",
    )


def pricing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pricing mart's rows without materializing or sorting them."""
    return gold.neighbourhood_pricing(load_staged(spark, data_dir, LISTINGS))


def top_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten neighbourhoods with the highest median price for entire homes.

    An example query against the pricing mart.
    """
    return gold.top_neighbourhoods(pricing_rows(spark, data_dir))
