"""Data quality checks and audits that run against a data directory."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.history.archive import LOAD_KEYS
from nightledger.plans.entities import CALENDAR, ENTITIES, FILE_NAMES, LISTINGS, REVIEWS
from nightledger.plans.queries import (
    clean_listings,
    clean_reviews,
    pricing_rows,
    load_staged,
    load_typed,
)
from nightledger.quality import (
    checks,
    contract,
    file_audit,
    listing_health,
    reconciliation,
    topic_audit,
)
from nightledger.quality.quarantine import find_malformed_values, stage_or_quarantine
from nightledger.sources.dataset import SNAPSHOT_DATE, load_table
from nightledger.sources.warehouse import SILVER, Warehouse

# Raw key columns monitored for skew, since a single hot key can dominate a mart.
MONITORED_KEYS = (
    ("calendar_raw", "listing_id"),
    ("reviews_raw", "listing_id"),
    ("reviews_raw", "reviewer_id"),
    ("listings_raw", "host_id"),
)


def staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that staged listing IDs are non-null and unique, and that review IDs are non-null.

    These constraints are not enforced, and a duplicate listing ID causes join fan-out in two marts.
    """
    return checks.run_tests(
        {
            entity.silver_table: load_staged(spark, data_dir, entity)
            for entity in (LISTINGS, REVIEWS)
        }
    )


def pricing_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pricing mart's completeness, uniqueness and validity against their thresholds.

    The thresholds come from the data contract with the mart's consumers. Failures are reported, not raised.
    """
    return contract.build_contract_report(
        pricing_rows(spark, data_dir), contract.PRICING_CONTRACT
    )


def pricing_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pricing mart's columns against the contract's types, nullability and accepted values.

    A type change or a new room type would break downstream queries.
    """
    return contract.check_columns(
        pricing_rows(spark, data_dir), contract.PRICING_CONTRACT
    )


def pricing_volume_freshness(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = date(2025, 9, 1),
    run_date: date = date(2026, 5, 10),
) -> DataFrame:
    """Check the pricing mart's volume and the freshness of its snapshot as of `run_date`.

    A mart can pass every other check and still be too small or months out of date.
    """
    return contract.check_volume_and_freshness(
        pricing_rows(spark, data_dir), snapshot_date, run_date
    )


def quarantine_malformed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived listings, quarantine invalid rows and return their malformed values.

    Valid rows are available immediately, and the data provider gets a list of values to correct.
    """
    warehouse = Warehouse.scratch(spark)
    staging_table = warehouse.table(SILVER, "stg_listing_archive")
    quarantine_table = warehouse.table(SILVER, "quarantined_listings")
    stage_or_quarantine(
        load_table(spark, data_dir, "listing_archive"),
        LISTINGS,
        staging_table,
        quarantine_table,
        LOAD_KEYS,
    )
    return find_malformed_values(quarantine_table.read(), LISTINGS).select(
        *LOAD_KEYS, F.col("id").alias("raw_id"), "column_name", "raw_value"
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ragged records and missing columns for each source file.

    The loader silently pads and truncates records, so these problems would otherwise go unnoticed.
    """
    return file_audit.audit_csv_files(
        load_table(spark, data_dir, "snapshot_files"), FILE_NAMES
    )


def topic_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, late messages and replayed payloads for each topic partition.

    Shows whether unexpected bronze row counts are caused by lost or duplicate messages.
    """
    return topic_audit.audit_topic_log(load_table(spark, data_dir, "topic_messages"))


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added and removed message fields, and those a schema inferred from the first message would miss.

    Producers change their schemas without notice.
    """
    return topic_audit.detect_schema_drift(
        load_table(spark, data_dir, "topic_messages")
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each staged table, with the number of distinct row versions per key.

    Exact duplicates can be dropped safely; conflicting versions need to be resolved.
    """
    reports = [
        reconciliation.find_duplicate_keys(load_staged(spark, data_dir, entity), entity)
        for entity in ENTITIES
    ]
    return reduce(DataFrame.union, reports)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each bronze table's row count into null-key, duplicate, orphan and usable rows.

    Explains why downstream queries see fewer rows than were ingested.
    """
    listings = clean_listings(spark, data_dir, through="listing_id")
    bronze_dfs = {
        entity: load_table(spark, data_dir, entity.bronze_table) for entity in ENTITIES
    }
    reports = [
        reconciliation.reconcile_layers(bronze_dfs[entity], entity, listings)
        for entity in ENTITIES
    ]
    return reduce(DataFrame.union, reports)


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose reported review count or dates do not match the loaded reviews.

    A large number of mismatches suggests an incomplete reviews file.
    """
    listings = clean_listings(spark, data_dir, through="last_review")
    return reconciliation.reconcile_review_counts(
        listings, clean_reviews(spark, data_dir, through="review_date")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose price is zero, extreme or an outlier for their area.

    Shows which listings skew a neighbourhood's mean away from its median.
    """
    return listing_health.find_price_outliers(
        clean_listings(spark, data_dir, through="price")
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the covered and missing days in each listing's calendar.

    Availability is computed over recorded nights only, so gaps silently bias it.
    """
    listings = clean_listings(spark, data_dir, through="listing_id")
    return listing_health.compute_calendar_coverage(
        listings, load_typed(spark, data_dir, CALENDAR)
    )


def abandoned_listings(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return listings with no reviews in the past year and no future availability.

    These listings are inactive, but count towards supply and appear fully booked.
    """
    listings = clean_listings(spark, data_dir, through="neighbourhood")
    reviews = clean_reviews(spark, data_dir, through="review_date")
    return listing_health.find_abandoned_listings(
        listings, reviews, load_typed(spark, data_dir, CALENDAR), snapshot_date
    )
