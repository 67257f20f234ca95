"""Entry points for the archive and merge jobs, which read from a data directory and write to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.history import archive, backfill, drift, merges
from nightledger.operators.filters import filter_by_segment
from nightledger.plans.entities import CALENDAR, LISTINGS
from nightledger.plans.gold import PRICING
from nightledger.plans.queries import clean_calendar, clean_reviews
from nightledger.sources.dataset import load_table
from nightledger.sources.local import create_local_dataframe
from nightledger.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse


def _load_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "listing_archive")


def _load_clean_archive(
    spark: SparkSession, data_dir: str, through: str | None = None
) -> DataFrame:
    return archive.clean_archive(_load_raw_archive(spark, data_dir), through)


def clean_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all snapshots, deduplicated by snapshot and listing, with late corrections applied.

    All historical comparisons build on this data. Each snapshot can be reloaded independently.
    """
    table = Warehouse.scratch(spark).table(SILVER, "listing_snapshots")
    archive.store_snapshots(_load_raw_archive(spark, data_dir), table)
    return table.read()


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each listing's price, room type, minimum stay and host status.

    Supports point-in-time lookups with one row per change instead of one per snapshot.
    """
    return archive.listing_history(
        _load_clean_archive(spark, data_dir, through="minimum_nights")
    )


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings added, removed, retained and repriced between consecutive snapshots.

    A stable listing count can hide high churn.
    """
    return archive.snapshot_churn(_load_clean_archive(spark, data_dir, through="price"))


def same_listing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per neighbourhood from listings matched across consecutive snapshots.

    Unlike a median, which also shifts when cheap listings are removed, the index reflects only price changes.
    """
    return archive.same_listing_price_index(
        _load_clean_archive(spark, data_dir, through="price")
    )


def reviews_with_listing_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its listing's price and host status as of the review date.

    Joining to the current listing would attribute later prices to earlier stays.
    """
    reviews_df = clean_reviews(spark, data_dir, through="review_date")
    return archive.reviews_with_listing_as_of(
        reviews_df, _load_clean_archive(spark, data_dir, through="price")
    )


def upsert_listings(
    spark: SparkSession, data_dir: str, batch_count: int = 3
) -> DataFrame:
    """Upsert the archive's loads in arrival order and return each listing's last known state.

    Retains inactive listings that are missing from the current snapshot.
    """
    table = Warehouse.scratch(spark).table(SILVER, "last_known_listings")
    for batch_df in merges.split_into_load_batches(
        _load_raw_archive(spark, data_dir), batch_count
    ):
        merges.upsert_listings(table, batch_df)
    state_cols = (
        "host_id",
        "neighbourhood",
        "room_type",
        "price",
        "minimum_nights",
        "number_of_reviews",
    )
    return table.read().select(
        "listing_id",
        "first_snapshot",
        F.col("snapshot_date").alias("last_snapshot"),
        *state_cols,
    )


def merge_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the reviews table from the snapshot, append new reviews from the topic and return the result.

    Reviews are append-only, so there is no need to rewrite years of history each day.
    """
    table = Warehouse.scratch(spark).table(SILVER, "reviews")
    merges.seed_reviews(table, clean_reviews(spark, data_dir))
    merges.merge_new_reviews(table, load_table(spark, data_dir, "topic_messages"))
    return table.read()


def upsert_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the calendar table from the snapshot, upsert re-scraped dates from the topic and return the result.

    A new scrape covers the coming weeks, so only those month partitions are rewritten.
    """
    table = Warehouse.scratch(spark).table(SILVER, "calendar")
    merges.seed_calendar(table, clean_calendar(spark, data_dir))
    merges.upsert_calendar(table, load_table(spark, data_dir, "topic_messages"))
    return table.read().select(*CALENDAR.columns, F.col("sent_at").alias("updated_at"))


def rebuild_keeps_last_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver listings from each snapshot in order and report the version served after each attempt.

    A failed rebuild keeps the last good version, since stale data is more useful to readers than a missing table.
    """
    table = Warehouse.scratch(spark).table(SILVER, LISTINGS.silver_table)
    return backfill.rebuild_keeps_last_good(_load_raw_archive(spark, data_dir), table)


def pricing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the pricing mart for every snapshot, with the change in each median price.

    Includes snapshots that predate the mart's first build.
    """
    table = Warehouse.scratch(spark).table(GOLD, "pricing_history")
    backfill.pricing_backfill(_load_clean_archive(spark, data_dir), table)
    return table.read()


def publish_if_contract_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each snapshot's pricing mart if it passes its data contract, and return the validation results.

    If validation fails, consumers keep reading the last valid version.
    """
    warehouse = Warehouse.scratch(spark)
    csv_path = (warehouse.root / f"{PRICING.name}.csv").path
    return backfill.publish_if_contract_passes(
        _load_clean_archive(spark, data_dir),
        warehouse.table(GOLD, PRICING.name),
        csv_path,
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each listing column's null rate and distribution between consecutive snapshots.

    Detects loads that pass every row-level check despite losing a column's values or changing their unit.
    """
    drift_cols = [
        name for name in LISTINGS.columns if name not in ("listing_id", "host_id")
    ]
    return drift.snapshot_drift(_load_clean_archive(spark, data_dir), drift_cols)


def vacuum_replaced_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one table per layer with each snapshot, vacuum old versions and return row counts after each pass.

    Every refresh leaves a full old version. The first pass retains one for active readers; the second retains none.
    """
    warehouse = Warehouse.scratch(spark)
    raw_df = _load_raw_archive(spark, data_dir)
    for snapshot_date in sorted(merges.get_partition_values(raw_df, "snapshot_date")):
        bronze_df = warehouse.materialize(
            filter_by_segment(raw_df, "snapshot_date", snapshot_date),
            LISTINGS.bronze_table,
            BRONZE,
        )
        silver_df = warehouse.materialize(
            archive.clean_archive(bronze_df), "clean_listings", SILVER
        )
        warehouse.materialize(PRICING.build(silver_df), PRICING.name, GOLD)

    tables = {layer: table for (layer, _), table in warehouse.tables().items()}
    stored_rows = {layer: table.stored_rows() for layer, table in tables.items()}
    report = []
    for retained_versions in (1, 0):
        warehouse.vacuum(retained_versions)
        for layer, table in tables.items():
            rows_before, stored_rows[layer] = stored_rows[layer], table.stored_rows()
            report.append(
                (
                    retained_versions,
                    layer,
                    table.read().count(),
                    stored_rows[layer],
                    rows_before - stored_rows[layer],
                )
            )
    schema = "spared int, layer string, row_count bigint, stored_rows bigint, freed_rows bigint"
    return create_local_dataframe(spark, report, schema)
