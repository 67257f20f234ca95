"""Reconciliation of row counts between layers, and of listings' reported metrics against the loaded data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.measures import sum_or_zero
from nightledger.operators.filters import all_present
from nightledger.operators.grouping import count_by_key
from nightledger.plans.entities import CALENDAR, Entity
from nightledger.plans.night_sets import night_bitmap_agg, bitmap_start_date


def find_duplicate_keys(staged_df: DataFrame, entity: Entity) -> DataFrame:
    """Return keys with multiple staged rows. A `version_count` of 1 means exact duplicates; more means conflicts."""
    key_counts = (
        count_by_key(staged_df, entity.columns, "copies")
        .groupBy(*entity.key)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("version_count"))
    )
    id_column, *date_columns = entity.key
    return key_counts.filter(F.col("row_count") > 1).select(
        F.lit(entity.silver_table).alias("table_name"),
        F.col(id_column).alias("key_id"),
        (F.col(date_columns[0]) if date_columns else F.lit(None).cast("date")).alias(
            "key_date"
        ),
        "row_count",
        "version_count",
    )


def reconcile_layers(
    bronze_df: DataFrame, entity: Entity, listings: DataFrame
) -> DataFrame:
    """Return a single-row summary of a bronze table's null-key, duplicate, orphan and usable row counts.

    Only the key columns are cast. Deduplication keeps the maximum row per key, which has the highest
    listing ID, so that ID determines whether the key is an orphan.
    """
    typed_df = bronze_df.select(*[field.lenient for field in entity.required])
    has_key = all_present(typed_df.columns)
    # Rows with any null key column fall into a single group with a null listing ID.
    keys_df = typed_df.select(
        *[F.when(has_key, F.col(name)).alias(name) for name in typed_df.columns]
    )
    if entity == CALENDAR:
        grouped = keys_df.groupBy("listing_id", bitmap_start_date())
        key_count = F.bit_count(night_bitmap_agg(F.lit(True)))
    else:
        grouped = keys_df.groupBy(*entity.key)
        key_count = F.lit(1)
    group_counts = grouped.agg(
        F.max("listing_id").alias("owner"),
        F.count("*").alias("rows"),
        key_count.alias("keys"),
    )
    counts_by_listing = group_counts.groupBy("owner").agg(
        F.sum("rows").alias("rows"), F.sum("keys").alias("keys")
    )
    has_null_key = F.col("owner").isNull()
    is_usable = F.col("listing_id").isNotNull()
    is_orphan = ~has_null_key & ~is_usable
    return counts_by_listing.join(
        listings.select("listing_id"), F.col("owner") == F.col("listing_id"), "left"
    ).agg(
        F.lit(entity.bronze_table).alias("table_name"),
        sum_or_zero("rows").alias("raw_rows"),
        sum_or_zero(F.when(has_null_key, F.col("rows"))).alias("keyless_rows"),
        sum_or_zero(F.when(~has_null_key, F.col("rows") - F.col("keys"))).alias(
            "duplicate_rows"
        ),
        sum_or_zero(F.when(is_orphan, F.col("keys"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_listings"),
        sum_or_zero(F.when(is_usable, F.col("keys"))).alias("usable_rows"),
    )


def reconcile_review_counts(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return cleaned listings whose reported review count or dates differ from `reviews`, plus unknown listing IDs."""
    reported_stats = listings.select(
        "listing_id",
        F.lit(True).alias("known"),
        F.col("number_of_reviews").alias("reported_count"),
        F.col("first_review").alias("reported_first"),
        F.col("last_review").alias("reported_last"),
    )
    verified_stats = reviews.groupBy("listing_id").agg(
        F.count("*").alias("verified_count"),
        F.min("review_date").alias("verified_first"),
        F.max("review_date").alias("verified_last"),
    )
    column_pairs = {
        metric: (f"reported_{metric}", f"verified_{metric}")
        for metric in ("count", "first", "last")
    }
    is_mismatch = {
        metric: ~F.equal_null(*pair) for metric, pair in column_pairs.items()
    }
    finding = (
        F.when(F.col("known").isNull(), "unknown_listing")
        .when(is_mismatch["count"], "count_differs")
        .when(is_mismatch["first"] | is_mismatch["last"], "dates_differ")
    )
    comparison_df = reported_stats.join(verified_stats, "listing_id", "full").fillna(
        {"verified_count": 0}
    )
    columns = [column for pair in column_pairs.values() for column in pair]
    return comparison_df.select(
        "listing_id", finding.alias("finding"), *columns
    ).filter(F.col("finding").isNotNull())
