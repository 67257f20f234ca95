"""Listing history derived from archived snapshots.

The deduplicated archive has one row per snapshot and listing, so a window partitioned by listing contains at most
one row per snapshot, regardless of skew in the raw loads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.operators.filters import has_plausible_price, drop_missing_values
from nightledger.operators.grouping import keep_max_row_per_key
from nightledger.operators.joins import as_of_join
from nightledger.plans.entities import LISTINGS
from nightledger.plans.silver import cast_leniently
from nightledger.sources.warehouse import Table

LOAD_KEYS = ("snapshot_date", "loaded_at")
TRACKED_COLUMNS = ("price", "room_type", "minimum_nights", "host_is_superhost")


def clean_archive(archive_raw: DataFrame, through: str | None = None) -> DataFrame:
    """Return the latest typed row per snapshot and listing. Later loads act as upserts and never delete rows."""
    typed_df = cast_leniently(archive_raw, LISTINGS, LOAD_KEYS)
    return keep_max_row_per_key(
        typed_df, ["snapshot_date", "listing_id"], ["loaded_at"], through
    )


def store_snapshots(archive_raw: DataFrame, table: Table) -> None:
    """Clean the raw loads and overwrite their snapshot partitions, leaving other partitions unchanged."""
    table.replace_partitions(clean_archive(archive_raw), "snapshot_date")


def with_adjacent_snapshots(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Add the archive's `previous_snapshot` and `next_snapshot` dates for each row's `snapshot_date`."""
    # There is at most one snapshot per day, which bounds the size of the unpartitioned window and the broadcast.
    snapshot_window = Window.orderBy("snapshot_date")
    snapshots = (
        archive.select("snapshot_date")
        .distinct()
        .select(
            "snapshot_date",
            F.lag("snapshot_date").over(snapshot_window).alias("previous_snapshot"),
            F.lead("snapshot_date").over(snapshot_window).alias("next_snapshot"),
        )
    )
    return df.join(F.broadcast(snapshots), "snapshot_date")


def previous_snapshot_value(
    value: Column, keys: Sequence[str] = LISTINGS.key
) -> Column:
    """Return the key's value in the previous snapshot, or null if absent. Apply `with_adjacent_snapshots` first."""
    window = Window.partitionBy(*keys).orderBy("snapshot_date")
    return F.when(
        F.lag("snapshot_date").over(window) == F.col("previous_snapshot"),
        F.lag(value).over(window),
    )


def listing_history(
    archive: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build SCD Type 2 listing history. A tracked change or an absence closes a version; `valid_to` is exclusive."""
    state = F.struct(*tracked_columns)
    df = with_adjacent_snapshots(archive, archive).withColumn(
        "opens", ~state.eqNullSafe(previous_snapshot_value(state))
    )
    version_no = F.count_if("opens").over(
        Window.partitionBy("listing_id").orderBy("snapshot_date")
    )
    versions = df.withColumn("version_no", version_no.cast("int")).groupBy(
        "listing_id", "version_no", *tracked_columns
    )
    periods = versions.agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max_by("next_snapshot", "snapshot_date").alias("valid_to"),
    )
    return periods.select(
        "listing_id", "version_no", "valid_from", "valid_to", *tracked_columns
    )


def snapshot_churn(archive: DataFrame) -> DataFrame:
    """Count listings added, removed, retained and repriced since the previous snapshot, by snapshot and neighbourhood."""
    next_seen_date = F.lead("snapshot_date").over(
        Window.partitionBy("listing_id").orderBy("snapshot_date")
    )
    df = with_adjacent_snapshots(archive, archive).withColumns(
        {
            "before": previous_snapshot_value(F.struct("price")),
            "leaves": ~next_seen_date.eqNullSafe(F.col("next_snapshot")),
        }
    )
    current_status = (
        F.when(F.col("previous_snapshot").isNull(), None)
        .when(F.col("before").isNull(), "added")
        .when(F.col("before.price") != F.col("price"), "repriced")
        .otherwise("unchanged")
    )
    removal_status = F.when(F.col("leaves"), "removed")
    changes = F.stack(
        F.lit(2), "snapshot_date", current_status, "next_snapshot", removal_status
    ).alias("snapshot_date", "change")
    change_type = F.col("change")
    events = df.select("neighbourhood", changes).filter(change_type.isNotNull())
    return events.groupBy("snapshot_date", "neighbourhood").agg(
        F.count_if(change_type == "added").alias("added"),
        F.count_if(change_type == "removed").alias("removed"),
        F.count_if(change_type.isin("unchanged", "repriced")).alias("kept"),
        F.count_if(change_type == "repriced").alias("repriced"),
    )


def same_listing_price_index(archive: DataFrame) -> DataFrame:
    """Compute a chained geometric price index per neighbourhood, with a base value of 100.

    Each period compares the same listings in consecutive snapshots, so changes in listing mix do not appear as a trend.
    """
    state = F.struct(
        "neighbourhood",
        F.when(has_plausible_price(), F.log("price")).alias("log_price"),
    )
    df = with_adjacent_snapshots(archive, archive).withColumns(
        {"now": state, "before": previous_snapshot_value(state)}
    )
    is_same_neighbourhood = F.col("before.neighbourhood") == F.col("neighbourhood")
    log_ratio = F.when(
        is_same_neighbourhood, F.col("now.log_price") - F.col("before.log_price")
    )
    period_ratios = (
        drop_missing_values(df, ["neighbourhood"])
        .groupBy("neighbourhood", "snapshot_date")
        .agg(
            F.count(log_ratio).alias("matched_listings"),
            F.zeroifnull(F.avg(log_ratio)).alias("log_ratio"),
        )
    )
    cumulative_log_ratio = F.sum("log_ratio").over(
        Window.partitionBy("neighbourhood").orderBy("snapshot_date")
    )
    return period_ratios.withColumns(
        {
            "price_ratio": F.exp("log_ratio"),
            "price_index": 100 * F.exp(cumulative_log_ratio),
        }
    ).drop("log_ratio")


def reviews_with_listing_as_of(reviews: DataFrame, archive: DataFrame) -> DataFrame:
    """Join each review to its listing's price, room type and superhost status as of the review date."""
    listing_states = archive.select(
        "listing_id", "snapshot_date", "price", "room_type", "host_is_superhost"
    )
    review_events = reviews.select("review_id", "listing_id", "review_date")
    return as_of_join(
        review_events, listing_states, "listing_id", "review_date", "snapshot_date"
    )
