"""Incremental merges into warehouse tables. Each merge is idempotent and atomic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.parsing import month_start
from nightledger.history.archive import LOAD_KEYS
from nightledger.operators.grouping import keep_max_row_per_key, keep_min_row_per_key
from nightledger.operators.messages import SEND_ORDER
from nightledger.plans.entities import CALENDAR, LISTINGS, REVIEWS
from nightledger.plans.silver import cast_leniently, parse_messages
from nightledger.sources.scratch import written
from nightledger.sources.warehouse import Table


def get_partition_values(df: DataFrame, partition_by: str) -> list:
    """Return the distinct values of the partition column, one per partition directory of a stored table."""
    return [row[0] for row in df.select(partition_by).distinct().collect()]


def upsert(
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_by: str,
) -> list:
    """Upsert rows, keeping the existing or incoming row with the highest `order_by` values for each key.

    Rewrites only the affected partitions and returns their values. A key must always map to the same partition.
    `updates_df` is evaluated twice.
    """
    affected_partitions = get_partition_values(updates_df, partition_by)
    combined_df = (
        table.read(affected_partitions).unionByName(updates_df)
        if table.exists()
        else updates_df
    )
    table.replace_partitions(
        keep_max_row_per_key(combined_df, keys, order_by), partition_by
    )
    return affected_partitions


def upsert_listings(table: Table, raw_loads_df: DataFrame) -> None:
    """Merge snapshot loads into a table of each listing's last known state and `first_snapshot`.

    Keeps the latest load of the latest snapshot, so a late-arriving older snapshot never overwrites newer state.
    """
    listings_df = cast_leniently(raw_loads_df, LISTINGS, LOAD_KEYS).withColumn(
        "first_snapshot", F.col("snapshot_date")
    )
    if table.exists():
        listings_df = table.read().unionByName(listings_df)
    merged_df = listings_df.groupBy("listing_id").agg(
        F.max(F.struct(*LOAD_KEYS, *LISTINGS.columns)).alias("latest"),
        F.min("first_snapshot").alias("first_snapshot"),
    )
    table.replace(merged_df.select("latest.*", "first_snapshot"))


def split_into_load_batches(
    raw_archive_df: DataFrame, batch_count: int
) -> list[DataFrame]:
    """Split the archive into at most `batch_count` similarly sized batches in load order, keeping each load intact."""
    loaded_at_micros = F.unix_micros("loaded_at")
    quantiles = [i / batch_count for i in range(1, batch_count + 1)]
    cutoffs = sorted(
        set(
            raw_archive_df.agg(
                F.percentile_approx(loaded_at_micros, quantiles)
            ).first()[0]
            or []
        )
    )[:-1]
    batches, remaining_df = [], raw_archive_df
    for cutoff in cutoffs:
        in_batch = F.col("loaded_at") <= F.timestamp_micros(F.lit(cutoff))
        batches.append(remaining_df.filter(in_batch))
        remaining_df = remaining_df.filter(~in_batch)
    return [*batches, remaining_df]


def seed_reviews(table: Table, reviews_df: DataFrame) -> None:
    """Initialize the target table of `merge_new_reviews` from a snapshot's cleaned reviews."""
    table.replace(reviews_df.withColumn("origin", F.lit("snapshot")))


def merge_new_reviews(table: Table, messages_df: DataFrame) -> None:
    """Append the earliest valid message of each review not yet in the table. Existing files are not rewritten."""
    earliest_df = keep_min_row_per_key(
        parse_messages(messages_df, REVIEWS), REVIEWS.key, SEND_ORDER
    )
    new_reviews_df = earliest_df.join(
        table.read().select("review_id"), "review_id", "anti"
    )
    table.append(
        new_reviews_df.select(*REVIEWS.columns, F.lit("topic").alias("origin"))
    )


def seed_calendar(table: Table, calendar_df: DataFrame) -> None:
    """Initialize the target table of `upsert_calendar` from a snapshot's cleaned calendar, partitioned by month."""
    metadata_types = {
        "partition_no": "int",
        "offset_no": "bigint",
        "sent_at": "timestamp",
    }
    seed_df = calendar_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in metadata_types.items()}
    )
    table.replace(seed_df.withColumn("month", month_start("calendar_date")), "month")


def upsert_calendar(table: Table, messages_df: DataFrame) -> list:
    """Upsert the latest calendar message per listing and date, and return the rewritten month partitions."""
    updates_df = written(
        parse_messages(messages_df, CALENDAR).withColumn(
            "month", month_start("calendar_date")
        )
    )
    return upsert(table, updates_df, CALENDAR.key, SEND_ORDER, "month")
