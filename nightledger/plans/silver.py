"""Parse bronze string columns into typed silver rows.

Staging is strict and keeps duplicates: it feeds the marts, and a malformed value should fail the refresh.
Cleaning is lenient and deduplicates by key: it feeds the analyses. An analysis that needs only the leading
columns can pass the last one as `through`, and the remaining columns are pruned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.parsing import try_date
from nightledger.operators.filters import (
    add_pushdown_barrier,
    filter_by_segment,
    drop_missing_values,
)
from nightledger.operators.grouping import keep_max_row_per_key
from nightledger.operators.messages import POSITION_COLUMNS, decode_messages
from nightledger.plans.entities import CALENDAR, LISTINGS, REVIEWS, Entity


def _add_missing_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Add missing optional columns as nulls, since the inferred bronze schema omits columns that no record has."""
    present_or_required = {
        *raw_df.columns,
        *(field.source for field in entity.required),
    }
    missing_columns = [
        source for source in entity.sources if source not in present_or_required
    ]
    return (
        raw_df.withColumns(dict.fromkeys(missing_columns, F.lit(None).cast("string")))
        if missing_columns
        else raw_df
    )


def stage(
    raw_df: DataFrame, entity: Entity, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Drop rows missing a required value, then select, rename and cast columns. A malformed value fails the job."""
    valid_df = drop_missing_values(
        _add_missing_columns(raw_df, entity), entity.not_null, entity.not_empty
    )
    return valid_df.select(
        *passthrough_columns, *[field.strict for field in entity.fields]
    )


def cast_leniently(
    raw_df: DataFrame, entity: Entity, passthrough_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Cast columns, converting empty and malformed values to null, then drop rows with a null required column."""
    required_columns = [field.name for field in entity.required]
    typed_df = raw_df.select(
        *passthrough_columns, *[field.lenient for field in entity.fields]
    )
    return drop_missing_values(
        add_pushdown_barrier(typed_df, *required_columns), required_columns
    )


def parse_messages(messages: DataFrame, entity: Entity) -> DataFrame:
    """Parse an entity's valid topic messages into typed rows, with `partition_no`, `offset_no` and `sent_at` first."""
    metadata_columns = [*POSITION_COLUMNS, "sent_at"]
    topic_messages = filter_by_segment(messages, "topic", entity.topic)
    return cast_leniently(
        decode_messages(
            topic_messages, entity.sources, metadata_columns, skip_unreadable=True
        ),
        entity,
        metadata_columns,
    )


def clean_listings(listings_raw: DataFrame, through: str | None = None) -> DataFrame:
    """Deduplicate listings, keeping the most recently scraped row and breaking ties by the maximum row."""
    typed_df = cast_leniently(
        listings_raw, LISTINGS, [try_date(F.col("last_scraped")).alias("last_scraped")]
    )
    return keep_max_row_per_key(typed_df, LISTINGS.key, ["last_scraped"], through).drop(
        "last_scraped"
    )


def clean_reviews(reviews_raw: DataFrame, through: str | None = None) -> DataFrame:
    """Deduplicate reviews, keeping the maximum row per review id."""
    return keep_max_row_per_key(
        cast_leniently(reviews_raw, REVIEWS), REVIEWS.key, through=through
    )


def clean_calendar(calendar_raw: DataFrame, through: str | None = None) -> DataFrame:
    """Deduplicate by listing and night, keeping the maximum row, so a night is available if any of its rows is."""
    return keep_max_row_per_key(
        cast_leniently(calendar_raw, CALENDAR), CALENDAR.key, through=through
    )
