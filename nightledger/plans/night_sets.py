"""Bitmap encoding of each listing's calendar nights.

Many analyses only need to know which nights a listing has and which are available. Setting a bit is idempotent,
so bitmaps built from typed rows match the clean calendar without a deduplication step. They also shuffle
one row per 64 nights instead of one per night.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NIGHTS_PER_BITMAP = 64


def _bit_position() -> Column:
    return F.pmod(F.unix_date("calendar_date"), _NIGHTS_PER_BITMAP)


def bitmap_start_date() -> Column:
    """Return the first date of the bitmap that covers a row's `calendar_date`."""
    return F.date_sub("calendar_date", _bit_position())


def night_bitmap_agg(condition: Column) -> Column:
    """Aggregate the nights that match `condition` into a bitmap, with the earliest night in the lowest bit.

    Rows must be grouped by `bitmap_start_date`.
    """
    return F.bit_or(
        F.call_function(
            "shiftleft", condition.eqNullSafe(True).cast("bigint"), _bit_position()
        )
    )


def build_night_bitmaps(calendar: DataFrame) -> DataFrame:
    """Build the `present`, `open` and `blocked` bitmaps per listing and `start` date.

    A night is blocked if at least one row marks it unavailable and none marks it available.
    """
    available_bitmap = night_bitmap_agg(F.col("available"))
    unavailable_bitmap = night_bitmap_agg(~F.col("available"))
    return calendar.groupBy("listing_id", bitmap_start_date().alias("start")).agg(
        night_bitmap_agg(F.lit(True)).alias("present"),
        available_bitmap.alias("open"),
        unavailable_bitmap.bitwiseAND(F.bitwise_not(available_bitmap)).alias("blocked"),
    )


def count_nights(calendar: DataFrame) -> DataFrame:
    """Count the distinct `nights`, `open_nights` and `blocked_nights` per listing."""
    bitmap_columns = {
        "nights": "present",
        "open_nights": "open",
        "blocked_nights": "blocked",
    }
    count_aggs = [
        F.sum(F.bit_count(bitmap)).alias(name)
        for name, bitmap in bitmap_columns.items()
    ]
    return build_night_bitmaps(calendar).groupBy("listing_id").agg(*count_aggs)
