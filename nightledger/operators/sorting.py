"""Sort orders for the marts. Nulls sort highest, the opposite of Spark's default."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending(*keys: str) -> list[Column]:
    return [F.asc_nulls_last(key) for key in keys]


def descending(*keys: str) -> list[Column]:
    return [F.desc_nulls_first(key) for key in keys]


def sort_ascending(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by `keys` in ascending order, nulls last. Strings are compared by code point."""
    return frame.orderBy(*ascending(*keys))


def sort_descending(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by `keys` in descending order, nulls first."""
    return frame.orderBy(*descending(*keys))


def rank_top_n(frame: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows in the given order, with a 1-based `rank_no`. Each task keeps only its top `n`."""
    top_rows = frame.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )
