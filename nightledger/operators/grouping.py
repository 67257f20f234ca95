"""Grouped aggregations and deduplication by key. Null is treated as a regular key value.

All of these reduce rows map-side before the shuffle, so a hot key shuffles one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(
    df: DataFrame, keys: Sequence[Column | str], output_col: str = "row_count"
) -> DataFrame:
    """Count the rows per key."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def sum_by_key(df: DataFrame, keys: Sequence[Column | str], column: str) -> DataFrame:
    """Sum a column per key. The sum is null if all of the key's values are null."""
    return df.groupBy(*keys).agg(F.sum(column).alias(column))


def count_distinct_by_key(
    df: DataFrame, keys: Sequence[Column | str], **columns: str
) -> DataFrame:
    """Return exact counts of distinct non-null values per key. Pass columns as `result_name="column"`."""
    return df.groupBy(*keys).agg(
        *[F.count_distinct(column).alias(name) for name, column in columns.items()]
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, comparing all columns."""
    return df.dropDuplicates()


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key in the given order, with a 1-based `rank_no`.

    Spark recognises the filter on the row number and applies it both before and after the shuffle.
    """
    ranked = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank_no") <= n)


def keep_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    through: str | None = None,
) -> DataFrame:
    """Keep the maximum row per key, comparing `by` and then the remaining columns in order. Nulls sort lowest.

    Spark cannot prune columns used in the comparison. Later columns only break ties in earlier ones, so passing
    the last required column as `through` drops the rest without affecting the remaining values.
    """
    if through is not None:
        df = df.drop(*df.columns[df.columns.index(through) + 1 :])
    return _keep_one_row_per_key(df, keys, by, F.max)


def keep_min_row_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Keep the minimum row per key, using the same ordering as `keep_max_row_per_key`."""
    return _keep_one_row_per_key(df, keys, by, F.min)


def _keep_one_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*by, *tiebreak_cols)).alias("kept")
    )
    return aggregated.select(
        *[name if name in keys else f"kept.{name}" for name in df.columns]
    )
