"""Row filters."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.columns import quoted

# Nightly prices above this are treated as data errors or as placeholders set to block bookings.
EXTREME_PRICE_THRESHOLD = 10_000


def all_present(not_null: Sequence[str] = (), not_empty: Sequence[str] = ()) -> Column:
    """Return whether all given columns are non-null and no `not_empty` column is an empty string; never null."""
    conditions = [F.col(name).isNotNull() for name in (*not_null, *not_empty)]
    return reduce(
        and_, conditions + [F.col(name) != "" for name in not_empty], F.lit(True)
    )


def drop_missing_values(
    df: DataFrame, not_null: Sequence[str] = (), not_empty: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows that satisfy `all_present`."""
    return df.filter(all_present(not_null, not_empty))


def filter_positive_price(df: DataFrame, column: str = "price") -> DataFrame:
    """Keep the rows with a positive price."""
    return df.filter(F.col(column) > 0)


def has_plausible_price() -> Column:
    """Return whether `price` is positive and at most `EXTREME_PRICE_THRESHOLD`; null for a null price."""
    return (F.col("price") > 0) & (F.col("price") <= EXTREME_PRICE_THRESHOLD)


def filter_by_segment(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep the rows where `column` exactly matches `value`."""
    return df.filter(F.col(column) == value)


def add_pushdown_barrier(df: DataFrame, *cols: str) -> DataFrame:
    """Block predicate pushdown on expensive columns so that later filters reuse their values. Rows are unchanged.

    Catalyst inlines a projected expression into every filter it pushes down, but never pushes a filter on
    a generator's output below the generator.
    """
    other_cols = [name for name in df.columns if name not in cols]
    barrier_df = df.selectExpr(
        *map(quoted, other_cols),
        f"inline(array(struct({', '.join(map(quoted, cols))})))",
    )
    return barrier_df.selectExpr(*map(quoted, df.columns))
