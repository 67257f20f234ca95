"""Exact ranks and quantiles.

Spark's `percentile` collects a group's values in one task's memory and returns a floating-point result, which
rounds half cents incorrectly. These operators first aggregate rows to a count per distinct value, then rank
the values in narrow buckets distributed across the cluster.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.measures import round_cents
from nightledger.operators.grouping import count_by_key
from nightledger.operators.joins import salted_join
from nightledger.operators.ordered import running_total

FREQUENCY = "frequency"

# Each log-scale bucket has a relative width of about 1.6%, so any 64-bit range needs fewer than 6,000 buckets.
_BUCKETS_PER_LOG_UNIT = 64


def rank_values(
    frequencies: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative counts to a table with one row and `FREQUENCY` per group and distinct numeric value.

    `total_before` counts the group's smaller values, with nulls lowest. `group_total` counts all its values.
    """
    bucket = F.floor(
        F.signum(value_col)
        * F.log1p(F.abs(F.col(value_col).cast("double")))
        * _BUCKETS_PER_LOG_UNIT
    )
    return running_total(frequencies, keys, value_col, bucket, FREQUENCY)


def ranked_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Apply `rank_values` to the frequencies of a column's non-null values."""
    return rank_values(
        count_by_key(
            df.filter(F.col(value_col).isNotNull()), [*keys, value_col], FREQUENCY
        ),
        keys,
        value_col,
    )


def quantile(value_col: str, fraction: float) -> Column:
    """Aggregate `rank_values` output to the exact decimal quantile, interpolated at position `fraction * (n - 1)`."""
    position = (F.col("group_total") - 1) * F.lit(Decimal(str(fraction)))
    first_index = F.col("total_before")
    last_index = first_index + F.col(FREQUENCY) - 1
    # A value has weight 1 if its index range contains the position, decreasing linearly to 0 at a distance of 1.
    distance = F.greatest(first_index - position, position - last_index, F.lit(0))
    return F.sum(
        F.when(distance < 1, F.col(value_col) * (1 - distance).cast("decimal(7,6)"))
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute `median_<value_col>`, rounded to two decimal places, for each group with a non-null value."""
    median = round_cents(quantile(value_col, 0.5)).alias(f"median_{value_col}")
    return ranked_distribution(df, keys, value_col).groupBy(*keys).agg(median)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add each row's 1-based rank by `value_col` within its group, as in SQL `RANK`. Nulls sort lowest."""
    ranked = rank_values(
        count_by_key(df, [*keys, value_col], FREQUENCY), keys, value_col
    )
    preceding_count = (
        F.col("group_total") - F.col("total_before") - F.col(FREQUENCY)
        if descending
        else F.col("total_before")
    )
    return salted_join(
        df,
        ranked.select(*keys, value_col, (preceding_count + 1).alias(output_col)),
        [*keys, value_col],
    )
