"""Aggregates with exact rounding to two decimal places.

Doubles can round half-cent ties incorrectly, and a decimal `avg` introduces double rounding, so means and
percentages use exact sums and integer division. Ties round away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_TYPE = "decimal(18,2)"


def round_cents(value: Column | str) -> Column:
    """Round a value to two decimal places and cast it to `CENTS_TYPE`."""
    return F.round(value, 2).cast(CENTS_TYPE)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the exact ratio rounded to two decimal places, or null if `denominator` is 0."""
    # Truncating to three decimal places does not affect the result of rounding to two.
    thousandths = F.call_function(
        "div",
        numerator.cast("decimal(33,6)") * 1000,
        F.when(denominator != 0, denominator),
    )
    return round_cents(thousandths.cast("decimal(19,0)") / 1000)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places, or null if `total` is 0."""
    return rounded_ratio(part * 100, total)


def rounded_mean(value: Column | str) -> Column:
    """Return the mean of a group's non-null values, rounded to two decimal places, or null if there are none."""
    return rounded_ratio(F.sum(value), F.count(value))


def partial_mean_aggs(
    column: str, weight: Column | None = None
) -> tuple[Column, Column]:
    """Return a column's partial sum and count aggregates, optionally weighted, for use with `merge_partial_means`."""
    if weight is None:
        total, count = F.sum(column), F.count(column)
    else:
        total = F.sum(F.col(column) * weight)
        count = F.sum(F.when(F.col(column).isNotNull(), weight))
    return total.alias(f"{column}_sum"), count.alias(f"{column}_count")


def merge_partial_means(column: str, weight: Column | int = 1) -> Column:
    """Merge the output of `partial_mean_aggs` into a rounded mean, weighting each row by `weight`."""
    return rounded_ratio(
        F.sum(F.col(f"{column}_sum") * weight), F.sum(F.col(f"{column}_count") * weight)
    )


def count_true(flag: Column | str) -> Column:
    """Count the rows in a group where `flag` is true, ignoring false and null."""
    return F.count_if(flag)


def percent_true(flag: Column | str) -> Column:
    """Return the percentage of a group's rows where `flag` is true. The denominator includes null flags."""
    return rounded_percent(count_true(flag), F.count("*"))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of a group's non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
