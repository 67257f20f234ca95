"""Null-safe joins, and salted joins that distribute a skewed key across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.operators.grouping import count_by_key

# Target rows per salt bucket of a hot key. The shuffle distributes the buckets across tasks.
ROWS_PER_PART = 5_000
_MAX_SALT_BUCKETS = 100_000

# A table that fits in this many buckets is too small for skew to matter.
_PARTS_IN_SMALL_TABLE = 10

# Caps the broadcast list of hot keys. Any further key holds under 0.01% of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 10_000


def salt_bucket_count(rows: Column, rows_per_part: int = ROWS_PER_PART) -> Column:
    """Return the number of salt buckets for a key with the given row count."""
    return F.least(F.ceil(rows / rows_per_part), F.lit(_MAX_SALT_BUCKETS))


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    fact_rows: int | None = None,
    rows_per_part: int | None = None,
) -> DataFrame:
    """Run `null_safe_join` with salting to handle skewed keys in the fact table.

    Keys with more than `rows_per_part` fact rows are split into salt buckets, and only their lookup rows are
    replicated. Adaptive query execution cannot do this when the lookup comes directly from an aggregation.
    The salt is a hash of the row's ids, dates and input partition, so it is deterministic across task retries
    and also distributes exact duplicates. Pass an approximate row count as `fact_rows` to skip hot key
    detection for small tables.
    """
    rows_per_part = rows_per_part or ROWS_PER_PART
    if fact_rows is not None and fact_rows <= _PARTS_IN_SMALL_TABLE * rows_per_part:
        return null_safe_join(facts, lookup, keys, how, condition)

    hot_keys = count_by_key(facts, keys, "_rows").filter(F.col("_rows") > rows_per_part)
    top_hot_keys = hot_keys.orderBy(F.desc("_rows"), *keys).limit(_MAX_SALTED_KEYS)
    bucket_counts = F.broadcast(
        top_hot_keys.select(
            *keys, salt_bucket_count(F.col("_rows"), rows_per_part).alias("_parts")
        )
    )
    num_buckets = F.coalesce("_parts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(df, bucket_counts, keys, "left")
            .withColumn("_salt", salt)
            .drop("_parts")
        )

    hash_cols = [
        name
        for name, dtype in facts.dtypes
        if dtype in ("int", "bigint", "date", "timestamp")
    ]
    salted_facts = with_salt(
        facts, F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), num_buckets)
    )
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return null_safe_join(
        salted_facts, replicated_lookup, [*keys, "_salt"], how, condition
    ).drop("_salt")


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_date_col: str,
    state_date_col: str,
) -> DataFrame:
    """Join each event to the latest state for its key on or before the event date. Unmatched events get nulls.

    `states` must have at most one row per key and date, which bounds the window size. `events` may be skewed.
    """
    periods = states.withColumn(
        "_until",
        F.lead(state_date_col).over(Window.partitionBy(key).orderBy(state_date_col)),
    )
    event_date = F.col(event_date_col)
    in_period = (event_date >= F.col(state_date_col)) & (
        F.col("_until").isNull() | (event_date < F.col("_until"))
    )
    return salted_join(events, periods, [key], "left", in_period).drop("_until")
