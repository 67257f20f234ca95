"""Distribution drift of each listing column between consecutive snapshots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from nightledger.functions.measures import rounded_percent
from nightledger.history.archive import with_adjacent_snapshots
from nightledger.operators.ordered import running_total
from nightledger.sources.scratch import written

_DRIFT_KEYS = ("snapshot_date", "column_name")
_NUMBER = "decimal(38,18)"
_COUNT = "decimal(15,0)"

# Running totals are computed in log-scale buckets, narrow enough to split up the coordinates of a single city.
_BUCKETS_PER_LOG_UNIT = 16_384


def _count_column_values(archive_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per snapshot, column and value. Numeric and date values go in `number`, all others in `text`."""

    def to_value_struct(name: str) -> Column:
        dtype = archive_df.schema[name].dataType
        value = F.unix_date(name) if isinstance(dtype, DateType) else F.col(name)
        number, text = (
            (value, F.lit(None))
            if isinstance(dtype, (DateType, NumericType))
            else (F.lit(None), value)
        )
        return F.struct(F.lit(name), number, text).cast(
            f"struct<column_name: string, number: {_NUMBER}, text: string>"
        )

    unpivoted_df = archive_df.select(
        "snapshot_date", F.inline(F.array(*map(to_value_struct, columns)))
    )
    return unpivoted_df.groupBy(*unpivoted_df.columns).count()


def _align_snapshot_counts(counts_df: DataFrame) -> DataFrame:
    """Return each value's previous (`before`) and current (`after`) count for every snapshot except the first."""
    adjacent_df = with_adjacent_snapshots(counts_df, counts_df)

    def align_to_snapshot(
        df: DataFrame, snapshot_col: str, count_cols: Mapping[str, Column]
    ) -> DataFrame:
        return df.withColumns({"snapshot_date": F.col(snapshot_col), **count_cols})

    count, zero = F.col("count"), F.lit(0)
    after_df = align_to_snapshot(
        adjacent_df.dropna(subset="previous_snapshot"),
        "snapshot_date",
        {"before": zero, "after": count},
    )
    before_df = align_to_snapshot(
        adjacent_df.dropna(subset="next_snapshot"),
        "next_snapshot",
        {"before": count, "after": zero},
    )
    grouped = after_df.unionByName(before_df).groupBy(*_DRIFT_KEYS, "number", "text")
    return grouped.agg(F.sum("before").alias("before"), F.sum("after").alias("after"))


def snapshot_drift(archive_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each column with the previous snapshot, returning both null percentages and a distribution `distance`.

    The distance covers non-null values: Kolmogorov-Smirnov for numbers and dates, total variation otherwise. Both
    range from 0 to 1 and are null if either snapshot has no non-null values. Proportions are compared as integer
    numerators over a common denominator, so the result is exact before it is rounded to six decimal places.
    """
    counts_df = written(
        _align_snapshot_counts(written(_count_column_values(archive_df, columns)))
    )
    has_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals_df = counts_df.groupBy(*_DRIFT_KEYS).agg(
        *[
            F.sum(F.when(has_value, F.col(side))).cast(_COUNT).alias(f"values_{side}")
            for side in ("before", "after")
        ],
        *[
            rounded_percent(
                F.sum(F.when(has_value, 0).otherwise(F.col(side))), F.sum(side)
            ).alias(f"null_pct_{side}")
            for side in ("before", "after")
        ],
    )
    # The totals are safe to broadcast: one row per column and snapshot, with at most one snapshot a day.
    values_df = counts_df.filter(has_value).join(
        F.broadcast(totals_df), list(_DRIFT_KEYS)
    )
    diff = F.col("after").cast(_COUNT) * F.col("values_before") - F.col("before").cast(
        _COUNT
    ) * F.col("values_after")
    diffs_df = values_df.select(*_DRIFT_KEYS, "number", diff.alias("gap"))

    bucket = F.floor(
        F.signum("number")
        * F.log1p(F.abs(F.col("number").cast("double")))
        * _BUCKETS_PER_LOG_UNIT
    )
    numeric_groups = running_total(
        diffs_df.dropna(subset="number"), _DRIFT_KEYS, "number", bucket, "gap"
    ).groupBy(*_DRIFT_KEYS)
    ks_df = numeric_groups.agg(
        F.max(F.abs(F.col("total_before") + F.col("gap"))).alias("gap")
    )
    categorical_groups = diffs_df.filter(F.col("number").isNull()).groupBy(*_DRIFT_KEYS)
    total_variation_df = categorical_groups.agg(
        F.sum(F.greatest("gap", F.lit(0))).alias("gap")
    )

    # Truncating the quotient to seven decimal places does not affect rounding to six.
    denominator = F.nullifzero(F.col("values_before") * F.col("values_after"))
    scaled_distance = F.call_function("div", F.col("gap") * 10**7, denominator).cast(
        "decimal(19,0)"
    )
    distance = (
        F.round(scaled_distance / 10**7, 6).cast("decimal(18,6)").alias("distance")
    )
    drift_df = totals_df.join(
        ks_df.unionByName(total_variation_df), list(_DRIFT_KEYS), "left"
    )
    return drift_df.select(*_DRIFT_KEYS, "null_pct_before", "null_pct_after", distance)
