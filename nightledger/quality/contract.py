"""Data contract definitions and validation for published tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType, StringType

from nightledger.functions.measures import (
    CENTS_TYPE,
    count_true,
    rounded_percent,
    sum_or_zero,
)
from nightledger.operators.filters import all_present


class ColumnRule(NamedTuple):
    name: str
    kind: type[DataType]
    nullable: bool = False
    allowed: tuple[str, ...] = ()


@dataclass(frozen=True)
class DataContract:
    """A table's expected schema and its minimum completeness, uniqueness and validity, as percentages of rows."""

    columns: tuple[ColumnRule, ...]
    complete_columns: tuple[str, ...]
    unique_key: tuple[str, ...]
    valid_when: str
    min_completeness: Decimal
    min_uniqueness: Decimal
    min_validity: Decimal


# Published contract for the pricing data product.
ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")
PRICING_CONTRACT = DataContract(
    columns=(
        ColumnRule("neighbourhood", StringType),
        ColumnRule("neighbourhood_group", StringType, nullable=True),
        ColumnRule("room_type", StringType, allowed=ROOM_TYPES),
        ColumnRule("listing_count", LongType),
        ColumnRule("avg_price", DecimalType),
        ColumnRule("median_price", DecimalType),
        ColumnRule("avg_rating", DecimalType, nullable=True),
        ColumnRule("avg_reviews_per_month", DecimalType, nullable=True),
    ),
    complete_columns=("neighbourhood", "room_type", "avg_price", "listing_count"),
    unique_key=("neighbourhood", "room_type"),
    valid_when="avg_price > 0",
    min_completeness=Decimal(99),
    min_uniqueness=Decimal(100),
    min_validity=Decimal(99),
)


def count_complete_rows(columns: Sequence[str]) -> Column:
    """Return an aggregate expression counting rows with no nulls in `columns`."""
    return count_true(all_present(columns))


def count_distinct_keys(keys: Sequence[str]) -> Column:
    """Return an aggregate expression counting distinct keys. The struct ensures keys containing nulls are counted."""
    return F.count_distinct(F.struct(*keys))


def count_valid_rows(predicate: str) -> Column:
    """Return an aggregate expression counting rows that satisfy a SQL predicate."""
    return count_true(F.expr(predicate))


def build_contract_report(
    df: DataFrame, contract: DataContract, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Report each metric as a percentage of rows along with its threshold, optionally grouped by `group_keys`.

    Pass/fail is based on the unrounded percentage. An empty table fails.
    """
    metrics = {
        "completeness": (
            count_complete_rows(contract.complete_columns),
            contract.min_completeness,
        ),
        "uniqueness": (
            count_distinct_keys(contract.unique_key),
            contract.min_uniqueness,
        ),
        "validity": (count_valid_rows(contract.valid_when), contract.min_validity),
    }
    count_exprs = [count.alias(name) for name, (count, _) in metrics.items()]
    row_count = F.col("rows")
    metric_results = [
        F.struct(
            F.lit(name).alias("metric"),
            rounded_percent(F.col(name), row_count).alias("value_pct"),
            F.lit(threshold).cast(CENTS_TYPE).alias("threshold_pct"),
            (
                (row_count > 0) & (F.col(name) * 100 >= row_count * F.lit(threshold))
            ).alias("passed"),
        )
        for name, (_, threshold) in metrics.items()
    ]
    metric_counts = df.groupBy(*group_keys).agg(
        F.count("*").alias("rows"), *count_exprs
    )
    return metric_counts.select(*group_keys, F.inline(F.array(*metric_results)))


def check_columns(df: DataFrame, contract: DataContract) -> DataFrame:
    """Check that each contract column exists with the expected type, and count its null and disallowed values."""
    actual_types = {field.name: field.dataType for field in df.schema}

    def build_column_result(rule: ColumnRule) -> Column:
        value = F.col(rule.name) if rule.name in actual_types else F.lit(None)
        is_disallowed = (
            ~value.cast("string").isin(*rule.allowed) if rule.allowed else F.lit(False)
        )
        return F.struct(
            F.lit(rule.name).alias("column_name"),
            F.lit(rule.nullable).alias("nullable"),
            F.lit(isinstance(actual_types.get(rule.name), rule.kind)).alias("type_ok"),
            count_true(value.isNull()).alias("null_count"),
            count_true(is_disallowed).alias("disallowed_count"),
        )

    report = df.agg(
        F.array(*map(build_column_result, contract.columns)).alias("findings")
    ).select(F.inline("findings"))
    nullability_ok = F.col("nullable") | (F.col("null_count") == 0)
    return report.withColumn(
        "passed", F.col("type_ok") & nullability_ok & (F.col("disallowed_count") == 0)
    )


def check_volume_and_freshness(
    pricing: DataFrame, snapshot_date: date, run_date: date
) -> DataFrame:
    """Report the pricing mart's volume and snapshot age. Uses `run_date`, not the clock, for deterministic reruns."""
    return pricing.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("neighbourhood").alias("neighbourhood_count"),
        sum_or_zero("listing_count").alias("listings_covered"),
        F.lit(snapshot_date).alias("snapshot_date"),
        F.lit(run_date).alias("run_date"),
        F.lit((run_date - snapshot_date).days).alias("snapshot_age_days"),
    )
