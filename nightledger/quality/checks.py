"""Row-level data quality checks. Each returns the failing records, so an empty result means the check passed."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.filters import drop_missing_values
from nightledger.operators.grouping import count_by_key
from nightledger.plans.entities import LISTINGS, REVIEWS


def check_not_null(frame: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return frame.filter(F.col(column).isNull())


def check_unique(frame: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of `column`, with their `row_count`."""
    return count_by_key(drop_missing_values(frame, [column]), [column]).filter(
        F.col("row_count") > 1
    )


def check_allowed_values(
    frame: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return the rows where `column` is non-null and has no exact match in `allowed_values`."""
    return frame.filter(~F.col(column).isin(*allowed_values))


class SchemaTest(NamedTuple):
    table_name: str
    column_name: str
    test_name: str
    check: Callable[[DataFrame, str], DataFrame]

    def failures(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Run this test against its silver table in `tables` and return the failing records."""
        return self.check(tables[self.table_name], self.column_name)


STAGING_TESTS = (
    SchemaTest(LISTINGS.silver_table, "listing_id", "not_null", check_not_null),
    SchemaTest(LISTINGS.silver_table, "listing_id", "unique", check_unique),
    SchemaTest(REVIEWS.silver_table, "review_id", "not_null", check_not_null),
)


def run_tests(
    tables: Mapping[str, DataFrame], tests: Sequence[SchemaTest] = STAGING_TESTS
) -> DataFrame:
    """Return one row per test with its failure count. A failed test doesn't stop the others."""
    results = [
        test.failures(tables).select(
            F.lit(test.table_name).alias("table_name"),
            F.lit(test.column_name).alias("column_name"),
            F.lit(test.test_name).alias("test_name"),
            F.count("*").alias("failures"),
        )
        for test in tests
    ]
    return reduce(DataFrame.union, results).withColumn("passed", F.col("failures") == 0)
