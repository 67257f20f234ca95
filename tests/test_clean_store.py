"""Tests for caching clean tables between queries."""

import pytest

from nightledger.plans import queries
from nightledger.plans.clean_store import CLEAN_LAYER, keeping_clean_tables
from nightledger.sources.dataset import load_table
from tests.support import collect_sorted


@pytest.mark.parametrize(
    "query, through",
    [
        (queries.clean_listings, "price"),
        (queries.clean_reviews, "review_date"),
        (queries.clean_calendar, "price"),
    ],
)
def test_cached_table_matches_uncached_result(
    spark, odd_data_dir, warehouse, query, through
):
    with keeping_clean_tables(warehouse):
        cached_df = query(spark, odd_data_dir, through)
    uncached_df = query(spark, odd_data_dir, through)
    assert cached_df.dtypes == uncached_df.dtypes and collect_sorted(
        cached_df
    ) == collect_sorted(uncached_df)


def test_cached_table_is_reused_until_raw_files_change(
    spark, data_dir, warehouse, tmp_path
):
    def append_raw_reviews(condition):
        reviews_df = load_table(spark, data_dir, "reviews_raw").filter(condition)
        reviews_df.write.parquet(f"{tmp_path}/reviews_raw.parquet", "append")

    def read_count_and_folders():
        with keeping_clean_tables(warehouse):
            return (
                queries.clean_reviews(spark, str(tmp_path)).count(),
                warehouse.table(CLEAN_LAYER, "reviews").folders(),
            )

    append_raw_reviews("date < '2023'")
    initial_state = read_count_and_folders()
    assert read_count_and_folders() == initial_state
    append_raw_reviews("date >= '2023'")
    assert (
        initial_state[0]
        < read_count_and_folders()[0]
        == queries.clean_reviews(spark, str(tmp_path)).count()
    )
