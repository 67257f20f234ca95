"""Tests for error-tolerant queries on a synthetic dataset of malformed and edge-case rows."""

import pytest
from nightledger.models.queries import review_comment_themes


def test_theme_shares_sum_to_one_per_neighbourhood(spark, odd_data_dir):
    shares = dict(
        review_comment_themes(spark, odd_data_dir)
        .groupBy("neighbourhood")
        .sum("theme_share")
        .collect()
    )
    assert {"North", "north", "South"} <= set(shares)
    assert shares == pytest.approx(dict.fromkeys(shares, 1))
