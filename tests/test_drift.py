"""Test snapshot drift metrics against a reference computed with exact fractions."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

from nightledger.history import archive, drift, duckdb_sql, queries
from nightledger.plans.entities import LISTINGS
from tests.builders import make_listing, make_archive_df
from tests.support import sort_rows, collect_sorted, run_sql


def round_half_up(fraction, places):
    return Decimal(int(fraction * 10**places + Fraction(1, 2))).scaleb(-places)


def reference_ks_distance(*snapshots):
    before, after = (
        [value for value in values if value is not None] for values in snapshots
    )
    if not (before and after):
        return None

    def compute_proportion_diff(predicate):
        return abs(
            Fraction(sum(map(predicate, before)), len(before))
            - Fraction(sum(map(predicate, after)), len(after))
        )

    if isinstance(before[0], (str, bool)):
        return round_half_up(
            sum(compute_proportion_diff(value.__eq__) for value in {*before, *after})
            / 2,
            6,
        )
    return round_half_up(
        max(compute_proportion_diff(value.__ge__) for value in {*before, *after}), 6
    )


def test_drift_matches_reference(spark, data_dir):
    rows = run_sql(duckdb_sql.CLEAN_ARCHIVE, data_dir).to_pylist()
    expected = []
    for date_pair in pairwise(sorted({row["snapshot_date"] for row in rows})):
        for column in set(LISTINGS.columns) - {"listing_id", "host_id"}:
            snapshot_values = [
                [row[column] for row in rows if row["snapshot_date"] == snapshot_date]
                for snapshot_date in date_pair
            ]
            null_percentages = [
                round_half_up(Fraction(100 * values.count(None), len(values)), 2)
                for values in snapshot_values
            ]
            expected.append(
                (
                    date_pair[1],
                    column,
                    *null_percentages,
                    reference_ks_distance(*snapshot_values),
                )
            )
    assert collect_sorted(queries.snapshot_drift(spark, data_dir)) == sort_rows(
        expected
    )


def test_distance_is_case_sensitive_and_null_for_all_null_column(spark):
    old_date = date(2025, 1, 1)
    new_date = date(2025, 4, 1)
    new_listings = [make_listing(1, "-$5", "north"), make_listing(2), make_listing(3)]
    rows = [
        (old_date, 0, make_listing(1, beds=2)),
        *[(new_date, 0, row) for row in new_listings],
    ]
    drift_df = drift.snapshot_drift(
        archive.clean_archive(make_archive_df(spark, rows)),
        ["beds", "neighbourhood", "price"],
    )
    one_third = Decimal("0.333333")
    expected = [
        ("beds", 0, 100, None),
        ("neighbourhood", 0, 0, one_third),
        ("price", 0, 0, one_third),
    ]
    assert collect_sorted(drift_df) == [(new_date, *row) for row in expected]
