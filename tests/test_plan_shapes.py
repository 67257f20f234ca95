"""Tests for physical plan properties that results and run times on small datasets would not reveal."""

import re

import pytest

from nightledger.analytics import queries as analytics
from nightledger.history import queries as history
from nightledger.plans import gold
from nightledger.plans import queries as plans
from nightledger.plans.entities import CALENDAR, LISTINGS
from nightledger.quality import queries as quality
from nightledger.session import apply_defaults


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def scanned_columns(plan: str, table: str) -> list[set[str]]:
    schemas = re.findall(
        rf"Location: .*/{table}\.parquet\]\n(?:Pushed.*\n)?ReadSchema: struct<(.*)>",
        plan,
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    ("query", "table", "columns"),
    [
        (quality.calendar_coverage, "calendar_raw", {"listing_id", "date"}),
        (quality.calendar_coverage, "listings_raw", {"id"}),
        (
            quality.abandoned_listings,
            "calendar_raw",
            {"listing_id", "date", "available"},
        ),
        (quality.abandoned_listings, "reviews_raw", {"listing_id", "id", "date"}),
        (
            analytics.approx_price_quantiles,
            "calendar_raw",
            {"listing_id", "date", "available", "price"},
        ),
    ],
)
def test_table_is_scanned_once_with_column_pruning(
    spark, data_dir, explain, query, table, columns
):
    assert scanned_columns(explain(query(spark, data_dir)), table) == [columns]


def test_staging_pushes_down_key_filter(spark, data_dir, explain):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", explain(plans.load_staged(spark, data_dir, CALENDAR))
    )
    assert (
        "IsNotNull(listing_id)" in pushed_filters
        and "Not(EqualTo(date,))" in pushed_filters
    )


def test_exact_median_scans_listings_once(spark, data_dir, explain):
    pricing_df = plans.pricing_rows(spark, data_dir)
    pricing_df.collect()
    final_plan = explain(pricing_df, "simple").partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_calendar_is_partially_aggregated_before_shuffle(spark, data_dir, explain):
    mart_df = gold.monthly_availability(
        *[plans.load_staged(spark, data_dir, entity) for entity in (CALENDAR, LISTINGS)]
    )
    plan_above_calendar_scan = explain(mart_df, "simple").partition("FileScan")[0]
    assert "partial_count" in plan_above_calendar_scan.rpartition("Exchange")[2]


def test_each_payload_is_parsed_once(spark, data_dir, explain):
    assert (
        explain(plans.decode_review_messages(spark, data_dir)).count("from_json") == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.clean_calendar,
        plans.pricing_rows,
        plans.host_performance_per_listing,
        quality.topic_log_audit,
        quality.price_outliers,
        history.reviews_with_listing_as_of,
        analytics.pricing_rollup,
        analytics.host_directory,
        analytics.guest_cohorts,
    ],
)
def test_plan_has_no_single_partition_nested_loop_join_or_python_udf(
    spark, data_dir, explain, query
):
    assert not re.findall(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython",
        explain(query(spark, data_dir)),
    )


def test_defaults_do_not_override_existing_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    apply_defaults(session)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "8m"
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"
