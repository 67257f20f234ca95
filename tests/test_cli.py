"""End-to-end CLI tests, from source files to the published data product."""

import pytest

from nightledger.cli import discover_queries, main
from tests.builders import SAMPLE_TABLES, write_csv_files
from tests.support import collect_sorted


@pytest.fixture
def home(spark, tmp_path):
    return ["--home", str(tmp_path / "home")]


@pytest.fixture
def delivery(tmp_path):
    return ["--delivery", write_csv_files(tmp_path / "delivery", SAMPLE_TABLES)]


def test_check_fails_after_replay_until_duplicates_are_dropped(home, delivery, capsys):
    main(["publish", *home, *delivery, "--only", "listings"])
    main(["daily", *home, *delivery])
    assert main(["check", *home]) == 1
    main(["rebuild", *home, "--drop-copies"])
    assert main(["check", *home]) == 0

    main(["stream", "topic_throughput", *home])
    capsys.readouterr()
    main(["sql", "SELECT sum(message_count) AS sent FROM topic_throughput", *home])
    assert "|24  |" in capsys.readouterr().out
    main(
        [
            "sql",
            "SELECT median_price FROM gold.neighbourhood_pricing WHERE room_type = 'Entire home/apt';",
            *home,
        ]
    )
    assert "|100.08 " in capsys.readouterr().out
    main(["unused", *home, "--spare", "0"])
    assert len(capsys.readouterr().out.splitlines()) == 6


def test_append_streams_ingest_each_record_exactly_once(
    spark, tmp_path, home, delivery
):
    main(["publish", *home, *delivery, "--only", "calendar"])
    for _ in range(2):
        main(["stream", "silver_calendar", *home])
        main(["watch", *home, *delivery])
    output_dir = tmp_path / "home" / "warehouse" / "appended"
    assert [
        spark.read.parquet(str(output_dir / name)).count()
        for name in ("calendar", "reviews")
    ] == [5, 5]


def test_query_command_can_cache_clean_tables(data_dir, warehouse):
    assert (
        main(
            [
                "query",
                "guest_cohorts",
                "--data",
                data_dir,
                "--keep-clean",
                warehouse.root.path,
            ]
        )
        == 0
    )
    assert warehouse.read_layer("clean", "reviews").count() > 0


def test_query_command_resolves_name_accepts_dates_and_writes_output(
    spark, data_dir, tmp_path
):
    assert {"daily_refresh", "staging_tests", "market_segments"} <= set(
        discover_queries()
    )
    date_args = ["--date", "snapshot_date=2025-12-09", "--date", "run_date=2025-12-12"]
    assert (
        main(
            [
                "query",
                "pricing_volume_freshness",
                "--data",
                data_dir,
                *date_args,
                "--output",
                f"{tmp_path}/age",
            ]
        )
        == 0
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/age"), "snapshot_age_days"
    ) == [(3,)]
