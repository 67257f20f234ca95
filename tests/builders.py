"""Test data builders for small raw tables, files and messages. All data is synthetic."""

import csv
import gzip
import io
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, TimestampType

from nightledger.functions.columns import text_schema
from nightledger.plans.entities import (
    CALENDAR,
    LISTINGS,
    REVIEW_RECORD_COLUMNS,
    REVIEWS,
    Entity,
)
from nightledger.sources.local import create_local_dataframe
from nightledger.sources.topics import MESSAGE_SCHEMA

COLUMNS = {
    LISTINGS: [*LISTINGS.sources, "last_scraped", "amenities"],
    REVIEWS: list(REVIEW_RECORD_COLUMNS),
    CALENDAR: CALENDAR.sources,
}
BASE_TIME = datetime(2025, 10, 1, tzinfo=UTC)


def _stringify_values(values: dict) -> dict:
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def make_listing(
    listing_id, price="$100.00", neighbourhood="North", **overrides
) -> dict:
    defaults = {
        "host_id": 10,
        "room_type": "Entire home/apt",
        "latitude": 42.3,
        "longitude": -71.1,
        "accommodates": 2,
    }
    defaults |= {"minimum_nights": 1, "maximum_nights": 30, "number_of_reviews": 0}
    return _stringify_values(
        {
            "id": listing_id,
            "price": price,
            "neighbourhood_cleansed": neighbourhood,
            **defaults,
            **overrides,
        }
    )


def make_review(
    listing_id, review_id, day="2025-01-05", reviewer_id=7, **overrides
) -> dict:
    return _stringify_values(
        {
            "listing_id": listing_id,
            "id": review_id,
            "date": day,
            "reviewer_id": reviewer_id,
            **overrides,
        }
    )


def make_calendar_row(
    listing_id, day, available="t", price="$100.00", **overrides
) -> dict:
    return _stringify_values(
        {
            "listing_id": listing_id,
            "date": day,
            "available": available,
            "price": price,
            **overrides,
        }
    )


def make_bronze_df(spark: SparkSession, entity: Entity, rows: list[dict]) -> DataFrame:
    """Build a bronze DataFrame, filling the columns missing from a row with null."""
    columns = COLUMNS[entity]
    return create_local_dataframe(
        spark,
        [[row.get(name) for name in columns] for row in rows],
        text_schema(columns),
    )


def write_bronze_tables(
    spark: SparkSession, folder: Path, tables: dict[Entity, list[dict]]
) -> str:
    """Write bronze tables to a data folder and return its path."""
    for entity, rows in tables.items():
        make_bronze_df(spark, entity, rows).write.parquet(
            str(folder / f"{entity.bronze_table}.parquet")
        )
    return str(folder)


def make_archive_df(
    spark: SparkSession, rows: list[tuple[date, int, dict]]
) -> DataFrame:
    """Build an archive DataFrame from (snapshot date, load number, listing) tuples."""
    schema = (
        text_schema(LISTINGS.sources)
        .add("snapshot_date", DateType())
        .add("loaded_at", TimestampType())
    )
    values = [
        [*map(row.get, LISTINGS.sources), snapshot_date, BASE_TIME + timedelta(load_no)]
        for snapshot_date, load_no, row in rows
    ]
    return create_local_dataframe(spark, values, schema)


def make_message(
    topic: str,
    offset_no: int,
    payload: dict | str,
    second: float = 0,
    partition_no: int = 0,
) -> tuple:
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return topic, partition_no, offset_no, BASE_TIME + timedelta(seconds=second), text


def make_messages_df(spark: SparkSession, messages: list[tuple]) -> DataFrame:
    return create_local_dataframe(spark, messages, MESSAGE_SCHEMA)


def write_file(path: Path, text: str) -> None:
    """Write text verbatim, compressing it with gzip if the path ends in `.gz`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )


def write_csv_files(folder: Path, tables: dict[Entity, list[dict]]) -> str:
    """Write one gzipped CSV file per entity and return the folder path."""
    for entity, rows in tables.items():
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, COLUMNS[entity])
        writer.writeheader()
        writer.writerows(rows)
        write_file(folder / f"{entity.file_name}.gz", buffer.getvalue())
    return str(folder)


_SUPERHOST = {"host_id": 10, "host_is_superhost": "t", "host_response_rate": "90%"}
_PRIVATE_ROOM = {"neighbourhood": "South", "room_type": "Private room"}

# Small enough to compute the three marts by hand. Includes a duplicate, orphan rows, missing keys and half-cent
# rounding ties.
SAMPLE_TABLES = {
    LISTINGS: [
        make_listing(
            1,
            "$100.07",
            number_of_reviews=3,
            review_scores_rating=4,
            reviews_per_month=1,
            **_SUPERHOST,
        ),
        make_listing(
            2,
            "$1,250.00",
            number_of_reviews=1,
            review_scores_rating=5,
            **_SUPERHOST,
            **_PRIVATE_ROOM,
        ),
        make_listing(
            3, "$100.08", host_id=20, host_response_rate="N/A", review_scores_rating=""
        ),
        make_listing(4, "$0.00", host_id=20, host_response_rate="N/A", **_PRIVATE_ROOM),
        make_listing(5, "", host_id=30, host_is_superhost="f", **_PRIVATE_ROOM),
        make_listing("", "$70.00", host_id=40),
    ],
    REVIEWS: [
        make_review(1, 101, comments='Said "fine",\r\nthen\tleft'),
        make_review(1, 102),
        make_review(1, 102),
        make_review(2, 103),
        make_review(99, 104),
        make_review(2, 105, day=""),
    ],
    CALENDAR: [
        make_calendar_row(1, "2025-09-29"),
        make_calendar_row(1, "2025-09-30", "f", ""),
        make_calendar_row(3, "2025-09-30", None, "$101.01"),
        make_calendar_row(2, "2025-10-01", price=""),
        make_calendar_row(99, "2025-10-01", price="$5.00"),
        make_calendar_row(1, "", price="$9.00"),
    ],
}
