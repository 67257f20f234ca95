"""Tests for reading, landing, auditing and exporting CSV files. The ragged and corrupt files are synthetic."""

import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from nightledger.operators.sorting import ascending
from nightledger.plans.steps import listing_file_records
from nightledger.quality.file_audit import audit_csv_files
from nightledger.sources.dataset import load_table
from nightledger.sources.landing import LandingArea
from nightledger.sources.local import create_local_dataframe
from tests.builders import write_file
from tests.support import sort_rows, collect_sorted

EDGE_CASE_TEXTS = [
    'say "hi", then go',
    "a\nb",
    "a\r\nb",
    "ends in\r",
    "back\\slash\\",
    "NULL",
    " padded ",
    "#1",
    "日本😀",
]


def generate_random_csv(rng: random.Random) -> str:
    """Generate CSV text with ragged records, blank lines, special characters and LF, CRLF or mixed line endings."""
    line_endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])
    fragments = [
        "a",
        "a",
        "é",
        " ",
        ",",
        '"',
        "\\",
        "#",
        "\t",
        "\n",
        "\r\n",
        "\r",
        "\r",
    ]

    def generate_field() -> str:
        text = "".join(rng.choices(fragments, k=rng.randrange(4)))
        needs_quotes = set(text) & set(',"\r\n') or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    records = [
        ",".join(generate_field() for _ in range(rng.randrange(5)))
        for _ in range(rng.randrange(5))
    ]
    *lines, last_line = [""] * (rng.random() < 0.2) + [
        rng.choice(["a,b,c", '"c","a"', "A,a,B"]),
        *records,
    ]
    return (
        "".join(line + rng.choice(line_endings) for line in lines)
        + last_line
        + rng.choice([*line_endings, ""])
    )


def test_listing_records_match_stdlib_csv_reader(spark, data_dir):
    result_df = listing_file_records(spark, data_dir)
    files = (
        load_table(spark, data_dir, "snapshot_files")
        .filter("file_name = 'listings.csv'")
        .collect()
    )
    records = [
        record
        for file in files
        for record in csv.DictReader(io.StringIO(file.content, newline=""))
    ]
    assert collect_sorted(result_df) == sort_rows(
        [record.get(column) or None for column in result_df.columns]
        for record in records
    )


def test_landing_skips_already_landed_files(spark, tmp_path):
    landing = LandingArea(spark, str(tmp_path / "landing"))
    source_dir = tmp_path / "delivery"
    write_file(source_dir / "a" / "reviews.csv.gz", 'id\n1\n"2\n2"\n')
    assert collect_sorted(
        landing.land_snapshot(str(source_dir), ["reviews.csv"]),
        "action",
        "record_count",
    ) == [("landed", 2)]

    write_file(source_dir / "a" / "reviews.csv.gz", "id\nchanged\n")
    write_file(source_dir / "b" / "reviews.csv.gz", "id\n3\n")
    write_file(source_dir / "c" / "reviews.csv.gz", "id\n")
    report_df = landing.land_snapshot(str(source_dir), ["reviews.csv"])

    assert collect_sorted(report_df, "action", "record_count") == [
        ("landed", 0),
        ("landed", 1),
        ("skipped", 2),
    ]
    assert collect_sorted(landing.read(landing.batches("reviews.csv")).values()) == [
        ("1",),
        ("2\n2",),
        ("3",),
    ]


def test_interrupted_landing_is_not_committed(spark, tmp_path):
    landing = LandingArea(spark, str(tmp_path / "landing"))
    source_dir = tmp_path / "delivery"
    file_names = ["reviews.csv", "calendar.csv"]
    write_file(source_dir / "reviews.csv.gz", "id\n1\n")
    (source_dir / "calendar.csv.gz").write_bytes(b"not gzip")
    with pytest.raises((PySparkException, Py4JJavaError)):
        landing.land_snapshot(str(source_dir), file_names)

    write_file(source_dir / "calendar.csv.gz", "id\n2\n")

    assert (
        collect_sorted(landing.land_snapshot(str(source_dir), file_names), "action")
        == [("landed",)] * 2
    )
    assert collect_sorted(landing.read(landing.batches("reviews.csv")).values()) == [
        ("1",)
    ]


def test_audit_counts_ragged_records_and_missing_columns(spark):
    contents = ['a,"b,x",c\r\n1,"2\n,""",3\r\n\r\n1,2\r\n1,2,3,', "\na\n", ""]
    files = [
        (file_id, "reviews.csv", content) for file_id, content in enumerate(contents)
    ] + [(9, "notes.txt", "z")]
    audit_df = audit_csv_files(
        create_local_dataframe(
            spark, files, "file_id int, file_name string, content string"
        ),
        ["reviews.csv"],
    )
    assert collect_sorted(audit_df.drop("file_name")) == [
        (0, 3, 3, 1, 1, 0),
        (1, 1, 0, 0, 0, 2),
        (2, 0, 0, 0, 0, 3),
    ]
