"""Tests comparing the skew-safe operators with plain Python implementations on data with a hot key."""

import random
import statistics
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from nightledger.operators import filters, grouping, joins, ordered, quantiles, sorting
from nightledger.sources.local import create_local_dataframe
from tests.support import sort_rows, collect_sorted

_generator = random.Random(2)
ROWS = [
    (
        _generator.choice(["hot", "hot", "hot", "a", "b", "", None]),
        number,
        _generator.choice([None, *range(-40, 300)]),
    )
    for number in range(600)
]


@pytest.fixture
def frame(spark):
    return create_local_dataframe(spark, ROWS, "key string, number int, value int")


def group_by_key(rows=ROWS) -> dict:
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row[0]].append(row)
    return rows_by_key


def test_drop_missing_values_rejects_empty_strings_only_in_specified_columns(spark):
    df = create_local_dataframe(
        spark,
        [("", "x"), (None, "x"), ("1", ""), ("1", None), ("1", " ")],
        "id string, date string",
    )
    assert collect_sorted(filters.drop_missing_values(df, ["id"], ["date"])) == [
        ("", "x"),
        ("1", " "),
    ]


def test_deduplication_keeps_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        (1, 1, "z", 9),
        (1, 2, None, 8),
        (1, 2, "a", 1),
        (1, 2, "a", None),
        (None, None, None, None),
    ]
    df = create_local_dataframe(
        spark, rows * 2, "key int, version int, name string, size int"
    )
    assert collect_sorted(grouping.keep_max_row_per_key(df, ["key"])) == [
        (1, 2, "a", 1),
        (None,) * 4,
    ]
    assert collect_sorted(grouping.keep_max_row_per_key(df, ["key"], by=["size"]))[
        0
    ] == (1, 1, "z", 9)
    assert collect_sorted(grouping.keep_min_row_per_key(df, ["key"], by=["name"]))[
        0
    ] == (1, 2, None, 8)


@pytest.mark.parametrize("through", ["key", "value"])
def test_pruning_trailing_columns_preserves_remaining_values(frame, through):
    frame = frame.select("key", "value", "number")
    pruned_df = grouping.keep_max_row_per_key(frame, ["key"], through=through)
    assert pruned_df.columns[-1] == through
    assert collect_sorted(pruned_df) == collect_sorted(
        grouping.keep_max_row_per_key(frame, ["key"]), *pruned_df.columns
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_nested_loop_join(spark, frame, how):
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("unused", 5)]
    matches = {
        row: [extra for key, extra in lookup_rows if key == row[0]] for row in ROWS
    }
    expected = {
        "inner": [(*row, extra) for row in ROWS for extra in matches[row]],
        "left": [(*row, extra) for row in ROWS for extra in matches[row] or [None]],
        "semi": [row for row in ROWS if matches[row]],
        "anti": [row for row in ROWS if not matches[row]],
    }
    lookup_df = create_local_dataframe(spark, lookup_rows, "key string, extra int")
    joined_df = joins.salted_join(frame, lookup_df, ["key"], how, rows_per_part=20)
    assert collect_sorted(joined_df) == sort_rows(expected[how])


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different rows", "exact copies"]
)
def test_salted_join_distributes_hot_key_across_partitions(spark, columns):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ids_df = session.range(8000, numPartitions=100)
    facts_df = ids_df.withColumn(
        "key", F.when(F.col("id") < 6000, 0).otherwise(F.col("id"))
    ).select(*columns)
    joined_df = joins.salted_join(
        facts_df, session.range(8000).toDF("key"), ["key"], rows_per_part=50
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000


def test_as_of_join_does_not_look_ahead_or_forward_fill_nulls(spark):
    states = [(1, date(2025, 1, 10), 5), (1, date(2025, 1, 20), None)]
    events = [(1, date(2025, 1, day)) for day in (9, 10, 19, 20)] + [
        (2, date(2025, 1, 31))
    ]
    joined_df = joins.as_of_join(
        create_local_dataframe(spark, events, "key int, day date"),
        create_local_dataframe(spark, states, "key int, since date, price int"),
        "key",
        "day",
        "since",
    )
    actual = [
        (since and since.day, price) for _, _, since, price in collect_sorted(joined_df)
    ]
    assert actual == [(None, None), (10, 5), (10, 5), (20, None), (None, None)]


def test_running_aggregates_carry_across_blocks(frame):
    block = F.floor(F.col("number") / 37)
    expected_totals, expected_maxima = [], []
    for rows in group_by_key().values():
        values = [value for _, _, value in rows]
        for index, row in enumerate(rows):
            preceding_values = [value for value in values[:index] if value is not None]
            expected_totals.append(
                (row[1], sum(preceding_values), sum(filter(None, values)))
            )
            expected_maxima.append((row[1], max(preceding_values, default=None)))
    running_total_df = ordered.running_total(frame, ["key"], "number", block, "value")
    assert collect_sorted(
        running_total_df, "number", "total_before", "group_total"
    ) == sort_rows(expected_totals)
    running_max_df = ordered.running_max(frame, ["key"], "number", block, "value")
    assert collect_sorted(running_max_df, "number", "max_before") == sort_rows(
        expected_maxima
    )


def test_previous_row_is_found_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = create_local_dataframe(session, ROWS, "key string, number int, value int")
    expected = [
        (row[1], previous_row and previous_row[1:])
        for rows in group_by_key().values()
        for previous_row, row in zip([None, *rows], rows)
    ]
    result = ordered.with_previous_row(df, ["key"], ["number"], ["number", "value"])
    assert collect_sorted(result, "number", "previous") == sort_rows(expected)


def test_quantiles_are_exact_and_interpolated(frame):
    non_null_rows_by_key = group_by_key([row for row in ROWS if row[2] is not None])
    expected = [
        (
            key,
            *statistics.quantiles(
                [Decimal(row[2]) for row in rows], n=4, method="inclusive"
            ),
        )
        for key, rows in non_null_rows_by_key.items()
    ]
    ranked_df = quantiles.ranked_distribution(frame, ["key"], "value")
    result = ranked_df.groupBy("key").agg(
        *[quantiles.quantile("value", probability) for probability in (0.25, 0.5, 0.75)]
    )
    assert collect_sorted(result) == sort_rows(expected)


def test_half_cent_median_rounds_away_from_zero(spark):
    rows = [
        (1, Decimal("100.07")),
        (1, Decimal("100.08")),
        (2, Decimal("-0.01")),
        (2, Decimal(0)),
        (3, None),
    ]
    medians_df = quantiles.exact_median(
        create_local_dataframe(spark, rows, "key int, price decimal(18,6)"),
        ["key"],
        "price",
    )
    assert collect_sorted(medians_df) == [(1, Decimal("100.08")), (2, Decimal("-0.01"))]


def test_tied_values_share_rank_and_nulls_rank_lowest(frame):
    def sort_key(value):
        return -1000 if value is None else value

    expected = [
        (number, 1 + sum(sort_key(other) > sort_key(value) for _, _, other in ROWS))
        for _, number, value in ROWS
    ]
    assert (
        collect_sorted(
            quantiles.with_rank(frame, [], "value", "rank", descending=True),
            "number",
            "rank",
        )
        == expected
    )


def test_nulls_sort_last_ascending_and_first_descending(spark):
    df = create_local_dataframe(
        spark, [("b",), (None,), ("é",), ("",), ("Z",)], "name string"
    )
    assert [row.name for row in sorting.sort_ascending(df, ["name"]).collect()] == [
        "",
        "Z",
        "b",
        "é",
        None,
    ]
    assert [row.name for row in sorting.sort_descending(df, ["name"]).collect()] == [
        None,
        "é",
        "b",
        "Z",
        "",
    ]
    assert collect_sorted(sorting.rank_top_n(df, sorting.ascending("name"), 2)) == [
        (1, ""),
        (2, "Z"),
    ]
