import math
import random
from collections import defaultdict

import pytest

from nightledger.llm import queries
from nightledger.llm.mixing import assign_cyclic_weights, mix_sources, repeat_copies
from nightledger.session import session_settings
from nightledger.sources.dataset import load_table
from nightledger.sources.local import create_local_dataframe
from tests.llm.corpus import (
    collect_checked_rows,
    table,
    values,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_sorted

WEIGHTS_SCHEMA = "source string, weight double"


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def assert_meets_targets(rows, targets):
    assert all(row["size"] == len(words_of(row["text"])) for row in rows)
    assert all(
        0 <= math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
        for row in rows
    )
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    for source, source_rows in group_by_source(rows).items():
        sizes = values(source_rows, "size")
        assert set(values(source_rows, "source_size")) == {sum(sizes)}
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            targets[source], abs=0.3
        )
        assert (
            abs(
                sum(row["copies"] * row["size"] for row in source_rows)
                - targets[source]
            )
            <= max(sizes) / 2
        )


def test_redistributes_excess_budget_and_exponentially_tilts_rates_by_size(spark):
    rng = random.Random(0)
    sizes_by_source = {
        "tiny": [10, 30],
        "small": [100] * 15,
        "middle": [*range(1, 101), 2950],
        "hot": list(range(1, 145)) + [20],
    }
    rows = [
        (rng.getrandbits(62), "w " * size, None, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    weights = create_local_dataframe(
        spark,
        [("tiny", 5.0), ("small", 2.0), ("middle", 3.0), ("hot", 1.0)],
        WEIGHTS_SCHEMA,
    )
    mixed_rows = collect_checked_rows(mix_sources(table(spark, rows), weights))

    # Of the 20,000-word budget, "tiny" is capped at 120. Redistributing its excess raises "small" to its cap of 4,500,
    # and the remainder is split 3:1 between "middle" and "hot".
    assert_meets_targets(
        mixed_rows, {"tiny": 120, "small": 4500, "middle": 11_535, "hot": 3845}
    )
    for source in ("middle", "hot"):
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in group_by_source(mixed_rows)[source]
            if row["rate"] < 3
        ]
        assert tilts == pytest.approx([tilts[0]] * len(tilts), rel=1e-4)
    assert (
        collect_checked_rows(
            mix_sources(table(spark, reversed(rows)).repartition(3), weights)
        )
        == mixed_rows
    )


def test_query_meets_source_targets(spark, data_dir):
    rows = collect_checked_rows(
        queries.source_mix(spark, data_dir).join(
            load_table(spark, data_dir, "documents"), "doc_id"
        )
    )
    caps = {
        source: 3 * sum(values(source_rows, "size"))
        for source, source_rows in group_by_source(rows).items()
    }
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(caps))}
    targets = {}
    remaining_budget = sum(values(rows, "size"))
    for source in sorted(caps, key=lambda source: caps[source] / weights[source]):
        targets[source] = min(
            caps[source], remaining_budget * weights[source] / sum(weights.values())
        )
        remaining_budget -= targets[source]
        del weights[source]
    assert_meets_targets(rows, targets)
    assert all(row["taken"] == row["copies"] * row["size"] for row in rows)


def test_weights_cycle_in_code_point_order(spark):
    docs = table(
        spark, [(0, "", None, source) for source in ("a", None, "😀", "B", "ａ", "a")]
    )
    assert collect_sorted(assign_cyclic_weights(docs, (5, 2, 1))) == [
        ("B", 5),
        ("a", 2),
        ("ａ", 1),
        ("😀", 5),
        (None, 2),
    ]


def test_weight_cycle_continues_across_range_partitions(spark):
    sources = [str(n) for n in range(1000)]
    docs = table(spark, [(0, "", None, source) for source in (None, *sources)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = collect_sorted(assign_cyclic_weights(docs, (5, 2, 1)))
    assert weights == [
        (source, (5, 2, 1)[rank % 3])
        for rank, source in enumerate([*sorted(sources), None])
    ]


def test_handles_edge_cases(spark):
    edge_cases = [
        (0, None, None, "wordless"),
        (1, "", None, None),
        (2, "w " * 200_000, None, "unweighted"),
        *[(3, "a b", None, None)] * 2,
        (None, "c d", None, None),
    ]
    weights = create_local_dataframe(
        spark,
        [("wordless", 1.0), (None, 1.0), (None, 1.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mix_sources(
        with_clashing_columns(table(spark, edge_cases), "size", "copies", "weight"),
        weights,
    )
    assert_meets_targets(
        collect_checked_rows(mixed_df), {"wordless": 0, "unweighted": 0, None: 18}
    )
    assert values(collect_checked_rows(repeat_copies(mixed_df)), "doc_id") == [
        0,
        1,
        *[3] * 6,
        *[None] * 3,
    ]
    assert collect_checked_rows(mix_sources(table(spark, []), weights)) == []
