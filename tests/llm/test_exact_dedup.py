import random

from nightledger.llm import duckdb_sql, queries
from nightledger.llm.exact_dedup import mark_exact_duplicates
from tests.llm.corpus import (
    collect_checked_rows,
    make_documents_df,
    generate_text,
    table,
    values,
    with_clashing_columns,
)
from tests.support import assert_matches_sql


def test_groups_are_exact_with_small_blocks_and_many_duplicates(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 7))) for _ in range(1000)] + [
        "aaaaaaé"
    ] * 700
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    rows = collect_checked_rows(
        mark_exact_duplicates(make_documents_df(spark, texts), block_bytes=2)
    )
    expected = [
        (max_id_by_text[text], texts.count(text), max_id_by_text[text] == doc_id)
        for doc_id, text in enumerate(texts)
    ]
    assert values(rows, "keep_id", "group_size", "kept") == expected


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, data_dir), duckdb_sql.EXACT_DUPLICATES, data_dir
    )


def test_handles_edge_cases(spark):
    long_text = generate_text(0, 30_000)
    texts = [
        None,
        "",
        long_text + "a",
        long_text + "b",
        long_text + "a",
        "Case",
        "case",
        "case ",
    ]
    edge_cases = [
        *enumerate(texts),
        (8, "twin"),
        (8, "twin"),
        (9, "one"),
        (9, "other"),
        (None, "twin"),
    ]
    rows = collect_checked_rows(
        mark_exact_duplicates(
            with_clashing_columns(table(spark, edge_cases), "kept", "group_size")
        )
    )
    assert values(rows, "keep_id") == [1, 1, 4, 3, 4, 5, 6, 7, 8, 8, 9, 9, 8]
    assert values(rows, "group_size") == [2, 2, 2, 1, 2, 1, 1, 1, 3, 3, 1, 1, 3]
    assert [row["doc_id"] for row in rows if row["kept"]] == [1, 3, 4, 5, 6, 7, 8, 9, 9]
    assert collect_checked_rows(mark_exact_duplicates(table(spark, []))) == []
