import random

import pytest

from nightledger.llm import duckdb_sql, queries
from nightledger.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    collect_checked_rows,
    make_documents_df,
    generate_text,
    table,
    values,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_matches_sql


def reference_kept_words(texts, window):
    seen_ngrams = set()
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for n in range(window)
        }
        seen_ngrams.update(ngrams)
        yield [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


@pytest.mark.parametrize("window, first_length", [(11, 3), (2, 1)])
def test_matches_brute_force_on_repetitive_texts(spark, window, first_length):
    rng = random.Random(window)
    fragments = (
        ["a ", "b\n", "a  a a a a a "] if window > 2 else [f"{n} " for n in range(60)]
    )
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(150)]
    rows = collect_checked_rows(
        remove_repeated_passages(
            make_documents_df(spark, texts).repartition(5), window, first_length
        )
    )
    assert [words_of(row["kept_text"]) for row in rows] == list(
        reference_kept_words(texts, window)
    )
    assert all(
        row["n_words"] - row["n_removed"] == len(words_of(row["kept_text"]))
        for row in rows
    )


def test_removes_only_passages_seen_in_lower_doc_ids(spark):
    rng = random.Random(0)
    input_rows = [
        (rng.randrange(40), " ".join(rng.choices("abcd", k=rng.randint(0, 25))))
        for _ in range(90)
    ]
    input_rows += input_rows[:20]
    rows = collect_checked_rows(
        remove_repeated_passages(
            table(spark, input_rows).repartition(5), window=4, first_length=2
        )
    )
    assert sorted(values(rows, "doc_id", "text")) == sorted(input_rows)
    for row in rows:
        earlier_texts = [text for doc_id, text in input_rows if doc_id < row["doc_id"]]
        assert (
            words_of(row["kept_text"])
            == list(reference_kept_words([*earlier_texts, row["text"]], 4))[-1]
        )


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, data_dir),
        duckdb_sql.WORDS_AFTER_REPEATED_PASSAGES,
        data_dir,
    )


def test_handles_edge_case_rows(spark):
    passage = generate_text(0, 50)
    duplicate_text = generate_text(1, 60)
    edge_cases = [
        (-5, f" {passage}\n{passage}"),
        (0, None),
        (1, ""),
        (2, f"{generate_text(2, 200_000)}\n\n{passage} end"),
        (3, passage.partition(" ")[2] + " " + passage.upper()),
        *[(4, duplicate_text)] * 2,
        (None, f"{passage} and {passage}"),
    ]
    rows = collect_checked_rows(
        remove_repeated_passages(
            with_clashing_columns(table(spark, edge_cases), "n_removed", "positions")
        )
    )
    assert values(rows, "n_removed") == [0, 0, 0, 50, 0, 0, 0, 100]
    assert values(rows, "kept_text")[:3] == [edge_cases[0][1], "", ""] and rows[3][
        "kept_text"
    ].endswith("\n\nend")


@pytest.mark.parametrize(
    "texts", [[], [generate_text(0, 80), generate_text(1, 80), "short"]]
)
def test_text_is_unchanged_without_duplicate_candidates(spark, texts):
    assert (
        values(
            collect_checked_rows(
                remove_repeated_passages(make_documents_df(spark, texts))
            ),
            "kept_text",
        )
        == texts
    )
