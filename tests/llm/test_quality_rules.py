import base64
import random
from collections import Counter

from nightledger.llm import queries
from nightledger.llm.quality_rules import apply_quality_rules
from nightledger.sources.dataset import load_table
from tests.llm.corpus import (
    collect_checked_rows,
    make_documents_df,
    generate_text,
    table,
    values,
    with_clashing_columns,
    words_of,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_counts_match_reference_on_random_text(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a a a a ",
        "é#\n",
        "\n",
        " \n",
        "\r\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "😀<",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(400)]
    assert values(
        collect_checked_rows(apply_quality_rules(make_documents_df(spark, texts))),
        *COUNT_COLUMNS,
    ) == list(map(plain_counts, texts))


def test_query_matches_reference_counts_and_keeps_high_quality_documents(
    spark, data_dir
):
    result_df = queries.quality_rules(spark, data_dir).join(
        load_table(spark, data_dir, "documents"), "doc_id"
    )
    rows = collect_checked_rows(
        result_df.join(load_table(spark, data_dir, "labels"), "doc_id", "left")
    )
    assert values(rows, *COUNT_COLUMNS) == [plain_counts(row["text"]) for row in rows]
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    kept_flags = [
        row["kept"] for row in rows if row["quality"] == 1 and not row["base_failed"]
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags) > 0


def test_compression_thresholds_reject_documents_that_pass_count_rules(spark):
    rng = random.Random(0)
    noise = " ".join(base64.b64encode(rng.randbytes(60)).decode() for _ in range(50))
    template = " ".join(f"click here to see product number {n}" for n in range(200))
    exactly_at_limit = " ".join(
        [generate_text(1, 15), generate_text(2, 70), generate_text(1, 15)]
    )
    expected = {
        generate_text(0, 20): None,
        exactly_at_limit: None,
        generate_text(0, 19): "too_few_words",
        " ".join(
            [generate_text(1, 15), generate_text(2, 69), generate_text(1, 15)]
        ): "repeated_phrases",
        template: "repetitive",
        noise: "incompressible",
        generate_text(3, 600) + " " + noise: "odd_chunks",
    }
    rows = collect_checked_rows(apply_quality_rules(make_documents_df(spark, expected)))
    assert values(rows, "reason", "kept") == [
        (reason, reason is None) for reason in expected.values()
    ]


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (0, None),
        (1, ""),
        (2, generate_text(0, 200_000)),
        (3, generate_text(1, 50)),
        (3, generate_text(1, 50)),
        (None, generate_text(1, 50)),
    ]
    rows = collect_checked_rows(
        apply_quality_rules(
            with_clashing_columns(table(spark, edge_cases), "kept", "n_words", "reason")
        )
    )
    assert values(rows, "n_words", "kept") == [
        (0, False),
        (0, False),
        (200_000, True),
        *[(50, True)] * 3,
    ]
    assert rows[0]["compression_ratio"] == 1
    assert collect_checked_rows(apply_quality_rules(table(spark, []))) == []
