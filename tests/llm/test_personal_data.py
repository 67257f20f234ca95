"""All addresses, numbers and credentials in this module are synthetic test data."""

import random
import re

from nightledger.llm import queries
from nightledger.llm.personal_data import find_personal_data, mask_spans
from nightledger.sources.dataset import load_table
from nightledger.sources.local import create_local_dataframe
from tests.llm.corpus import (
    collect_checked_rows,
    make_documents_df,
    sha256,
    table,
    values,
    with_clashing_columns,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = [
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, validator) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if validator(match[0])
    ]


def extract_findings(row):
    return [
        (span["kind"], row["text"][span["start"] : span["end"]], span["score"])
        for span in row["spans"]
    ]


def test_core_spans_match_reference_regexes_on_random_text(spark):
    fragments = [
        "a@b.cc",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+44 20 7946 0000",
        "256",
        "0000000000007",
        "order",
        "😀",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, *"@.-+_ \n(é9x"], k=rng.randint(1, 40)))
        for _ in range(600)
    ]
    for row in collect_checked_rows(
        find_personal_data(make_documents_df(spark, texts))
    ):
        spans = [
            span
            for span in values(row["spans"], "kind", "start", "end")
            if span[0] in REFERENCE_RULES
        ]
        assert spans == reference_spans(row["text"]), row["text"]


def test_query_digests_and_counts_match_reference(spark, data_dir):
    docs_df = load_table(spark, data_dir, "documents")
    for row in collect_checked_rows(
        queries.personal_data(spark, data_dir).join(docs_df, "doc_id")
    ):
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == sha256(serialized_spans) and row[
            "spans"
        ].startswith(serialized_spans)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        )


def test_validators_filter_matches_and_context_adjusts_scores(spark):
    expected = {
        "Visa 4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 1.0)],
        "Visa 4111-1111-1111-1112": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "to GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "to GB83WEST12345698765432": [],
        "SSN: 123-45-6789": [("ssn", "123-45-6789", 0.8)],
        "order 123-45-6789 or SSN 666-45-6789": [("ssn", "123-45-6789", 0.6)],
        "order 123-45-6789": [],
        "call (202) 555-0100": [("local_phone", "(202) 555-0100", 0.6)],
        "recall 202-555-0100": [],
        'API_KEY = "abc123abc123abc123abc123"': [
            ("secret", "abc123abc123abc123abc123", 0.6)
        ],
        "see abc123abc123abc123abc123": [],
    }
    assert {
        row["text"]: extract_findings(row)
        for row in collect_checked_rows(
            find_personal_data(make_documents_df(spark, expected))
        )
    } == expected


def test_detection_handles_edge_case_rows(spark):
    long_runs = " ".join(["a" * 300_000, "7" * 300_000, "x@y" + ".z" * 100_000])
    edge_cases = [
        (0, None),
        (1, ""),
        (2, long_runs),
        (3, "é a@b.cc " * 20_000),
        (4, "a@b.c"),
        (4, "a@b.c"),
        (None, "a@b.c"),
    ]
    rows = collect_checked_rows(
        find_personal_data(with_clashing_columns(table(spark, edge_cases), "spans"))
    )
    assert [len(row["spans"]) for row in rows] == [0, 0, 1, 20_000, 1, 1, 1]
    assert {text for _, text, _ in extract_findings(rows[3])} == {"a@b.cc"}
    assert collect_checked_rows(find_personal_data(table(spark, []))) == []


def reference_masked_text(text, spans):
    segments, cursor = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        if start >= cursor:
            segments.append(f"{text[cursor:start]}<{kind}>")
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]


def test_masking_matches_reference_for_overlapping_spans(spark):
    rng, rows = random.Random(0), []
    for doc_id, length in enumerate([1, 5, 40, 1023, 1024, 1025, 2048, 5000] * 10):
        starts = rng.choices(range(length), k=rng.randint(0, 12))
        spans = [
            (rng.choice("xy"), start, min(start + rng.choice([1, 3, 30, 1500]), length))
            for start in starts
        ]
        rows.append((doc_id, "".join(rng.choices("ab\r\né😀", k=length)), spans))
    docs_df = create_local_dataframe(
        spark,
        rows,
        "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    assert values(collect_checked_rows(mask_spans(docs_df)), "masked_text") == [
        reference_masked_text(*row[1:]) for row in rows
    ]


def test_masking_handles_edge_case_rows(spark):
    edge_cases = [
        (0, None),
        (1, ""),
        (2, "é a@b.cc " * 20_000),
        *[(3, "to root@10.0.0.1!")] * 2,
        (None, "a@b.c"),
    ]
    rows = collect_checked_rows(
        mask_spans(
            find_personal_data(
                with_clashing_columns(table(spark, edge_cases), "masked_text")
            )
        )
    )
    assert values(rows, "masked_text") == [
        "",
        "",
        "é <email> " * 20_000,
        "to <email>!",
        "to <email>!",
        "<email>",
    ]
    assert collect_checked_rows(mask_spans(find_personal_data(table(spark, [])))) == []
