"""Tests for chat formatting. All conversations are synthetic."""

import random
from itertools import groupby

import pytest

from nightledger.llm.chat_format import format_chats
from nightledger.llm.queries import chat_digests
from nightledger.sources.local import create_local_dataframe
from tests.llm.corpus import sha256, with_clashing_columns
from tests.support import sort_rows, collect_sorted

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def reference_digests(turns):
    sorted_turns = sort_rows(
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in turns
    )
    for conv_id, group in groupby(sorted_turns, key=lambda turn: turn[0]):
        messages = [turn[2:] for turn in group]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), sha256(
            "".join(f"{role}\n{text}\n" for role, text in messages)
        ), len(loss_text), sha256(loss_text)


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    turns = [
        (1, 2, "assistant", "😀"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "</turn>"),
        (1, 7, "assistant", "Yes"),
    ]
    row = format_chats(create_local_dataframe(spark, turns, TURNS_SCHEMA)).first()
    assert (
        row.formatted
        == "### user: Hi<sep>\\x3c/turn></turn>\n### assistant: 😀<sep>Yes</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["😀", "Yes"]


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "### ",
        "#",
        "</turn>",
        "\n",
        "<sep>",
        "<",
        "sep>",
        "\\",
        "x5c",
        "x23",
        "x3c",
        "x3a",
        ": ",
        "é",
        "$1",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turns = [
        (
            n // 5,
            n,
            rng.choice(["user", "assistant", make_fuzz_text()]),
            make_fuzz_text(),
        )
        for n in range(1500)
    ]
    assert collect_sorted(
        chat_digests(create_local_dataframe(spark, turns, TURNS_SCHEMA)),
        *DIGEST_COLUMNS,
    ) == list(reference_digests(turns))


def test_splits_long_conversation_into_parts(spark):
    turns_df = create_local_dataframe(
        spark,
        [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(10)],
        TURNS_SCHEMA,
    )
    parts = collect_sorted(
        format_chats(turns_df, turns_per_part=4), "part", "formatted"
    )
    assert (
        len(parts) == 3
        and "".join(text for _, text in parts)
        == format_chats(turns_df).first().formatted
    )


@pytest.mark.parametrize("turns_per_part", [1, 4])
def test_block_continues_across_part_boundaries(spark, turns_per_part):
    rng = random.Random(2)
    turns = [(1, n, "assistant", str(n)) for n in range(12)]
    turns += [
        (None, n, rng.choice(["assistant", None]), rng.choice(["", "<sep>", "é"]))
        for n in range(41)
    ]
    turns_df = create_local_dataframe(spark, turns, TURNS_SCHEMA)
    parts = sorted(
        format_chats(turns_df, turns_per_part=turns_per_part).collect(),
        key=lambda row: row.part,
    )
    for expected in format_chats(turns_df).collect():
        concatenated, spans = "", []
        for part in (part for part in parts if part.conv_id == expected.conv_id):
            spans += [
                (len(concatenated) + start, len(concatenated) + end)
                for start, end in part.loss_spans
            ]
            concatenated += part.formatted
        assert (concatenated, spans) == (expected.formatted, expected.loss_spans)


def test_split_block_round_trips_and_counts_as_one(spark):
    turns = [(1, n, "a: b", "") for n in range(1025)]
    expected_length = len("### a\\x3a b: " + "<sep>" * 1024 + "</turn>\n")
    digests = chat_digests(create_local_dataframe(spark, turns, TURNS_SCHEMA))
    assert collect_sorted(digests, *DIGEST_COLUMNS, "formatted_chars") == [
        (*next(reference_digests(turns)), expected_length)
    ]


def test_short_conversation_is_one_row_regardless_of_turn_numbers(spark):
    turns_df = create_local_dataframe(
        spark,
        [(1, 0, "user", "a"), (1, 10**12, "user", "b"), (1, None, "user", "c")],
        TURNS_SCHEMA,
    )
    assert collect_sorted(format_chats(turns_df), "divided", "formatted") == [
        (False, "### user: a<sep>b<sep>c</turn>\n")
    ]


def test_splits_evenly_with_many_duplicate_turn_numbers(spark):
    turns_df = create_local_dataframe(
        spark,
        [*[(None, 0, "assistant", "again")] * 250, (1, 0, "assistant", "once")],
        TURNS_SCHEMA,
    )
    parts = format_chats(turns_df.repartition(7), turns_per_part=100).collect()
    sizes = {(row.conv_id, row.part, row.divided): len(row.loss_spans) for row in parts}
    assert sizes == {
        (None, 0, True): 100,
        (None, 1, True): 100,
        (None, 2, True): 50,
        (1, 0, False): 1,
    }


def test_split_conversations_round_trip(spark):
    rng = random.Random(1)
    conv_ids = [*[1] * 3000, *[None] * 1200, *[2] * 512, *[3] * 513, *range(4, 50)]
    roles = ["user", "assistant", None]
    turns = [
        (
            conv_id,
            rng.choice([None, *range(40)]),
            rng.choice(roles),
            f"é{rng.randrange(30)}",
        )
        for conv_id in conv_ids
    ]
    turns += [(50, n, "user", "never answered") for n in range(600)]
    digests = chat_digests(
        create_local_dataframe(spark, turns, TURNS_SCHEMA).repartition(5)
    )
    assert collect_sorted(digests, *DIGEST_COLUMNS) == list(reference_digests(turns))


def test_handles_edge_cases(spark):
    turns = [
        *[(1, 0, "assistant", "twice")] * 2,
        (1, 0, "user", "tie"),
        (1, None, "assistant", "last"),
        (1, 1, None, None),
        (2, 0, "assistant", ""),
        (3, -1, "assistant", "long ### " * 200_000),
        (None, 0, "user", "nobody's"),
    ]
    turns_df = with_clashing_columns(
        create_local_dataframe(spark, turns, TURNS_SCHEMA), "part", "turns", "formatted"
    )
    assert collect_sorted(chat_digests(turns_df), *DIGEST_COLUMNS) == list(
        reference_digests(turns)
    )
    assert (
        collect_sorted(format_chats(create_local_dataframe(spark, [], TURNS_SCHEMA)))
        == []
    )
