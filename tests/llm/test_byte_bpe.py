import os
import random
import string
import sys

import pytest
import tiktoken

from nightledger.llm import byte_bpe, queries
from nightledger.llm.byte_bpe import decode_tokens, encode_texts, load_vocabulary
from nightledger.sources.dataset import load_table
from nightledger.sources.local import create_local_dataframe
from tests.llm.corpus import (
    collect_checked_rows,
    make_documents_df,
    generate_text,
    sha256,
    table,
    values,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def make_reference_encoder(vocabulary):
    ranks = dict(
        zip(
            vocabulary.tokens["content"].to_pylist(),
            vocabulary.tokens["token"].to_pylist(),
        )
    )
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def assert_encodes_and_decodes(docs, vocabulary):
    encode = make_reference_encoder(vocabulary)
    rows = collect_checked_rows(encode_texts(docs, vocabulary, decode=True))
    assert len(rows) == docs.count()
    for row in rows:
        text = row["text"] or ""
        assert (row["token_ids"], row["decoded"]) == (
            encode(text),
            text.encode(),
        ), text[:200]


@pytest.mark.parametrize(
    "file_name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_for_random_texts_and_long_words(spark, file_name):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x00\x1c\x85\xa0'é中😀́½",
        "  ",
        "'s",
        "'LL",
        "the",
        "aaa",
        "2024",
        "<|endoftext|>",
        "...",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    alphabets = [
        string.ascii_lowercase,
        "aaaaab",
        "=" * 30 + "-",
        "-" * 90 + ".",
        "0001",
        "中文字",
        "ÃÂ",
    ]
    texts += [
        "".join(rng.choices(alphabet, k=rng.randint(100, 900)))
        for alphabet in alphabets * 5
    ]
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], file_name))
    assert_encodes_and_decodes(make_documents_df(spark, texts).coalesce(2), vocabulary)


def test_pretokenization_matches_tiktoken_across_unicode(spark, vocabulary):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 23)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        " ".join(f"{chr(code_point)}'s" for code_point in code_points[start::100])
        for start in range(100)
    ]
    assert_encodes_and_decodes(make_documents_df(spark, texts).coalesce(2), vocabulary)


def test_word_cache_eviction_does_not_change_encoding(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_SLICE_BYTES", 500)
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 0)
    assert_encodes_and_decodes(
        make_documents_df(
            spark, [generate_text(n % 3, 100) for n in range(6)]
        ).coalesce(1),
        vocabulary,
    )


def test_query_digests_match_reference(spark, data_dir, vocabulary):
    encode = make_reference_encoder(vocabulary)
    for row in collect_checked_rows(
        queries.byte_bpe(spark, data_dir).join(
            load_table(spark, data_dir, "documents"), "doc_id"
        )
    ):
        token_ids = encode(row["text"])
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
        )
        assert row["decoded_sha256"] == sha256(row["text"])


def test_decode_handles_partial_empty_and_invalid_token_ids(spark, vocabulary):
    token_ids = make_reference_encoder(vocabulary)("😀")
    sequences = [token_ids, token_ids[:1], [], None, [token_ids[0], 10**6], [None]]
    encoded_df = create_local_dataframe(
        spark, list(enumerate(sequences)), "doc_id long, ids array<long>"
    )
    rows = collect_checked_rows(decode_tokens(encoded_df, vocabulary, "ids"))
    assert values(rows, "decoded") == [
        "😀".encode(),
        "😀".encode()[:3],
        b"",
        b"",
        None,
        None,
    ]


def test_handles_edge_cases(spark, vocabulary):
    edge_cases = [
        (0, None),
        (1, ""),
        (2, generate_text(0, 200_000)),
        (3, "b" + "a" * 100_000),
        (4, "twin"),
        (4, "twin"),
        (None, "x"),
    ]
    assert_encodes_and_decodes(
        with_clashing_columns(table(spark, edge_cases), "token_ids", "decoded"),
        vocabulary,
    )
    assert_encodes_and_decodes(table(spark, []), vocabulary)


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every byte"):
        load_vocabulary(str(tmp_path / "ranks"))
