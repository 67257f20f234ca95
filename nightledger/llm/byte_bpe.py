"""Byte-level BPE in SQL. Each Spark partition encodes and decodes its texts in its own DuckDB database.

A word is represented as token-position rows. A recursive query joins adjacent tokens to the merge table and merges each
word's leftmost lowest-rank pair until no mergeable pair remains. Decoding is an ordered aggregation of token bytes.
"""

import base64
import os
import sys
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.columns import named
from nightledger.llm.batches import (
    byte_lengths,
    concatenated_bytes,
    list_lengths,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from nightledger.llm.documents import text_or_empty, with_partition_results

# Pre-tokenization pattern of the 50k byte-level vocabularies. Each resulting word is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A code point that Unicode will never assign.
_UNASSIGNED_CHAR = "\uffff"

# Limits the size of the broadcast vocabulary and merge table.
MAX_TOKENS = 1_000_000

_SLICE_BYTES = 1 << 21
# Each task caches the words it has encoded, and resets the cache once they exceed this many bytes.
_REMEMBERED_BYTES = 1 << 23

# Each row also stores the next token in `following`. A merge drops the pair's first row, writes the merged token to its
# second row, and updates `following` in the preceding row. Words with no mergeable pair are emitted once more as `done`
# and excluded from later iterations.
_BPE_MERGE_TEMPLATE = """
INSERT INTO encoded
WITH RECURSIVE state(word, position, token, following, done) AS (
    SELECT word, position, token, following, false FROM spelled
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT word, position, token, following, merged
            FROM state LEFT JOIN merges USING (token, following) WHERE NOT done
        ),
        {step}
    )
)
SELECT content, ids
FROM (SELECT word, list(token ORDER BY position) AS ids FROM state WHERE done GROUP BY word) JOIN words USING (word)
"""

_LEFTMOST_MIN_RANK_PAIR = """
least AS (SELECT word, min(merged::BIGINT * 4294967296 + position) AS pair FROM pairs GROUP BY word),
best AS (SELECT word, (pair >> 32)::INTEGER AS winner, (pair & 4294967295)::INTEGER AS place FROM least)
SELECT word, position - (position > place IS TRUE)::INTEGER, if(position = place + 1, winner, token),
       if(position = place - 1, winner, following), place IS NULL
FROM pairs JOIN best USING (word)
WHERE position IS DISTINCT FROM place
"""

# Merging one pair per iteration takes quadratic time on words of thousands of bytes. `$reach` is the maximum token
# length, so a merge further away cannot affect a pair first. All pairs with the lowest rank within that distance are
# merged at once, taking every other pair from the left in a run of equal pairs. The resulting tokens are identical.
_LOCAL_MIN_RANK_PAIRS = """
nearby AS (
    SELECT *, merged = min(merged) OVER (along ROWS BETWEEN $reach PRECEDING AND $reach FOLLOWING) AS is_least,
           merged IS DISTINCT FROM lag(merged) OVER along AS starts_run, count(merged) OVER (PARTITION BY word) AS n
    FROM pairs WINDOW along AS (PARTITION BY word ORDER BY position)
),
runs AS (
    SELECT *, max(if(starts_run, position, -1)) OVER along AS run, max(if(is_least, -1, position)) OVER along AS blocked
    FROM nearby WINDOW along AS (PARTITION BY word ORDER BY position)
),
chosen AS (SELECT *, if(blocked < run AND (position - run) % 2 = 0, merged, NULL) AS winner FROM runs)
SELECT word, position - count(winner) OVER along, coalesce(lag(winner) OVER along, token),
       coalesce(lead(winner) OVER along, following), n = 0
FROM chosen WINDOW along AS (PARTITION BY word ORDER BY position) QUALIFY winner IS NULL
"""

_ENCODE_WORDS = _BPE_MERGE_TEMPLATE.format(step=_LEFTMOST_MIN_RANK_PAIR)
_ENCODE_LONG_WORDS = _BPE_MERGE_TEMPLATE.format(step=_LOCAL_MIN_RANK_PAIRS)
_RESET_WORD_CACHE = (
    "CREATE OR REPLACE TABLE encoded AS SELECT content, [token] AS ids FROM vocabulary"
)
_FIND_NEW_WORDS = "SELECT word FROM words ANTI JOIN encoded USING (content)"
_LOOK_UP_WORDS = "SELECT ids FROM words JOIN encoded USING (content) ORDER BY word"

_DECODE = """
SELECT if(unknown > 0, NULL, unhex(coalesce(digits, ''))) AS content
FROM range($rows) AS texts(owner) LEFT JOIN (
    SELECT owner, string_agg(digits, '' ORDER BY position) AS digits, count(*) - count(digits) AS unknown
    FROM sequence LEFT JOIN vocabulary USING (token) GROUP BY owner
) USING (owner)
ORDER BY owner
"""


@dataclass(frozen=True)
class Vocabulary:
    """A BPE token table (`token` id and `content`), merge table and split pattern. A token's id is also its rank."""

    tokens: pa.Table
    merges: pa.Table
    pattern: str


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a file with a base64 token and its rank on each line; by default `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`.

    The ranks must come from BPE training, in which a token ranks after the two that it was made of.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb"
    ) as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }
    if len(ranks) > MAX_TOKENS or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            f"A vocabulary needs a token for every byte, and at most {MAX_TOKENS} in all"
        )
    merges = [
        (ranks[content[:split_pos]], ranks[content[split_pos:]], rank)
        for content, rank in ranks.items()
        for split_pos in range(1, len(content))
        if content[:split_pos] in ranks and content[split_pos:] in ranks
    ]
    return Vocabulary(
        pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "content": list(ranks)}
        ),
        pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            names=["token", "following", "merged"],
        ),
        pattern,
    )


@cache
def _find_newer_unicode_chars() -> str:
    """Return the letters and digits known to `regex` but missing from Arrow's and tiktoken's older Unicode tables."""
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    return "".join(
        alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()
    )


class _PreTokenizer:
    """Splits texts into words, treating `newer_chars` as unassigned code points to match tiktoken."""

    def __init__(self, pattern: str, newer_chars: str) -> None:
        self._pattern = regex.compile(pattern)
        self._recent = f"[{newer_chars}{_UNASSIGNED_CHAR}]"
        self._hide_recent = dict.fromkeys(map(ord, newer_chars), _UNASSIGNED_CHAR)

    def words(self, texts: pa.StringArray) -> Iterator[list[str]]:
        for text, has_newer_chars in zip(
            texts.to_pylist(), pc.match_substring_regex(texts, self._recent).to_pylist()
        ):
            if has_newer_chars:
                yield [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(
                        text.translate(self._hide_recent)
                    )
                ]
            else:
                yield self._pattern.findall(text)


class _Codec:
    """A per-task BPE encoder and decoder backed by an in-memory DuckDB database."""

    def __init__(
        self, tokens: pa.Table, merges: pa.Table, pre_tokenizer: _PreTokenizer
    ) -> None:
        self._splitter = pre_tokenizer
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(tokens).select(
            "token, content, hex(content) AS digits"
        ).create("vocabulary")
        self._database.from_arrow(merges).create("merges")
        self._run(_RESET_WORD_CACHE)
        self._byte_tokens = self._column(
            "SELECT token FROM vocabulary WHERE length(digits) = 2 ORDER BY digits"
        )
        self._reach = self._scalar("SELECT max(octet_length(content)) FROM vocabulary")

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token ids. Only uncached words go through the recursive query."""
        words_per_text = [
            pa.array(words, pa.string()) for words in self._splitter.words(texts)
        ]
        words = pa.concat_arrays(words_per_text).dictionary_encode()
        ids = self._encode_words(words.dictionary.cast(pa.binary())).take(words.indices)
        text_offsets = counts_to_offsets(
            np.array([len(text_words) for text_words in words_per_text])
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(list_lengths(ids))[text_offsets], ids.flatten()
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, or to null if it contains an unknown id."""
        row_indices = counts_to_parent_indices(list_lengths(ids)).astype(np.int32)
        positions = np.arange(len(row_indices), dtype=np.int32)
        self._database.register(
            "sequence",
            pa.table(
                {"owner": row_indices, "position": positions, "token": ids.flatten()}
            ),
        )
        return self._column(_DECODE, {"rows": len(ids)})

    def close(self) -> None:
        self._database.close()

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        if (
            self._scalar("SELECT sum(octet_length(content)) FROM encoded")
            > _REMEMBERED_BYTES
        ):
            self._run(_RESET_WORD_CACHE)
        self._database.register(
            "words",
            pa.table({"word": np.arange(len(words), dtype=np.int32), "content": words}),
        )
        uncached_indices = self._column(_FIND_NEW_WORDS).to_numpy()
        is_long = byte_lengths(words)[uncached_indices] > self._reach
        self._contract(words, uncached_indices[~is_long], _ENCODE_WORDS)
        self._contract(
            words, uncached_indices[is_long], _ENCODE_LONG_WORDS, {"reach": self._reach}
        )
        return self._column(_LOOK_UP_WORDS)

    def _contract(
        self,
        words: pa.BinaryArray,
        indices: np.ndarray,
        query: str,
        parameters: dict | None = None,
    ) -> None:
        """Explode the words at `indices` into one row per byte and run the recursive merge query on them."""
        if not len(indices):
            return
        words = words.take(indices)
        word_lengths = byte_lengths(words)
        tokens = self._byte_tokens.to_numpy()[concatenated_bytes(words)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[np.cumsum(word_lengths) - 1] = -1
        positions = concat_ranges(np.zeros_like(word_lengths), word_lengths).astype(
            np.int32
        )
        columns = {
            "word": np.repeat(indices, word_lengths),
            "position": positions,
            "token": tokens,
            "following": next_tokens,
        }
        self._database.register("spelled", pa.table(columns))
        self._run(query, parameters)

    def _run(self, statement: str, parameters: dict | None = None) -> list[tuple]:
        return self._database.execute(statement, parameters).fetchall()

    def _scalar(self, query: str) -> int:
        return self._run(query)[0][0] or 0

    def _column(self, query: str, parameters: dict | None = None) -> pa.Array:
        return (
            self._database.sql(query, params=parameters)
            .to_arrow_table()
            .column(0)
            .combine_chunks()
        )


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    pre_tokenizer = _PreTokenizer(vocabulary.pattern, _find_newer_unicode_chars())
    return df.sparkSession.sparkContext.broadcast(
        (vocabulary.tokens, vocabulary.merges, pre_tokenizer)
    )


def encode_texts(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Tokenize each full text into a `token_ids` column. If `decode` is set, add the round-trip bytes as `decoded`.

    Special-token strings are encoded as ordinary text. A null or empty text has no tokens. Rows are encoded
    independently, so duplicate rows get identical results and an empty DataFrame stays empty. Existing columns with
    the same names as the output columns are replaced.
    """
    vocab_broadcast = _broadcast_vocabulary(df, vocabulary)

    def encode_partition(batches: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        with closing(_Codec(*vocab_broadcast.value)) as codec:
            for texts in chain.from_iterable(batches):
                ids = codec.encode(texts)
                yield [ids, codec.decode(ids)] if decode else [ids]

    schema = (
        "token_ids array<int>, decoded binary" if decode else "token_ids array<int>"
    )
    return with_partition_results(
        df, encode_partition, schema, text_or_empty(text_col), slice_bytes=_SLICE_BYTES
    )


def decode_tokens(
    rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a binary `decoded` column, which may contain partial UTF-8 characters.

    A null or empty list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    vocab_broadcast = _broadcast_vocabulary(rows, vocabulary)

    def decode_partition(batches: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        with closing(_Codec(*vocab_broadcast.value)) as codec:
            for ids in chain.from_iterable(batches):
                yield [codec.decode(ids)]

    ids = F.coalesce(
        named(ids_col).try_cast("array<int>"), F.array().cast("array<int>")
    )
    return with_partition_results(
        rows, decode_partition, "decoded binary", ids, slice_bytes=_SLICE_BYTES
    )
