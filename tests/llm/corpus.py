"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.sources.local import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their own intermediate columns, and one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "_key",
    "_RESULTS",
    "_positions",
    "_copy",
    "row",
    "id",
    "name",
    "label",
    "value",
    "a.b",
)

ENGLISH_SYLLABLES = ("th", "he", "in", "er", "an", "wh", "ing", "ly", "sh", "ou")
GERMAN_SYLLABLES = ("sch", "ung", "keit", "ä", "ü", "pf", "ei", "zu", "ge", "ß")
CYRILLIC_SYLLABLES = ("ст", "но", "то", "на", "ен", "ов", "ни", "ра", "во", "ко")


def generate_text(
    seed: int, length: int, syllables: tuple[str, ...] = ENGLISH_SYLLABLES
) -> str:
    """Generate `length` random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(length)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of the leading columns; the remaining columns are null."""
    return create_local_dataframe(spark, list(rows), SCHEMA)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from texts, with sequential ids starting at 0."""
    return table(spark, enumerate(texts))


def with_clashing_columns(docs: DataFrame, *result_columns: str) -> DataFrame:
    """Add sentinel columns whose names collide with the operators' intermediate columns and `result_columns`."""
    return docs.withColumns(
        {name: F.lit("mine") for name in (*CLASHING_COLUMNS, *result_columns)}
    )


def collect_checked_rows(df: DataFrame) -> list[dict]:
    """Collect the rows sorted by `doc_id`, nulls last.

    Asserts that column names are unique and that any `CLASHING_COLUMNS` added by `with_clashing_columns` are unchanged.
    """
    assert len(df.columns) == len({name.lower() for name in df.columns})
    rows = sorted(
        df.toArrow().to_pylist(), key=lambda row: (row["doc_id"] is None, row["doc_id"])
    )
    if set(CLASHING_COLUMNS) & set(df.columns):
        assert all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)
    return rows


def values(rows: list[dict], *columns: str) -> list:
    """Return the values of one column, or a tuple per row if several columns are given."""
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]
