import math
import re
import zlib
from collections import Counter

import pytest

from nightledger.llm import queries
from nightledger.llm.language_id import MAX_LANGUAGES, fit_languages, identify_languages
from nightledger.sources.dataset import load_table
from tests.llm.corpus import (
    CYRILLIC_SYLLABLES,
    GERMAN_SYLLABLES,
    collect_checked_rows,
    make_documents_df,
    generate_text,
    table,
    values,
    with_clashing_columns,
)


def ngrams(text):
    normalized = re.sub(r"[^a-z\x80-\U0010ffff]+", " ", f" {text.lower()} ")
    return [
        normalized[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalized) - n + 1)
    ]


def test_posteriors_match_naive_bayes_without_hashing(spark):
    training_rows = [
        (0, "the cat", "en"),
        (1, "The hat!", "en"),
        (2, "der Hut", "de"),
        (3, "42", "de"),
        (4, "zz", None),
    ]
    counts = {
        "en": Counter(ngrams("the cat") + ngrams("The hat!")),
        "de": Counter(ngrams("der Hut")),
    }
    vocabulary = set(counts["en"] + counts["de"])

    def compute_joint_prob(text, language, prior):
        lang_counts = counts[language]
        return prior * math.prod(
            (lang_counts[ngram] + 1) / (lang_counts.total() + len(vocabulary))
            for ngram in ngrams(text)
            if ngram in vocabulary
        )

    texts = ["hat", "HUT, 7 e", "qq"]
    model = fit_languages(table(spark, training_rows), smoothing=1.0)
    for text, row in zip(
        texts,
        collect_checked_rows(
            identify_languages(make_documents_df(spark, texts), model)
        ),
    ):
        en_prob = compute_joint_prob(text, "en", 2 / 3)
        de_prob = compute_joint_prob(text, "de", 1 / 3)
        assert row["lang_pred"] == ("en" if en_prob > de_prob else "de")
        assert row["score"] == pytest.approx(
            max(en_prob, de_prob) / (en_prob + de_prob), rel=1e-5
        )


def test_held_out_accuracy(spark, data_dir):
    labels = load_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = collect_checked_rows(
        queries.language_id(spark, data_dir).join(labels, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
    assert all(
        row["familiarity"] > 0.99 for row in rows if row["lang_pred"] == row["lang"]
    )


def test_familiarity_is_zero_for_unknown_script_but_not_for_mixed_script(spark):
    model = fit_languages(
        table(
            spark,
            [
                (0, generate_text(0, 3000), "en"),
                (1, generate_text(1, 3000, GERMAN_SYLLABLES), "de"),
            ],
        )
    )
    cyrillic_text = generate_text(2, 200, CYRILLIC_SYLLABLES)
    texts = [
        cyrillic_text,
        "山川草木" * 50,
        f"{generate_text(3, 200)} {cyrillic_text}",
        "quick brown foxes jump over lazy dogs",
    ]
    rows = collect_checked_rows(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert values(rows, "familiarity") == pytest.approx([0, 0, 1, 1], abs=1e-6)


def test_handles_edge_cases(spark):
    training_rows = [
        (0, generate_text(0, 300), "en"),
        (None, generate_text(1, 300, GERMAN_SYLLABLES), "de"),
        (2, None, "fr"),
    ]
    model = fit_languages(table(spark, training_rows))
    mostly_german = (
        generate_text(2, 20_000) + " " + generate_text(3, 200_000, GERMAN_SYLLABLES)
    )
    edge_cases = [
        (0, None),
        (1, ""),
        (2, "12 + 3 😀"),
        (3, mostly_german),
        (4, "thing"),
        (4, "thing"),
        (None, "schung"),
    ]
    rows = collect_checked_rows(
        identify_languages(
            with_clashing_columns(table(spark, edge_cases), "Score", "lang_pred"), model
        )
    )
    assert model.languages == ("de", "en")
    assert values(rows, "lang_pred") == ["und", "und", "und", "de", "en", "en", "de"]
    assert values(rows, "score")[:4] == [0, 0, 0, 1] and rows[4] == rows[5]
    assert collect_checked_rows(identify_languages(table(spark, []), model)) == []


def test_breaks_ties_by_language_sort_order(spark):
    docs = table(spark, [(0, "same", "b"), (1, "same", "a")])
    assert (
        values(
            collect_checked_rows(identify_languages(docs, fit_languages(docs))),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )


def test_predicts_undetermined_with_empty_training_set(spark):
    rows = collect_checked_rows(
        identify_languages(
            make_documents_df(spark, ["text"]), fit_languages(table(spark, []))
        )
    )
    assert values(rows, "lang_pred", "score") == [("und", 0.0)]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_languages(
            table(spark, [(n, "text", str(n)) for n in range(MAX_LANGUAGES + 1)])
        )
