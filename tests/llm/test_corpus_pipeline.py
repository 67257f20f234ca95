import pytest

import corpus_pipeline
from nightledger.sources.scratch import written
from nightledger.sources.warehouse import Warehouse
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

RESULT_COLUMNS = (
    "score",
    "familiarity",
    "kept",
    "keep_id",
    "class_id",
    "size",
    "copies",
)


def test_each_stage_handles_edge_cases(spark):
    long_text = generate_text(0, 6000)
    edge_cases = [
        (0, None, "en", "a"),
        (1, "", None, "a"),
        (2, "12 34", "de", "a"),
        (3, long_text, "en", "a"),
        (4, long_text, "en", "a"),
        (5, long_text + " more", None, "a"),
        *[(6, generate_text(1, 100, GERMAN_SYLLABLES), "de", "b")] * 2,
        (None, generate_text(2, 100), "en", None),
    ]
    docs = with_clashing_columns(table(spark, edge_cases), *RESULT_COLUMNS)
    input_columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, "unused"))
        rows = collect_checked_rows(docs)
        assert docs.columns == input_columns and set(values(rows, *RESULT_COLUMNS)) == {
            ("mine",) * len(RESULT_COLUMNS)
        }
        ids_by_stage.append(values(rows, "doc_id"))
    assert ids_by_stage == [
        [3, 4, 5, 6, 6, None],
        [4, 5, 6, None],
        [4, 6, None],
        [4, 6, 6, 6, None, None, None],
    ]

    rows = collect_checked_rows(corpus_pipeline.tokenize(spark, docs, "unused"))
    assert values(rows, "doc_id") == ids_by_stage[-1]
    assert all(
        row["decodes_exactly"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_null_and_empty_texts_without_labels_or_sources(spark, name, stage):
    expected_ids = {"language_id": [2], "exact_dedup": [1, 2]}.get(name, [0, 1, 2])
    assert (
        values(
            collect_checked_rows(
                stage(spark, make_documents_df(spark, [None, "", "word"]), "unused")
            ),
            "doc_id",
        )
        == expected_ids
    )


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result.columns and result.isEmpty()


def test_filters_out_text_in_unknown_script(spark):
    rows = [
        (0, generate_text(0, 300), "en"),
        (1, generate_text(1, 300, CYRILLIC_SYLLABLES), None),
        (2, generate_text(2, 300), None),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, table(spark, rows), "unused"
    )
    assert values(collect_checked_rows(filtered_df), "doc_id") == [0, 2]


def test_failed_build_resumes_from_first_incomplete_stage(spark, tmp_path, monkeypatch):
    def run_build(dataset, last_stage_filter):
        stages = [
            ("first", lambda spark, docs, data_dir: docs.filter("doc_id > 0")),
            ("last", lambda spark, docs, data_dir: docs.filter(last_stage_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        return [
            tuple(row)
            for row in corpus_pipeline.build_corpus(
                spark, str(tmp_path / dataset), warehouse
            ).collect()
        ]

    for dataset, texts in {"old": "abc", "new": "abcde"}.items():
        make_documents_df(spark, texts).write.parquet(
            str(tmp_path / dataset / "documents.parquet")
        )
    with pytest.raises(Exception, match="power cut"):
        run_build("old", "raise_error('power cut') IS NULL")
    assert run_build("old", "doc_id > 1") == [("first", 2, True), ("last", 1, False)]
    assert run_build("old", "doc_id > 1") == [("first", 2, True), ("last", 1, True)]
    assert run_build("new", "doc_id > 1") == [("first", 4, False), ("last", 3, False)]
