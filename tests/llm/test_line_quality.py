from itertools import product

import numpy as np
import pytest

from nightledger.llm import queries
from nightledger.llm.chain_crf import ChainCrf
from nightledger.llm.line_quality import fit_line_quality, score_quality
from nightledger.sources.dataset import load_table
from nightledger.sources.local import create_local_dataframe
from tests.llm.corpus import (
    collect_checked_rows,
    make_documents_df,
    generate_text,
    table,
    values,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_clean_text(seed, n_lines=4):
    return "\n".join(
        generate_text(seed * 1000 + line_no, 12).capitalize() + "."
        for line_no in range(n_lines)
    )


def make_noisy_text(seed, n_lines=4):
    # Synthetic text, deliberately corrupted.
    return make_clean_text(seed, n_lines).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark,
        [make_clean_text(n) if n % 2 else make_noisy_text(n) for n in range(60)]
        + [None, make_clean_text(61), make_clean_text(62)],
    )
    invalid_labels = [(None, 1), (61, None), (62, 0), (62, 1), (999, 0)]
    labels = create_local_dataframe(
        spark, [(n, n % 2) for n in (*range(61), 1)] + invalid_labels, LABELS_SCHEMA
    )
    return fit_line_quality(with_clashing_columns(docs.union(docs), "quality"), labels)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8, 3))
    lengths = np.array([4, 0, 1, 3])
    params = rng.normal(size=4)
    label_sequences = np.array(list(product((0, 1), repeat=8)))
    n_transitions = np.abs(np.diff(label_sequences))[:, [0, 1, 2, 5, 6]].sum(axis=1)
    sufficient_stats = np.column_stack([label_sequences @ features, -n_transitions])
    probs = np.exp(sufficient_stats @ params) / np.exp(sufficient_stats @ params).sum()

    crf = ChainCrf(params[:3], params[3])
    loss, gradient = crf.loss(features, lengths, label_sequences[77])
    assert crf.marginals(features, lengths) == pytest.approx(probs @ label_sequences)
    assert loss == pytest.approx(-np.log(probs[77]))
    assert gradient == pytest.approx(probs @ sufficient_stats - sufficient_stats[77])


def test_scores_each_line_and_weights_by_length(spark, model):
    text = "\n".join([make_clean_text(100, 3), " ", make_noisy_text(101, 5)])
    (row,) = collect_checked_rows(
        score_quality(make_documents_df(spark, [text]), model)
    )
    assert [score > 0.5 for score in row["line_scores"]] == [True] * 3 + [False] * 5
    lengths = [len(line) for line in text.split("\n") if line.strip()]
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=lengths)
    )


def test_held_out_accuracy(spark, large_data_dir):
    scored_df = queries.quality_classifier(spark, large_data_dir).filter("held_out")
    rows = collect_checked_rows(
        scored_df.join(load_table(spark, large_data_dir, "labels"), "doc_id")
    )
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label for row in rows if row["quality"] == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_handles_edge_cases(spark, model):
    long_text = make_clean_text(1, 500) + "\n" + make_noisy_text(2, 9500)
    edge_cases = [
        (0, None),
        (1, ""),
        (2, " \n\t"),
        (3, long_text),
        (4, make_clean_text(3)),
        (4, make_clean_text(3)),
        (None, make_clean_text(3)),
    ]
    scores = values(
        collect_checked_rows(
            score_quality(
                with_clashing_columns(table(spark, edge_cases), "score"), model
            )
        ),
        "score",
    )
    assert scores[:3] == [0, 0, 0] and 0.02 < scores[3] < 0.1
    assert scores[4] == scores[5] == scores[6] > 0.9
    assert collect_checked_rows(score_quality(table(spark, []), model)) == []


@pytest.mark.parametrize(
    "texts, bound", [([], {}), ([make_clean_text(0)], {"max_lines": 3})]
)
def test_score_is_neutral_with_empty_training_sample(spark, texts, bound):
    untrained_model = fit_line_quality(
        make_documents_df(spark, texts),
        create_local_dataframe(spark, [(0, 1)], LABELS_SCHEMA),
        **bound
    )
    assert values(
        collect_checked_rows(
            score_quality(
                make_documents_df(spark, [make_clean_text(0)]), untrained_model
            )
        ),
        "score",
    ) == [0.5]
