import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm import bag_minhash, queries
from nightledger.llm.bag_minhash import (
    ShingleBags,
    compute_bag_signatures,
    build_shingle_bags,
)
from nightledger.llm.near_dedup import (
    SimilarityConfig,
    _filter_by_shingle_overlap,
    mark_near_duplicates,
)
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


def reference_clusters(texts):
    """Return the smallest index in each text's cluster, using exact pairwise weighted Jaccard similarity."""
    bags, inverted_index = [], defaultdict(list)
    for doc_index, words in enumerate(words_of(text.lower()) for text in texts):
        bags.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            )
        )
        for shingle, count in bags[-1].items():
            inverted_index[shingle].append((doc_index, count))
    overlaps = Counter()
    for postings in inverted_index.values():
        for (left, left_count), (right, right_count) in combinations(postings, 2):
            overlaps[left, right] += min(left_count, right_count)
    cluster_ids = np.arange(len(texts))
    sizes = [bag.total() for bag in bags]
    for (left, right), overlap in overlaps.items():
        if 5 * overlap >= 4 * (sizes[left] + sizes[right] - overlap):
            cluster_ids[np.isin(cluster_ids, cluster_ids[[left, right]])] = cluster_ids[
                [left, right]
            ].min()
    return cluster_ids.tolist()


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = str(rng.random())
    return " ".join(words)


@pytest.mark.parametrize("most", [1, 6, 5000])
def test_signature_match_rate_approximates_weighted_jaccard(most):
    random_weights = np.random.default_rng(most).integers(0, most + 1, (2, 30))
    doc_indices, shingles = np.nonzero(random_weights)
    bags = ShingleBags(
        doc_indices,
        shingles.astype(np.uint64),
        random_weights[doc_indices, shingles],
        random_weights.sum(axis=1),
    )
    left, right = compute_bag_signatures(bags, 20_000)
    similarity = random_weights.min(axis=0).sum() / random_weights.max(axis=0).sum()
    assert np.mean(left == right) == pytest.approx(similarity, abs=0.012)


def test_signature_is_independent_of_batch_and_horizon_margin(monkeypatch):
    texts = ["one", "", "a " * 500, generate_text(0, 300)]
    batched = compute_bag_signatures(build_shingle_bags(pa.array(texts), 5), 160)
    monkeypatch.setattr(bag_minhash, "_HORIZON_MARGIN", -4.0)
    unbatched = np.vstack(
        [
            compute_bag_signatures(build_shingle_bags(pa.array([text]), 5), 160)
            for text in texts
        ]
    )
    assert np.array_equal(batched, unbatched) and np.isinf(batched).any(
        axis=1
    ).tolist() == [False, True, False, False]


@pytest.mark.parametrize("labels", [(1, 1, 9, 5), (9, 9, 1, 5)])
def test_overlap_filter_keeps_matches_when_label_spans_partitions(spark, labels):
    words = generate_text(0, 116).split()
    texts = [
        *(" ".join(words[start : start + 100]) for start in (8, 0, 16)),
        generate_text(1, 100),
    ]
    rows = [
        (key, label, 96, text) for key, (label, text) in enumerate(zip(labels, texts))
    ]
    partitioned_rdd = spark.sparkContext.parallelize([rows[:1], rows[1:]], 2).flatMap(
        iter
    )
    candidates_df = spark.createDataFrame(
        partitioned_rdd, "key long, label long, size int, text string"
    )
    retained_keys = {
        row.key
        for row in _filter_by_shingle_overlap(
            candidates_df, sum(map(len, texts)), SimilarityConfig()
        ).collect()
    }
    similar_pairs = [
        (left, right)
        for left, right in combinations(range(len(texts)), 2)
        if labels[left] != labels[right]
        and reference_clusters([texts[left], texts[right]]) == [0, 0]
    ]
    assert similar_pairs == [(0, 2)]
    assert {0, 2} <= retained_keys and 3 not in retained_keys


def test_buckets_split_into_many_blocks_match_brute_force(spark):
    rng = random.Random(0)
    edited_copies = [
        apply_random_edits(generate_text(0, 150), rng.randint(2, 3), rng)
        for _ in range(120)
    ]
    boilerplate = [
        f"{generate_text(1, 100)} {generate_text(100 + n, rng.randint(8, 40))}"
        for n in range(60)
    ]
    chain = [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts = rng.sample(
        [*edited_copies, *boilerplate, *chain, *[generate_text(3, 30)] * 40], 258
    )
    rows = collect_checked_rows(
        mark_near_duplicates(
            make_documents_df(spark, texts), SimilarityConfig(block_documents=4)
        )
    )
    assert values(rows, "class_id") == reference_clusters(texts)


def test_duplicates_share_cluster_when_no_bucket_representative_matches(spark):
    page = generate_text(1, 200).split()
    # The excerpts are shorter, so they represent all of the page's buckets, but each is just below the similarity threshold.
    excerpts = [page[:start] + page[start + 42 :] for start in range(0, 159, 12)] * 10
    texts = [" ".join(words) for words in [*excerpts, *[page] * 4]]
    expected = reference_clusters(texts)
    assert expected[len(excerpts) :] == [len(excerpts)] * 4
    rows = collect_checked_rows(
        mark_near_duplicates(
            make_documents_df(spark, texts), SimilarityConfig(block_documents=1)
        )
    )
    assert values(rows, "class_id") == expected


def test_query_matches_brute_force(spark, data_dir):
    rows = collect_checked_rows(
        queries.near_dedup(spark, data_dir).join(
            load_table(spark, data_dir, "documents"), "doc_id"
        )
    )
    cluster_ids = [
        rows[doc_index]["doc_id"]
        for doc_index in reference_clusters(values(rows, "text"))
    ]
    expected = [
        (cluster_id, cluster_id == row["doc_id"])
        for cluster_id, row in zip(cluster_ids, rows)
    ]
    assert values(rows, "class_id", "kept") == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    words = generate_text(1, 104).split()
    edge_cases = [
        (0, None),
        (1, ""),
        (2, long_text),
        (3, long_text + " more"),
        (4, " ".join(words)),
        (5, " ".join(words[:84])),
        (6, " ".join(words[21:])),
        (7, "a b c d e " * 10),
        (8, "a b c d e " * 20),
        *[(9, "Two words")] * 2,
        (None, "two\nWORDS"),
    ]
    rows = collect_checked_rows(
        mark_near_duplicates(
            with_clashing_columns(table(spark, edge_cases), "kept", "class_id")
        )
    )
    assert values(rows, "class_id") == [0, 1, 2, 2, 4, 4, 6, 7, 8, 9, 9, 9]
    assert [row["doc_id"] for row in rows if row["kept"]] == [0, 1, 2, 4, 6, 7, 8, 9]
    assert collect_checked_rows(mark_near_duplicates(table(spark, []))) == []
