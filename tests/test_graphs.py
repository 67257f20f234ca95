"""Test connected components, PageRank and the queries built on them against brute-force references."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from nightledger.analytics.queries import guest_flow_rank, host_review_rings
from nightledger.operators.graph import connected_components, page_rank
from nightledger.plans.entities import LISTINGS, REVIEWS
from nightledger.sources.local import create_local_dataframe
from tests import brute_force
from tests.builders import write_bronze_tables, make_listing, make_review
from tests.support import collect_sorted


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    hub_edges = [(2**62, node) for node in range(1000, 1200)]
    random_edges = [tuple(rng.sample(range(-150, 0), 2)) for _ in range(90)]
    edges = chain_edges + hub_edges + random_edges * 2
    components_df = connected_components(
        create_local_dataframe(
            spark, [*edges, (5000, 5000)], "first bigint, second bigint"
        )
    )
    assert collect_sorted(components_df) == sorted(
        brute_force.components(edges).items()
    )


def test_connected_components_are_unchanged_when_hubs_are_salted(spark, salting):
    edges = [(hub, node) for hub in (50, 999) for node in range(100) if node != hub] + [
        (2000, 2001)
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "first bigint, second bigint")
    )
    assert collect_sorted(components_df) == sorted(
        brute_force.components(edges).items()
    )


def test_page_rank_raises_when_it_cannot_converge(spark):
    edges_df = create_local_dataframe(
        spark, [], "source bigint, target bigint, weight bigint"
    )
    with pytest.raises(ArithmeticError, match="stopped falling"):
        page_rank(spark.range(2).toDF("node"), edges_df, tolerance=-1)


def test_graph_without_edges_has_no_components(spark):
    assert (
        collect_sorted(
            connected_components(
                create_local_dataframe(spark, [], "first bigint, second bigint")
            )
        )
        == []
    )


def test_page_rank_with_split_hub_cycle_and_dangling_nodes(spark):
    rng = random.Random(4)
    nodes = list(range(80))
    weights = {(0, target): rng.randint(1, 9) for target in range(1, 50)}
    weights |= {(source, rng.randrange(50)): 2 for source in range(1, 40)}
    weights |= dict.fromkeys(pairwise([*range(60, 75), 60]), 1)
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = page_rank(
        create_local_dataframe(spark, [(node,) for node in nodes], "node bigint"),
        create_local_dataframe(
            spark, edges, "source bigint, target bigint, weight bigint"
        ),
        rows_per_part=8,
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.page_rank(nodes, weights), rel=1e-6
    )


def test_guest_flow_rank_links_consecutive_reviews_of_known_listings(spark, tmp_path):
    rng = random.Random(5)
    listing_ids = list(range(1, 13))
    stays = [
        (
            rng.choice([1, 1, 2, 3, 4, None]),
            f"2025-01-{rng.randint(10, 15)}",
            review_id,
            listing_id,
        )
        for review_id, listing_id in enumerate(
            rng.choices([*listing_ids[:-1], 99], k=90)
        )
    ]
    valid_stays = sorted(
        stay for stay in stays if stay[0] is not None and stay[3] in listing_ids
    )
    transitions = Counter(
        (prev[3], curr[3])
        for prev, curr in pairwise(valid_stays)
        if prev[0] == curr[0] and prev[3] != curr[3]
    )
    reviews = [
        make_review(listing_id, review_id, review_date, reviewer_id)
        for reviewer_id, review_date, review_id, listing_id in stays * 2
    ]
    bronze_dir = write_bronze_tables(
        spark,
        tmp_path,
        {
            LISTINGS: [make_listing(listing_id) for listing_id in listing_ids * 2],
            REVIEWS: reviews,
        },
    )

    rows = guest_flow_rank(spark, bronze_dir).collect()

    outgoing_counts, incoming_counts = (
        Counter(endpoints) for endpoints in zip(*transitions.elements())
    )
    assert sorted(row[:3] for row in rows) == [
        (listing_id, incoming_counts[listing_id], outgoing_counts[listing_id])
        for listing_id in listing_ids
    ]
    scores = {row.listing_id: row.score for row in rows}
    assert scores == pytest.approx(
        brute_force.page_rank(listing_ids, transitions), rel=1e-6
    )


def test_only_mutual_reviews_link_hosts_into_rings(spark, tmp_path):
    listings = [
        make_listing(100 + host_id, host_id=host_id) for host_id in range(1, 7)
    ] + [make_listing(107, host_id=None)]
    reviewer_host_pairs = [
        (1, 2),
        (2, 1),
        (2, 1),
        (2, 3),
        (3, 2),
        (3, 4),
        (5, 5),
        (6, 7),
        (7, 6),
        (None, 1),
    ]
    reviews = [
        make_review(100 + host_id, review_id, reviewer_id=reviewer_id)
        for review_id, (reviewer_id, host_id) in enumerate(reviewer_host_pairs)
    ]
    rings_df = host_review_rings(
        spark,
        write_bronze_tables(spark, tmp_path, {LISTINGS: listings, REVIEWS: reviews}),
    )
    assert collect_sorted(rings_df) == [(1, 1, 1, 3), (2, 2, 1, 3), (3, 1, 1, 3)]
