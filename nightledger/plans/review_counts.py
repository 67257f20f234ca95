"""Count distinct reviews per group of listings without a fan-out join between reviews and groups.

Nearly every review id belongs to one listing, so a group's count is the sum of its per-listing counts. Only ids
shared by multiple listings can be double-counted, so the correction considers only those ids and is computed
once for each distinct set of listings that shares an id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.filters import drop_missing_values
from nightledger.operators.grouping import count_by_key, keep_max_row_per_key
from nightledger.operators.joins import null_safe_join, salted_join
from nightledger.sources.scratch import written

VERIFIED_COUNT_COLUMN = "review_count_verified"


def aggregate_with_reviews(
    group_listings: DataFrame,
    reviews: DataFrame,
    keys: Sequence[str],
    *measures: Column
) -> DataFrame:
    """Aggregate `measures` per group and add the count of distinct review ids as `VERIFIED_COUNT_COLUMN`.

    `group_listings` must be unique on `listing_id` and `keys`. The measures aggregate those rows and may reference
    `review_rows`, the listing's row count in `reviews` (null if it has none).
    """
    listing_counts, shared_reviews = _count_reviews_per_listing(reviews)
    with_counts = group_listings.join(listing_counts, "listing_id", "left")
    group_totals = with_counts.groupBy(*keys).agg(
        *measures, F.zeroifnull(F.sum("review_ids")).alias(VERIFIED_COUNT_COLUMN)
    )
    if shared_reviews is None:
        return group_totals
    with_overcounts = null_safe_join(
        group_totals,
        _compute_overcounts(
            group_listings.select("listing_id", *keys), shared_reviews, keys
        ),
        keys,
        "left",
    )
    return with_overcounts.withColumn(
        VERIFIED_COUNT_COLUMN, F.col(VERIFIED_COUNT_COLUMN) - F.zeroifnull("surplus")
    ).drop("surplus")


def _count_reviews_per_listing(
    reviews: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return `review_rows` and `review_ids` per listing, and the review-listing pairs for shared ids (or None)."""
    min_listing_id = F.min("listing_id")
    max_listing_id = F.max("listing_id")
    per_review = reviews.groupBy("review_id").agg(
        min_listing_id.alias("listing_id"),
        F.when(min_listing_id < max_listing_id, F.col("review_id")).alias("shared_id"),
        F.count("*").alias("review_rows"),
        F.lit(1).alias("review_ids"),
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("review_rows", "review_ids")]
    partial_counts = written(
        per_review.groupBy("listing_id", "shared_id").agg(*sum_aggs)
    )
    unshared_counts = partial_counts.filter(F.col("shared_id").isNull()).drop(
        "shared_id"
    )
    shared_ids = drop_missing_values(partial_counts, ["shared_id"]).select(
        F.col("shared_id").alias("review_id")
    )
    if shared_ids.isEmpty():
        return unshared_counts, None

    shared_reviews = salted_join(
        reviews.select("review_id", "listing_id"),
        written(shared_ids),
        ["review_id"],
        "semi",
    )
    shared_counts = written(
        count_by_key(shared_reviews, ["review_id", "listing_id"], "review_rows")
    )
    combined_counts = unshared_counts.unionByName(
        shared_counts.select("listing_id", "review_rows", F.lit(1).alias("review_ids"))
    )
    return written(
        combined_counts.groupBy("listing_id").agg(*sum_aggs)
    ), shared_counts.drop("review_rows")


def _group_by_listing_set(shared_reviews: DataFrame) -> DataFrame:
    """Return the members of each distinct listing set, with a representative `review_id` and its id count as `ids`."""
    # Fingerprint each set with two hash sums to avoid collecting an unbounded number of listings per review id.
    hash_sums = [
        F.sum(F.xxhash64("listing_id", F.lit(seed)).cast("decimal(20,0)"))
        for seed in range(2)
    ]
    fingerprints = shared_reviews.groupBy("review_id").agg(
        F.array(*hash_sums).alias("listings")
    )
    listing_sets = fingerprints.groupBy("listings").agg(
        F.min("review_id").alias("review_id"), F.count("*").alias("ids")
    )
    return written(
        shared_reviews.join(written(listing_sets.drop("listings")), "review_id")
    )


def _compute_overcounts(
    group_listings: DataFrame, shared_reviews: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each group's `surplus`: the sum of its per-listing shared id counts minus its distinct shared ids.

    A group's anchor is its listing that belongs to the most sets. The anchor is counted in full, and the other
    listings are checked against it. This avoids a join fan-out when one listing is a hot key in both inputs.
    """
    listing_sets = _group_by_listing_set(shared_reviews)
    with_set_counts = written(
        salted_join(
            group_listings,
            count_by_key(listing_sets, ["listing_id"], "set_count"),
            ["listing_id"],
        )
    )
    anchors = keep_max_row_per_key(with_set_counts, keys, by=["set_count"]).select(
        *keys, F.col("listing_id").alias("anchor")
    )
    non_anchors = salted_join(with_set_counts, anchors, keys).filter(
        F.col("listing_id") != F.col("anchor")
    )
    non_anchor_sets = written(
        salted_join(listing_sets, non_anchors, ["listing_id"]).select(
            *keys, "review_id", "ids", "anchor"
        )
    )

    anchor_lookup = listing_sets.select(
        "review_id", F.col("listing_id").alias("anchor"), F.lit(1).alias("at_anchor")
    )
    with_anchor_flag = salted_join(
        non_anchor_sets, anchor_lookup, ["review_id", "anchor"], "left"
    )
    per_set = count_by_key(
        with_anchor_flag, [*keys, "review_id", "ids", "at_anchor"], "mentions"
    )
    overcount = (F.col("mentions") + F.zeroifnull("at_anchor") - 1) * F.col("ids")
    return per_set.groupBy(*keys).agg(F.sum(overcount).alias("surplus"))
