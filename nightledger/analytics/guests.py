"""Guest analytics. Guests are identified by `reviewer_id` in the clean reviews table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.measures import rounded_percent
from nightledger.operators.filters import drop_missing_values
from nightledger.operators.graph import page_rank
from nightledger.operators.grouping import count_by_key
from nightledger.operators.joins import salted_join
from nightledger.operators.ordered import with_previous_row
from nightledger.sources.scratch import written

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def guest_cohorts(reviews: DataFrame) -> DataFrame:
    """Compute yearly guest retention, with cohorts defined by the year of each guest's first review."""
    guest_reviews = drop_missing_values(reviews, ["reviewer_id"])
    guest_years = count_by_key(
        guest_reviews, ["reviewer_id", F.year("review_date").alias("year")]
    )
    # Both windows have at most one row per year in each partition.
    with_cohort = guest_years.withColumn(
        "cohort_year", F.min("year").over(Window.partitionBy("reviewer_id"))
    )
    cohorts = with_cohort.groupBy(
        "cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since")
    ).agg(F.count("*").alias("active_guests"), F.sum("row_count").alias("review_count"))
    cohort_size = F.first("active_guests").over(
        Window.partitionBy("cohort_year").orderBy("years_since")
    )
    return cohorts.withColumn(
        "retention_pct", rounded_percent(F.col("active_guests"), cohort_size)
    )


def guest_transitions(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count (as `weight`) how often a guest reviewed listing `source` and next a different listing, `target`."""
    stays = drop_missing_values(reviews, ["reviewer_id"]).select(
        "reviewer_id", "review_date", "review_id", "listing_id"
    )
    matched_stays = salted_join(
        stays, listings.select("listing_id"), ["listing_id"], "semi"
    )
    with_previous = with_previous_row(
        matched_stays, ["reviewer_id"], ["review_date", "review_id"], ["listing_id"]
    )
    edges = with_previous.select(
        F.col("previous.listing_id").alias("source"),
        F.col("listing_id").alias("target"),
    )
    return count_by_key(
        edges.filter(F.col("source") != F.col("target")), ["source", "target"], "weight"
    )


def guest_flow_rank(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Score how strongly each listing attracts returning guests, using PageRank over `guest_transitions`."""
    transitions = written(guest_transitions(listings, reviews))
    scores = page_rank(
        listings.select(F.col("listing_id").alias("node")), transitions
    ).toDF("listing_id", "score")
    for endpoint_col, output_col in (("target", "moves_in"), ("source", "moves_out")):
        totals = transitions.groupBy(F.col(endpoint_col).alias("listing_id")).agg(
            F.sum("weight").alias(output_col)
        )
        scores = scores.join(totals, "listing_id", "left").fillna({output_col: 0})
    return scores.select("listing_id", "moves_in", "moves_out", "score")


def guest_sketches(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the review count and a mergeable HLL sketch of distinct guests per non-null neighbourhood and year."""
    stays = drop_missing_values(reviews, ["reviewer_id"]).select(
        "listing_id", "review_id", "reviewer_id", "review_date"
    )
    neighbourhood_lookup = drop_missing_values(listings, ["neighbourhood"]).select(
        "listing_id", "neighbourhood"
    )
    joined = salted_join(stays, neighbourhood_lookup, ["listing_id"])
    grouped = joined.groupBy(
        "neighbourhood", F.year("review_date").alias("review_year")
    )
    return grouped.agg(
        F.count("*").alias("review_count"),
        F.hll_sketch_agg("reviewer_id", _HLL_LG_CONFIG_K).alias("guests"),
    )


def approx_distinct_guests(sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests from `guest_sketches`. A null neighbourhood or year marks that dimension's total."""
    return sketches.cube("neighbourhood", "review_year").agg(
        F.sum("review_count").alias("review_count"),
        F.hll_sketch_estimate(F.hll_union_agg("guests")).alias("guest_estimate"),
    )
