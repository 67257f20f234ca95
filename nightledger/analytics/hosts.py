"""Host analytics. There is no host table; host attributes are denormalised onto each clean listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.measures import round_cents, rounded_percent, sum_or_zero
from nightledger.operators.filters import drop_missing_values
from nightledger.operators.graph import connected_components
from nightledger.operators.grouping import count_by_key
from nightledger.operators.joins import salted_join
from nightledger.sources.scratch import written

_ATTRIBUTES = ("host_name", "host_is_superhost", "host_response_rate")


def host_directory(listings: DataFrame) -> DataFrame:
    """Return one row per host with the mode of each attribute. A `variant_count` above 1 means conflicting values."""
    dimensions = [*_ATTRIBUTES, "neighbourhood", "variant"]
    host_listings = drop_missing_values(listings, ["host_id"]).withColumn(
        "variant", F.struct(*_ATTRIBUTES)
    )
    # One row per host and dimension value; the other dimensions are null in that row.
    value_counts = host_listings.groupingSets(
        [["host_id", dim] for dim in dimensions], "host_id", *dimensions
    ).agg(F.count("*").alias("listings"), F.min("host_since").alias("host_since"))

    def most_frequent(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("listings", name)))[
            name
        ].alias(name)

    return value_counts.groupBy("host_id").agg(
        most_frequent("host_name"),
        F.min("host_since").alias("host_since"),
        most_frequent("host_is_superhost"),
        most_frequent("host_response_rate"),
        F.sum(F.when(F.col("variant").isNotNull(), F.col("listings"))).alias(
            "listing_count"
        ),
        F.count("neighbourhood").alias("neighbourhood_count"),
        F.count("variant").alias("variant_count"),
    )


def host_concentration(listings: DataFrame) -> DataFrame:
    """Compute the share of each neighbourhood's listings owned by multi-listing hosts and by its largest host.

    `concentration` is the Herfindahl index, the sum of the hosts' squared shares.
    """
    listing_counts = count_by_key(
        drop_missing_values(listings, ["host_id"]), ["neighbourhood", "host_id"], "held"
    )
    host_totals = listing_counts.groupBy("host_id").agg(
        F.sum("held").alias("held_anywhere")
    )
    host_listing_count = F.col("held")
    total = F.sum("held")
    return (
        salted_join(listing_counts, host_totals, ["host_id"])
        .groupBy("neighbourhood")
        .agg(
            total.alias("listing_count"),
            F.count("*").alias("host_count"),
            (
                sum_or_zero(F.when(F.col("held_anywhere") > 1, host_listing_count))
                / total
            ).alias("multi_listing_share"),
            F.min(F.struct(-host_listing_count, "host_id"))["host_id"].alias(
                "top_host_id"
            ),
            (F.max(host_listing_count) / total).alias("top_host_share"),
            (F.sum(host_listing_count**2) / total**2).alias("concentration"),
        )
    )


def host_monthly_revenue(facts: DataFrame) -> DataFrame:
    """Estimate monthly host occupancy and revenue from `listing_day_facts`, treating unavailable nights as booked."""
    is_blocked = ~F.col("available")
    price = F.col("nightly_price")
    by_listing = (
        drop_missing_values(facts, ["host_id", "available"])
        .groupBy("listing_id", "host_id", "month")
        .agg(
            F.count("*").alias("nights"),
            F.count_if(is_blocked).alias("blocked"),
            F.sum(F.when(is_blocked, price)).alias("revenue"),
            F.count_if(is_blocked & price.isNull()).alias("unpriced"),
        )
    )
    return by_listing.groupBy("host_id", "month").agg(
        F.count("*").alias("listing_count"),
        F.sum("nights").alias("nights"),
        F.sum("blocked").alias("blocked_nights"),
        rounded_percent(F.sum("blocked"), F.sum("nights")).alias("occupancy_pct"),
        round_cents(sum_or_zero("revenue")).alias("estimated_revenue"),
        F.sum("unpriced").alias("unpriced_nights"),
    )


def host_review_rings(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find hosts who reviewed each other and group them into rings (connected components of mutual reviews)."""
    listing_hosts = drop_missing_values(listings, ["host_id"]).select(
        "listing_id", "host_id"
    )
    listing_reviewers = drop_missing_values(reviews, ["reviewer_id"]).select(
        "listing_id", "reviewer_id"
    )
    reviewer = F.col("reviewer_id")
    host = F.col("host_id")
    host_reviews = salted_join(listing_reviewers, listing_hosts, ["listing_id"]).filter(
        reviewer != host
    )
    pairs = host_reviews.groupBy(
        F.least(reviewer, host).alias("low"), F.greatest(reviewer, host).alias("high")
    )
    mutual_edges = written(
        pairs.agg((F.min(reviewer) < F.max(reviewer)).alias("mutual"))
        .filter("mutual")
        .drop("mutual")
    )

    endpoints = mutual_edges.select(F.explode(F.array("low", "high")).alias("host_id"))
    degrees = count_by_key(endpoints, ["host_id"], "partner_count")
    components = connected_components(mutual_edges).toDF("host_id", "ring_id")
    rings = salted_join(
        components, count_by_key(components, ["ring_id"], "ring_size"), ["ring_id"]
    )
    return degrees.join(rings, "host_id")
