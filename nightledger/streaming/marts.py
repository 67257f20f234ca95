"""Data marts maintained incrementally from the topics.

Messages can arrive arbitrarily late and newer ones can supersede older ones, which rules out watermarks and
append-only aggregates. State is stored in ledgers instead. Each micro-batch appends its deltas and overwrites only
the mart partitions that contain affected groups. The ledger used to derive the deltas is always written last, so
retrying a batch after a failure produces the same deltas.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nightledger.functions.parsing import month_start
from nightledger.history.merges import get_partition_values
from nightledger.operators.filters import drop_missing_values
from nightledger.operators.grouping import count_by_key, sum_by_key
from nightledger.operators.joins import null_safe_join
from nightledger.operators.messages import SEND_ORDER
from nightledger.plans import gold
from nightledger.plans.entities import CALENDAR, LISTINGS, REVIEWS
from nightledger.plans.review_counts import (
    VERIFIED_COUNT_COLUMN,
    aggregate_with_reviews,
)
from nightledger.plans.silver import parse_messages
from nightledger.sources.scratch import written
from nightledger.sources.warehouse import GOLD, SILVER, Table, Warehouse
from nightledger.streaming.ledger import SHARD, WEIGHT, Ledger, shard_id, with_weight
from nightledger.streaming.runs import build_foreach_batch_writer

LIVE_PRICING = "live_neighbourhood_pricing"
LIVE_AVAILABILITY = "live_monthly_availability"
LIVE_HOST_REVIEWS = "live_host_review_counts"
LIVE_REVIEW_DEMAND = "live_review_demand"

# Marts without a date column are hash-partitioned by key into this many shards.
_MART_SHARDS = 16

_REVIEW_COLUMNS = ("review_id", "listing_id", "review_date")
_WINDOW_KEYS = ("neighbourhood", "window_start", "window_end", "year")


def _replace_groups(
    mart: Table,
    updates: DataFrame,
    affected: DataFrame,
    keys: Sequence[str],
    partition_by: str = SHARD,
) -> None:
    """Replace the affected groups with `updates`. Affected groups with no row in `updates` are deleted."""
    shard_cols: list[Column] = (
        [] if partition_by in keys else [shard_id(keys, _MART_SHARDS)]
    )
    rows = updates.select("*", *shard_cols)
    groups = affected.select(*keys, *shard_cols).distinct()
    partitions = []
    if mart.exists():
        partitions = get_partition_values(groups, partition_by)
        rows = null_safe_join(mart.read(partitions), groups, keys, "anti").unionByName(
            rows
        )
    mart.replace_partitions(rows, partition_by, partitions)


def neighbourhood_pricing(
    messages: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the pricing mart using the latest record for each listing."""
    listings = Ledger(warehouse.table(SILVER, "latest_listing_prices"), LISTINGS.key)
    prices = Ledger(
        warehouse.table(SILVER, "price_counts"), gold.PRICING_KEY, gold.PRICING_MEASURES
    )
    mart = warehouse.table(GOLD, LIVE_PRICING)

    def process_batch(batch: DataFrame, label: str) -> None:
        deltas = listings.replacements(batch)
        prices.post(gold.aggregate_by_price(deltas, weight=F.col(WEIGHT)), label)
        _replace_groups(
            mart,
            gold.build_pricing_from_counts(prices.matching(deltas)),
            deltas,
            gold.PRICING_KEY,
        )
        listings.post(deltas, label)

    columns = ("listing_id", *SEND_ORDER, *gold.PRICING_KEY, *gold.PRICING_MEAN_COLUMNS)
    events = parse_messages(messages, LISTINGS).select(*columns)
    return build_foreach_batch_writer(
        events, process_batch, listings.table, prices.table, mart
    )


def monthly_availability(
    messages: DataFrame, listings: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the monthly availability mart using the latest record for each listing and night.

    `listings` must already be cleaned. Each night is attributed to its listing's area when the message arrived.
    """
    keys = [*gold.AREA_KEY, "month"]
    areas = written(listings.select("listing_id", *gold.AREA_KEY))
    nights = Ledger(warehouse.table(SILVER, "latest_nights"), CALENDAR.key)
    totals = Ledger(
        warehouse.table(SILVER, "night_counts"), keys, gold.AVAILABILITY_MEASURES
    )
    mart = warehouse.table(GOLD, LIVE_AVAILABILITY)

    def process_batch(batch: DataFrame, label: str) -> None:
        deltas = nights.replacements(
            batch.join(areas, "listing_id").withColumn(
                "month", month_start("calendar_date")
            )
        )
        totals.post(
            deltas.groupBy(*keys).agg(*gold.availability_aggregates(F.col(WEIGHT))),
            label,
        )
        _replace_groups(
            mart,
            gold.build_availability_from_counts(totals.matching(deltas)),
            deltas,
            keys,
            "month",
        )
        nights.post(deltas, label)

    events = parse_messages(messages, CALENDAR).select(
        *CALENDAR.key, *SEND_ORDER, "available", "price"
    )
    return build_foreach_batch_writer(
        events, process_batch, nights.table, totals.table, mart
    )


def _host_review_counts(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    latest = reviews.groupBy("listing_id").agg(
        F.max("review_date").alias("latest_review")
    )
    measures = F.count("*").alias("total_listings"), F.max("latest_review").alias(
        "latest_review"
    )
    hosts = aggregate_with_reviews(
        listings.join(latest, "listing_id", "left"), reviews, ["host_id"], *measures
    )
    return hosts.select(
        "host_id", "total_listings", VERIFIED_COUNT_COLUMN, "latest_review"
    )


def host_review_counts(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain listing and verified review counts per host, regardless of arrival order across the two topics.

    A listing and its reviews are attributed to the host in the listing's latest message. Distinct counts are not
    additive, so they are recomputed for every host affected by a batch.
    """
    listing_hosts = Ledger(
        warehouse.table(SILVER, "latest_listing_hosts"), LISTINGS.key
    )
    host_listings = Ledger(warehouse.table(SILVER, "host_listings"), ["host_id"])
    reviews = Ledger(warehouse.table(SILVER, "listing_reviews"), LISTINGS.key)
    mart = warehouse.table(GOLD, LIVE_HOST_REVIEWS)

    def process_batch(batch: DataFrame, label: str) -> None:
        reviews.post(
            with_weight(
                drop_missing_values(batch, ["review_id"]).select(*_REVIEW_COLUMNS)
            ),
            label,
        )
        deltas = listing_hosts.replacements(
            batch.filter("review_id IS NULL").select(
                "listing_id", *SEND_ORDER, "host_id"
            )
        )
        host_listings.post(
            drop_missing_values(deltas, ["host_id"]).select(
                "host_id", "listing_id", WEIGHT
            ),
            label,
        )
        hosts = deltas.select("host_id").union(
            listing_hosts.matching(batch).select("host_id")
        )
        listings = written(host_listings.matching(hosts).drop(WEIGHT))
        _replace_groups(
            mart,
            _host_review_counts(listings, written(reviews.matching(listings))),
            hosts,
            ["host_id"],
        )
        listing_hosts.post(deltas, label)

    listing_events = parse_messages(messages, LISTINGS).select(
        "listing_id", *SEND_ORDER, "host_id"
    )
    events = listing_events.unionByName(
        parse_messages(messages, REVIEWS).select(*_REVIEW_COLUMNS),
        allowMissingColumns=True,
    )
    return build_foreach_batch_writer(
        events,
        process_batch,
        listing_hosts.table,
        host_listings.table,
        reviews.table,
        mart,
    )


def review_demand(
    messages: DataFrame, listings: DataFrame, warehouse: Warehouse, weeks: int = 4
) -> DataStreamWriter:
    """Count deduplicated reviews per neighbourhood in sliding windows of `weeks` weeks, starting every Monday."""
    seen = Ledger(warehouse.table(SILVER, "counted_reviews"), _REVIEW_COLUMNS)
    mart = warehouse.table(GOLD, LIVE_REVIEW_DEMAND)
    neighbourhoods = listings.select("listing_id", "neighbourhood")

    def assign_windows(reviews: DataFrame) -> DataFrame:
        weekly = count_by_key(
            reviews,
            ["listing_id", F.trunc("review_date", "week").alias("monday")],
            "review_count",
        )
        window_starts = F.explode(
            F.array(*[F.date_sub("monday", 7 * week) for week in range(weeks)])
        )
        windows = weekly.join(neighbourhoods, "listing_id").withColumn(
            "window_start", window_starts
        )
        start = F.col("window_start")
        windowed_counts = windows.withColumns(
            {"window_end": F.date_add(start, 7 * weeks), "year": F.year(start)}
        )
        return windowed_counts.select(*_WINDOW_KEYS, "review_count")

    def process_batch(batch: DataFrame, label: str) -> None:
        new_reviews = written(
            batch.distinct().join(seen.matching(batch), list(_REVIEW_COLUMNS), "anti")
        )
        if mart.label() != label:
            counts = assign_windows(new_reviews)
            if mart.exists():
                counts = mart.read(get_partition_values(counts, "year")).unionByName(
                    counts
                )
            mart.replace_partitions(
                sum_by_key(counts, _WINDOW_KEYS, "review_count"), "year", label=label
            )
        seen.post(with_weight(new_reviews), label)

    return build_foreach_batch_writer(
        parse_messages(messages, REVIEWS).select(*_REVIEW_COLUMNS),
        process_batch,
        seen.table,
        mart,
    )
