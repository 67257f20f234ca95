"""Price distributions and correlated factors. Inputs are clean tables unless suffixed with `_raw`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.measures import (
    partial_mean_aggs,
    merge_partial_means,
    round_cents,
    sum_or_zero,
)
from nightledger.functions.parsing import AMOUNT_TYPE, cast_id, month_start
from nightledger.functions.payloads import json_strings
from nightledger.operators.filters import (
    has_plausible_price,
    filter_positive_price,
    drop_missing_values,
)
from nightledger.operators.grouping import count_by_key, sum_by_key
from nightledger.operators.joins import salted_join
from nightledger.operators.quantiles import FREQUENCY, quantile, rank_values
from nightledger.sources.scratch import written

PRICE_FACTORS = (
    "accommodates",
    "bedrooms",
    "beds",
    "minimum_nights",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_location",
    "host_response_rate",
)

# Friday and Saturday nights in `weekday` numbering (Monday = 0).
_WEEKEND_DAYS = (4, 5)


def pricing_rollup(listings: DataFrame) -> DataFrame:
    """Compute mean and exact quartile prices at market, group and neighbourhood level, by room type and overall."""
    group, neighbourhood, room_type = dimensions = (
        "neighbourhood_group",
        "neighbourhood",
        "room_type",
    )
    area_groupings = ([], [group], [group, neighbourhood])
    groupings = [
        [*area_cols, *room_cols, "price"]
        for area_cols in area_groupings
        for room_cols in ([], [room_type])
    ]
    area_level = F.when(F.grouping(group) == 1, "market").when(
        F.grouping(neighbourhood) == 1, "group"
    )
    prices = (
        filter_positive_price(listings)
        .withColumn("amount", F.col("price"))
        .groupingSets(groupings, *dimensions, "price")
    )
    prices = prices.agg(
        area_level.otherwise("neighbourhood").alias("area_level"),
        (F.grouping(room_type) == 1).alias("all_room_types"),
        F.count("*").alias(FREQUENCY),
        *partial_mean_aggs("amount"),
    )
    keys = ["area_level", "all_room_types", *dimensions]
    return (
        rank_values(prices, keys, "price")
        .groupBy(*keys)
        .agg(
            F.sum(FREQUENCY).alias("listing_count"),
            merge_partial_means("amount").alias("avg_price"),
            round_cents(quantile("price", 0.25)).alias("p25_price"),
            round_cents(quantile("price", 0.5)).alias("median_price"),
            round_cents(quantile("price", 0.75)).alias("p75_price"),
        )
    )


def price_factor_correlations(
    listings: DataFrame, factors: Sequence[str] = PRICE_FACTORS
) -> DataFrame:
    """Compute the Spearman correlation of price with each factor per room type. Ranks are robust to price outliers."""
    keys = ["room_type", "factor"]
    pair_cols = ("price", "value")
    priced = drop_missing_values(filter_positive_price(listings), ["room_type"])
    values = [F.col(factor).cast(AMOUNT_TYPE).alias(factor) for factor in factors]
    unpivoted = priced.select("room_type", "price", *values).unpivot(
        ["room_type", "price"], None, "factor", "value"
    )
    # Null values get zero frequency, but their rows are kept so that the factor still appears in the result.
    pair_counts = written(
        unpivoted.groupBy(*keys, *pair_cols).agg(F.count("value").alias(FREQUENCY))
    )

    ranked = pair_counts
    for col in pair_cols:
        # Centred rank: 2 * (average rank of tied values - middle rank), an integer that sums to zero over the group.
        centred_rank = (
            2 * F.col("total_before") + F.col(FREQUENCY) - F.col("group_total")
        ).cast("double")
        ranks = rank_values(sum_by_key(pair_counts, [*keys, col], FREQUENCY), keys, col)
        ranked = written(
            salted_join(
                ranked,
                ranks.select(*keys, col, centred_rank.alias(f"{col}_rank")),
                [*keys, col],
            )
        )

    def sum_rank_products(left_col: str, right_col: str) -> Column:
        return F.sum(
            F.col(FREQUENCY) * F.col(f"{left_col}_rank") * F.col(f"{right_col}_rank")
        )

    correlation = F.try_divide(
        sum_rank_products(*pair_cols),
        F.sqrt(
            sum_rank_products("price", "price") * sum_rank_products("value", "value")
        ),
    )
    return ranked.groupBy(*keys).agg(
        sum_or_zero(FREQUENCY).alias("pair_count"),
        F.round(correlation, 9).alias("rank_correlation"),
    )


def listing_amenities(listings_raw: DataFrame) -> DataFrame:
    """Return the distinct pairs of `listing_id` and lower-cased `amenity` across all raw listing rows."""
    exploded = listings_raw.select(
        cast_id.or_null(F.col("id")).alias("listing_id"),
        json_strings(F.col("amenities")).alias("names"),
    ).select("listing_id", F.explode_outer("names").alias("name"))
    amenities = exploded.select("listing_id", F.lower(F.trim("name")).alias("amenity"))
    return drop_missing_values(amenities, ["listing_id"], ["amenity"]).distinct()


def amenity_price_premium(listings: DataFrame, amenities: DataFrame) -> DataFrame:
    """Compute each amenity's geometric mean price ratio against listings of the same neighbourhood and room type."""
    segment_keys = ["neighbourhood", "room_type"]
    log_price = F.log("price").alias("log_price")
    priced = written(
        listings.filter(has_plausible_price()).select(
            "listing_id", *segment_keys, log_price
        )
    )
    segment_means = priced.groupBy(*segment_keys).agg(
        F.avg("log_price").alias("peer_log_price")
    )
    premium = (F.col("log_price") - F.col("peer_log_price")).alias("premium")
    premiums = salted_join(priced, segment_means, segment_keys).select(
        "listing_id", premium
    )
    return (
        amenities.join(premiums, "listing_id")
        .groupBy("amenity")
        .agg(
            F.count("*").alias("listing_count"),
            F.exp(F.avg("premium")).alias("price_ratio"),
        )
    )


def price_seasonality(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute median and relative prices by neighbourhood, month and weekend flag.

    `relative_price` is the mean ratio of each nightly price to its listing's mean price.
    """
    is_weekend = F.weekday("calendar_date").isin(*_WEEKEND_DAYS)
    period_cols = [
        month_start("calendar_date").alias("month"),
        is_weekend.alias("is_weekend"),
    ]
    nights = F.col(FREQUENCY)
    price_sum = F.col("price").cast("double") * F.col(FREQUENCY)
    # A listing has at most one row per date, which bounds the window partition size.
    window = Window.partitionBy("listing_id")
    rates = count_by_key(
        filter_positive_price(calendar),
        ["listing_id", *period_cols, "price"],
        FREQUENCY,
    )
    rates = rates.withColumn(
        "relative",
        price_sum * F.sum(nights).over(window) / F.sum(price_sum).over(window),
    )

    keys = ["neighbourhood", "month", "is_weekend"]
    joined = rates.join(listings.select("listing_id", "neighbourhood"), "listing_id")
    prices = joined.groupBy(*keys, "price").agg(
        F.sum(nights).alias(FREQUENCY), F.sum("relative").alias("relative")
    )
    return (
        rank_values(prices, keys, "price")
        .groupBy(*keys)
        .agg(
            F.sum(nights).alias("nights"),
            round_cents(quantile("price", 0.5)).alias("median_price"),
            (F.sum("relative") / F.sum(nights)).alias("relative_price"),
        )
    )


def approx_price_quantiles(
    calendar: DataFrame, listings: DataFrame, sketch_size: int = 1_500
) -> DataFrame:
    """Estimate p10, p50 and p90 nightly prices per neighbourhood and month using mergeable KLL sketches.

    The sketches store prices as integer millionths, so each estimate is an actual price from its group. At the
    default sketch size, the rank error is at most about 0.2%.
    """
    quantiles = {"p10_price": 0.1, "p50_price": 0.5, "p90_price": 0.9}
    sketch = F.kll_sketch_agg_bigint(
        (F.col("price") * 10**6).cast("bigint"), sketch_size
    )
    price_micros = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(quantiles.values()))
    )
    estimates = F.transform(
        price_micros,
        lambda value: (value.cast("decimal(18,0)") / 10**6).cast("decimal(18,6)"),
    )
    nights = filter_positive_price(calendar).join(
        listings.select("listing_id", "neighbourhood"), "listing_id"
    )
    return nights.groupBy(
        "neighbourhood", month_start("calendar_date").alias("month")
    ).agg(
        F.count("*").alias("nights"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )
