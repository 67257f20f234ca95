"""Geospatial analyses of clean listings, independent of neighbourhood boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.geo import to_cartesian
from nightledger.functions.parsing import AMOUNT_TYPE
from nightledger.operators.filters import filter_positive_price, drop_missing_values
from nightledger.operators.joins import salted_join
from nightledger.operators.spatial import cluster_by_density, find_nearest_neighbours
from nightledger.sources.scratch import written


def _build_listing_points(listings: DataFrame, *extra_cols: str) -> DataFrame:
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    valid_listings = listings.filter(
        latitude.between(-90, 90) & longitude.between(-180, 180)
    )
    point_cols = F.col("listing_id").alias("id"), to_cartesian(
        latitude, longitude
    ).alias("position")
    return written(valid_listings.select(*point_cols, *extra_cols))


def nearby_comparables(
    listings: DataFrame, count: int = 5, radius_m: int = 250
) -> DataFrame:
    """Find each priced listing's nearest neighbours of the same room type and how much more they charge."""
    points = _build_listing_points(
        drop_missing_values(filter_positive_price(listings), ["room_type"]),
        "room_type",
        "price",
    )
    neighbours = find_nearest_neighbours(points, "room_type", count, radius_m).join(
        points.select("id", "price"), "id"
    )
    comparable_prices = points.select(
        F.col("id").alias("other_id"), F.col("price").alias("other_price")
    )
    # Salt the join: listings at the same location share the same few neighbours, which skews the join key.
    return salted_join(written(neighbours), comparable_prices, ["other_id"]).select(
        F.col("id").alias("listing_id"),
        "rank_no",
        F.col("other_id").alias("comparable_id"),
        "distance_m",
        (F.col("other_price") - F.col("price"))
        .cast(AMOUNT_TYPE)
        .alias("price_difference"),
    )


def listing_hotspots(
    listings: DataFrame, radius_m: float = 100, min_neighbours: int = 4
) -> DataFrame:
    """Cluster listings into hotspots by density and label each listing as 'core', 'border' or 'isolated'."""
    point_type = (
        F.when(F.col("is_core"), "core")
        .when(F.col("cluster_id").isNotNull(), "border")
        .otherwise("isolated")
    )
    return cluster_by_density(
        _build_listing_points(listings), radius_m, min_neighbours
    ).select(
        F.col("id").alias("listing_id"),
        "close_count",
        point_type.alias("kind"),
        F.col("cluster_id").alias("hotspot_id"),
    )
