"""Tests comparing neighbour searches with brute-force results on typical, dense and edge-case coordinates."""

import random

import pytest
from pyspark.sql import functions as F

from nightledger.analytics.queries import listing_hotspots, nearby_comparables
from nightledger.functions.geo import to_cartesian
from nightledger.operators.spatial import cluster_by_density, find_nearest_neighbours
from nightledger.plans.entities import LISTINGS
from nightledger.sources.local import create_local_dataframe
from tests.brute_force import components, haversine_metres
from tests.builders import write_bronze_tables, make_listing
from tests.support import sort_rows, collect_sorted


def _generate_places() -> dict[int, tuple[float, float]]:
    rng = random.Random(6)

    def sample_near(latitude, longitude, max_offset_deg, count):
        offsets = [
            (
                rng.uniform(-max_offset_deg, max_offset_deg),
                rng.uniform(-max_offset_deg, max_offset_deg),
            )
            for _ in range(count)
        ]
        return [
            (latitude + lat_offset, (longitude + lon_offset + 180) % 360 - 180)
            for lat_offset, lon_offset in offsets
        ]

    sparse_points = sample_near(42.35, -71.06, 0.006, 150)
    dense_points = sample_near(42.35, -71.06, 1e-4, 40)
    antimeridian_points = sample_near(0, 180, 1e-3, 20)
    colocated_points = [(42.3509, -71.06)] * 60
    polar_points = [(89.9996, longitude) for longitude in range(-180, 180, 45)]
    coordinates = [
        (round(latitude, 9), round(longitude, 9))
        for latitude, longitude in [
            *sparse_points,
            *dense_points,
            *colocated_points,
            *antimeridian_points,
            *polar_points,
            (-30, 20),
        ]
    ]
    return dict(zip(rng.sample(range(1, 10_000), len(coordinates)), coordinates))


PLACES = _generate_places()
PAIRWISE_METRES = {
    point_id: {
        other_id: haversine_metres(PLACES[point_id], PLACES[other_id])
        for other_id in PLACES
        if other_id != point_id
    }
    for point_id in PLACES
}
INVALID_COORDINATE_LISTINGS = [
    make_listing(10_001, latitude=None),
    make_listing(10_002, latitude=91),
    make_listing(10_003, longitude=-181),
]


def room_type(point_id: int) -> str:
    return "Private room" if point_id % 3 else "Entire home/apt"


def brute_force_nearest() -> list[tuple]:
    rows = []
    for point_id, distances in PAIRWISE_METRES.items():
        candidates = sorted(
            (round(metres), other_id)
            for other_id, metres in distances.items()
            if room_type(other_id) == room_type(point_id)
        )
        rows += [
            (point_id, rank, other_id, metres)
            for rank, (metres, other_id) in enumerate(candidates[:5], 1)
            if metres <= 250
        ]
    return sort_rows(rows)


def brute_force_clusters() -> list[tuple]:
    neighbours = {
        point_id: {other_id for other_id, metres in distances.items() if metres <= 100}
        for point_id, distances in PAIRWISE_METRES.items()
    }
    core_ids = {point_id for point_id in neighbours if len(neighbours[point_id]) >= 4}
    labels = components(
        (point_id, other_id)
        for point_id in core_ids
        for other_id in neighbours[point_id] & core_ids | {point_id}
    )
    clusters = {
        point_id: min(
            map(labels.get, (neighbours[point_id] | {point_id}) & core_ids),
            default=None,
        )
        for point_id in neighbours
    }
    return sort_rows(
        (point_id, len(neighbours[point_id]), point_id in core_ids, clusters[point_id])
        for point_id in neighbours
    )


@pytest.fixture
def points(spark):
    rows = [
        (point_id, room_type(point_id), float(latitude), float(longitude))
        for point_id, (latitude, longitude) in PLACES.items()
    ]
    df = create_local_dataframe(
        spark, rows, "id bigint, room_type string, north double, east double"
    )
    return df.withColumn("position", to_cartesian(F.col("north"), F.col("east")))


def write_listings(spark, output_dir, extra_rows):
    rows = [
        make_listing(
            listing_id,
            f"${listing_id}.00",
            latitude=latitude,
            longitude=longitude,
            room_type=room_type(listing_id),
        )
        for listing_id, (latitude, longitude) in PLACES.items()
    ]
    return write_bronze_tables(
        spark, output_dir, {LISTINGS: rows + rows[:9] + extra_rows}
    )


def test_nearby_comparables(spark, tmp_path):
    shared_coordinates = {"latitude": 42.3509, "longitude": -71.06}
    excluded_listings = [
        *INVALID_COORDINATE_LISTINGS,
        make_listing(-1, "$0.00", **shared_coordinates),
        make_listing(-2, room_type=None, **shared_coordinates),
    ]
    expected = [
        (listing_id, rank, other_id, metres, other_id - listing_id)
        for listing_id, rank, other_id, metres in brute_force_nearest()
    ]
    assert (
        collect_sorted(
            nearby_comparables(
                spark, write_listings(spark, tmp_path, excluded_listings)
            )
        )
        == expected
    )


def test_listing_hotspots(spark, tmp_path):
    expected = [
        (
            listing_id,
            neighbour_count,
            "core" if is_core else "isolated" if cluster_id is None else "border",
            cluster_id,
        )
        for listing_id, neighbour_count, is_core, cluster_id in brute_force_clusters()
    ]
    assert {row[2] for row in expected} == {"core", "border", "isolated"}
    assert (
        collect_sorted(
            listing_hotspots(
                spark, write_listings(spark, tmp_path, INVALID_COORDINATE_LISTINGS)
            )
        )
        == expected
    )


def test_nearest_neighbours_stay_exact_when_cells_are_subdivided(points, salting):
    nearest_df = find_nearest_neighbours(points, "room_type", 5, 250, points_shown=6)
    assert (
        collect_sorted(nearest_df, "id", "rank_no", "other_id", "distance_m")
        == brute_force_nearest()
    )


def test_clusters_stay_exact_when_cells_are_subdivided(points, salting):
    assert (
        collect_sorted(cluster_by_density(points, 100, 4, points_shown=6))
        == brute_force_clusters()
    )
