"""Geospatial functions using a spherical Earth model.

Locations are Earth-centred Cartesian coordinates in metres. Chord (straight-line) distance increases with great-circle
distance, so a 3D grid can index points without discontinuities at the poles or the antimeridian.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def build_xyz_struct(component_fn: Callable[[str], Column]) -> Column:
    """Build an (x, y, z) struct by calling `component_fn` for each axis."""
    return F.struct(*[component_fn(axis).alias(axis) for axis in AXES])


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to Cartesian coordinates."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }
    return build_xyz_struct(lambda axis: unit_vector[axis] * EARTH_RADIUS_M)


def metres_to_chord(metres: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(metres / (2 * EARTH_RADIUS_M))


def chord_to_metres(chord_length: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to the nearest metre."""
    return F.floor(
        2 * EARTH_RADIUS_M * F.asin(chord_length / (2 * EARTH_RADIUS_M)) + 0.5
    ).cast("int")


def _euclidean_norm(component_fn: Callable[[str], Column]) -> Column:
    return F.sqrt(
        reduce(add, [component * component for component in map(component_fn, AXES)])
    )


def chord_distance(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm(lambda axis: point_a[axis] - point_b[axis])


def min_distance_to_box(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return the minimum distance from `point` to the bounding box with corners `box_min` and `box_max`."""
    return _euclidean_norm(
        lambda axis: F.greatest(
            box_min[axis] - point[axis], point[axis] - box_max[axis], F.lit(0.0)
        )
    )


def max_distance_to_box(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return the maximum distance from `point` to the bounding box with corners `box_min` and `box_max`."""
    return _euclidean_norm(
        lambda axis: F.greatest(
            point[axis] - box_min[axis], box_max[axis] - point[axis]
        )
    )


def grid_cell(point: Column, cell_size: float) -> Column:
    """Return the index of the grid cell containing `point`."""
    return build_xyz_struct(lambda axis: F.floor(point[axis] / cell_size))


def neighbouring_grid_cells(point: Column, cell_size: float) -> Column:
    """Return the eight grid cells that cover all locations within `cell_size / 2` of `point`."""
    base_cell = {axis: F.floor(point[axis] / cell_size - 0.5) for axis in AXES}
    offsets = [dict(zip(AXES, offset)) for offset in product((0, 1), repeat=len(AXES))]
    return F.array(
        *[
            F.struct(*[(base_cell[axis] + offset[axis]).alias(axis) for axis in AXES])
            for offset in offsets
        ]
    )
