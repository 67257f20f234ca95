"""Exact neighbour searches that avoid all-pairs comparisons in dense areas.

Points are indexed in a grid, and each query point is joined to its surrounding cells. A cell is summarised by its
point count, its bounding box and a sample of the points with the smallest ids. If the summary cannot resolve a
query, the unsampled points are subdivided into smaller cells and the search continues there. Most areas need one
pass and dense areas a few more. Co-located points are resolved together using their bounding box.

All functions expect points with a unique `id` and a `position`, and scan them several times.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions import geo
from nightledger.operators.graph import connected_components
from nightledger.operators.grouping import top_n_per_key
from nightledger.operators.joins import salted_join
from nightledger.sources.scratch import written

MAX_SAMPLE_POINTS = 128

# A dense cell is subdivided into cubes whose side is this fraction of its bounding box's longest side.
_CELL_REFINEMENT_FACTOR = 0.25

# Pads the cell size by more than any rounding error in a position.
_DISTANCE_TOLERANCE_M = 0.001


@dataclass(frozen=True)
class _GridLevel:
    """One level of the grid index. Queries join to a cell on `parent`; its `first_id` is its subcells' `parent`."""

    cells: DataFrame
    points: int
    is_last: bool


def _cell_key(parent: Column, subcell: Column) -> Column:
    return F.struct(parent.alias("parent"), subcell.alias("part")).alias("cell")


def _has_unsampled_points() -> Column:
    return F.col("size") > F.size("shown")


def _iter_grid_levels(
    cell_points: DataFrame, points_shown: int
) -> Iterator[_GridLevel]:
    """Yield point summaries per `cell`, lazily subdividing the unsampled points into finer levels."""
    position = F.col("position")
    box_min = F.col("low")
    box_max = F.col("high")
    while True:
        bounding_boxes = cell_points.groupBy("cell").agg(
            F.count("*").alias("size"),
            geo.build_xyz_struct(lambda axis: F.min(position[axis])).alias("low"),
            geo.build_xyz_struct(lambda axis: F.max(position[axis])).alias("high"),
        )
        samples = (
            top_n_per_key(cell_points, ["cell"], ["id"], points_shown)
            .groupBy("cell")
            .agg(
                F.collect_list(
                    F.struct(
                        F.col("id").alias("other_id"), position.alias("other_position")
                    )
                ).alias("shown"),
                F.min("id").alias("first_id"),
                F.max("id").alias("last_shown_id"),
            )
        )
        cells = written(bounding_boxes.join(samples, "cell"))
        point_count, max_cell_points = cells.agg(F.sum("size"), F.max("size")).first()
        yield _GridLevel(
            cells.select("*", "cell.parent").drop("cell"),
            point_count or 0,
            (max_cell_points or 0) <= points_shown,
        )

        dense_cells = cells.filter(_has_unsampled_points()).drop("shown")
        unsampled = salted_join(
            cell_points, dense_cells, ["cell"], fact_rows=point_count
        ).filter(F.col("id") > F.col("last_shown_id"))
        cell_width = (
            F.greatest(*[box_max[axis] - box_min[axis] for axis in geo.AXES])
            * _CELL_REFINEMENT_FACTOR
        )
        subcell = F.struct(
            *[
                F.floor(F.try_divide(position[axis] - box_min[axis], cell_width)).alias(
                    axis
                )
                for axis in geo.AXES
            ]
        )
        cell_points = written(
            unsampled.select("id", position, _cell_key(F.col("first_id"), subcell))
        )


def find_nearest_neighbours(
    points: DataFrame,
    category_col: str,
    k: int,
    radius_m: int,
    points_shown: int = MAX_SAMPLE_POINTS,
) -> DataFrame:
    """Find each point's `k` nearest neighbours in its category, as `id`, `other_id`, `distance_m` and `rank_no`.

    Distances are whole metres up to `radius_m`. The point itself is excluded, and ties go to the smaller id.
    """
    position = F.col("position")
    cell_width = 2 * (radius_m + 0.5 + _DISTANCE_TOLERANCE_M)

    def build_parent_key(grid_cell: Column) -> Column:
        return F.struct(category_col, grid_cell.alias("cube"))

    def build_sort_key(distance: Column | str, other_id: Column | str) -> Column:
        return F.named_struct(F.lit("metres"), distance, F.lit("id"), other_id)

    # `to_beat` is the pruning bound: the current k-th nearest neighbour, or the radius limit until k are found.
    initial_bound = build_sort_key(F.lit(radius_m + 1), F.lit(None).cast("bigint"))
    cell_points = points.select(
        "id",
        position,
        _cell_key(build_parent_key(geo.grid_cell(position, cell_width)), F.lit(0)),
    )
    queries = points.withColumn(
        "cube", F.explode(geo.neighbouring_grid_cells(position, cell_width))
    ).select(
        "id",
        position,
        build_parent_key(F.col("cube")).alias("parent"),
        initial_bound.alias("to_beat"),
    )
    nearest, pending_count = None, None
    for level in _iter_grid_levels(cell_points, points_shown):
        candidate_cells = salted_join(
            queries, level.cells, ["parent"], fact_rows=pending_count or level.points
        )
        candidate_cells = candidate_cells.withColumn(
            "at_least",
            geo.chord_to_metres(
                geo.min_distance_to_box(position, F.col("low"), F.col("high"))
            ),
        )
        candidate_cells = candidate_cells.filter(
            build_sort_key("at_least", "first_id") < F.col("to_beat")
        )

        pairs = candidate_cells.select(
            "id", position, "to_beat", F.inline("shown")
        ).filter(F.col("id") != F.col("other_id"))
        pairs = pairs.withColumn(
            "distance_m",
            geo.chord_to_metres(geo.chord_distance(position, F.col("other_position"))),
        )
        new_neighbours = pairs.filter(
            build_sort_key("distance_m", "other_id") < F.col("to_beat")
        ).select("id", "other_id", "distance_m")
        neighbours = (
            new_neighbours
            if nearest is None
            else new_neighbours.unionByName(nearest.drop("rank_no"))
        )
        nearest = top_n_per_key(neighbours, ["id"], ["distance_m", "other_id"], k)
        if level.is_last:
            break

        nearest = written(nearest)
        kth_nearest = nearest.filter(F.col("rank_no") == k).select(
            "id", build_sort_key("distance_m", "other_id").alias("last")
        )
        unresolved = candidate_cells.filter(_has_unsampled_points()).join(
            kth_nearest, "id", "left"
        )
        unresolved = unresolved.withColumn("to_beat", F.coalesce("last", "to_beat"))
        unresolved = unresolved.filter(
            build_sort_key("at_least", "last_shown_id") < F.col("to_beat")
        )
        queries = written(
            unresolved.select(
                "id", position, F.col("first_id").alias("parent"), "to_beat"
            )
        )
        pending_count = queries.count()
        if not pending_count:
            break
    return nearest


def _find_neighbours_in_radius(
    points: DataFrame, radius_m: float, min_points: int, points_shown: int
) -> DataFrame:
    """Find each point's neighbours, including itself, as `id`, `contact` and the number of `points` it represents.

    Top-level cells are small enough that all their points are within the radius of each other. A cell with at least
    `min_points` points is collapsed into one `contact`, identified by its smallest id, to keep neighbour lists short.
    """
    position = F.col("position")
    box_min = F.col("low")
    box_max = F.col("high")
    chord_radius = geo.metres_to_chord(radius_m)
    cell_width = 2 * (radius_m + _DISTANCE_TOLERANCE_M)
    cell_points = points.select(
        "id",
        position,
        _cell_key(
            geo.grid_cell(position, cell_width), geo.grid_cell(position, cell_width / 4)
        ),
    )
    queries = points.select(
        "id",
        position,
        F.explode(geo.neighbouring_grid_cells(position, cell_width)).alias("parent"),
        F.lit(None).cast("bigint").alias("group"),
    )
    level_results, pending_count = [], None
    for level in _iter_grid_levels(cell_points, points_shown):
        candidate_cells = salted_join(
            queries, level.cells, ["parent"], fact_rows=pending_count or level.points
        )
        candidate_cells = candidate_cells.filter(
            geo.min_distance_to_box(position, box_min, box_max) <= chord_radius
        )
        candidate_cells = candidate_cells.withColumn(
            "group",
            F.coalesce("group", F.when(F.col("size") >= min_points, F.col("first_id"))),
        )
        fully_in_range = F.col("group").isNotNull() & (
            geo.max_distance_to_box(position, box_min, box_max) <= chord_radius
        )

        # A cell entirely within the radius can be represented by any one of its points, weighted by its point count.
        weight = F.when(fully_in_range, F.col("size")).otherwise(1).alias("points")
        sample = (
            F.when(fully_in_range, F.slice("shown", 1, 1))
            .otherwise(F.col("shown"))
            .alias("shown")
        )
        pairs = candidate_cells.select("id", position, "group", weight, sample).select(
            "*", F.inline("shown")
        )
        neighbours = pairs.filter(
            geo.chord_distance(position, F.col("other_position")) <= chord_radius
        )
        level_results.append(
            neighbours.select(
                "id", F.coalesce("group", "other_id").alias("contact"), "points"
            )
        )
        if level.is_last:
            break

        unresolved = candidate_cells.filter(_has_unsampled_points() & ~fully_in_range)
        queries = written(
            unresolved.select(
                "id", position, F.col("first_id").alias("parent"), "group"
            )
        )
        pending_count = queries.count()
        if not pending_count:
            break
    return (
        reduce(DataFrame.union, level_results)
        .groupBy("id", "contact")
        .agg(F.sum("points").alias("points"))
    )


def cluster_by_density(
    points: DataFrame,
    radius_m: float,
    min_neighbours: int,
    points_shown: int = MAX_SAMPLE_POINTS,
) -> DataFrame:
    """Run DBSCAN with exact neighbour counts, returning `id`, `close_count`, `is_core` and `cluster_id`.

    Connected core points form a cluster, labelled with its smallest core id. A non-core point gets the smallest
    cluster id among its neighbouring core points, or null if there are none.
    """
    neighbours = written(
        _find_neighbours_in_radius(points, radius_m, min_neighbours + 1, points_shown)
    )
    row_count = neighbours.count()
    neighbour_counts = neighbours.groupBy("id").agg(
        (F.sum("points") - 1).alias("close_count")
    )
    neighbour_counts = neighbour_counts.withColumn(
        "is_core", F.col("close_count") >= min_neighbours
    )
    core_points = neighbour_counts.filter("is_core").select("id")
    core_neighbours = salted_join(
        neighbours,
        core_points.toDF("contact"),
        ["contact"],
        "semi",
        fact_rows=row_count,
    )

    # Link each core point's core neighbours directly, so the point only needs a vertex if it is a `contact` itself.
    min_neighbour_id = F.min("contact").over(Window.partitionBy("id"))
    components = connected_components(
        core_neighbours.join(core_points, "id", "semi").select(
            "contact", min_neighbour_id
        )
    )
    labelled = salted_join(
        core_neighbours,
        components.toDF("contact", "component"),
        ["contact"],
        "left",
        fact_rows=row_count,
    )
    clusters = labelled.groupBy("id").agg(
        F.min(F.coalesce("component", "contact")).alias("cluster_id")
    )
    return neighbour_counts.join(clusters, "id", "left")
