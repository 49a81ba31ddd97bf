"""Group points into connected components by distance, without an all-pairs comparison.

Grid cells are small enough that all points in a cell are connected, so only edges between nearby
cells need to be found. A sample of points from each cell is usually enough. If it is inconclusive,
both cells are halved along each axis and the check repeats on the subcells until it is resolved.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.operators.components import with_component
from sojourn.operators.keyed import join_lookup
from sojourn.storage.scratch import materialize

MAX_SAMPLE_POINTS = 32

_AXES = range(3)
# Offsets to cells that may be in range. Lexicographically positive only, so each pair occurs once.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def with_proximity_groups(
    points: DataFrame, radius: float, witnesses: int = MAX_SAMPLE_POINTS
) -> DataFrame:
    """Add a `component` to points with a three-dimensional `vector`.

    Two points share a component if and only if a path of edges no longer than `radius` connects
    them. `witnesses` controls the sample size per cell.
    """
    cell_width = radius / math.sqrt(3)
    edges = _find_cell_links(
        points.select("vector").distinct(), radius, cell_width, witnesses
    )
    gridded = points.withColumn("cell", _root_cell_id(_cell_index(cell_width), 0))
    return with_component(gridded, "cell", edges).drop("cell")


def _find_cell_links(
    points: DataFrame, radius: float, cell_width: float, witnesses: int
) -> DataFrame:
    cells = materialize(_sample_cell_points(points, cell_width, witnesses))
    pairs = _find_adjacent_cell_pairs(cells)
    edges = []
    for level in count():
        checked_pairs = materialize(
            pairs.filter(_min_cell_distance() * cell_width <= radius).select(
                "cell",
                "other_cell",
                _root_cell_id(F.col("cell"), level).alias("node"),
                _root_cell_id(F.col("other_cell"), level).alias("other"),
                _any_sample_within_radius(radius).alias("linked"),
                (
                    F.greatest(F.size("points"), F.size("other_points")) > witnesses
                ).alias("crowded"),
            )
        )
        edges.append(checked_pairs.filter("linked").select("node", "other").distinct())
        inconclusive_pairs = checked_pairs.filter(F.col("crowded") & ~F.col("linked"))
        unresolved_pairs = join_lookup(
            inconclusive_pairs, edges[-1], ["node", "other"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.union, edges)

        cells_to_split = unresolved_pairs.select(
            F.explode(F.array("cell", "other_cell")).alias("cell")
        )
        gridded = points.withColumn("cell", _cell_index(cell_width))
        points = materialize(
            join_lookup(gridded, cells_to_split.distinct(), ["cell"], "left_semi")
        )
        cell_width /= 2
        pairs = _expand_to_subcell_pairs(
            unresolved_pairs, _sample_cell_points(points, cell_width, witnesses)
        )


def _sample_cell_points(
    points: DataFrame, cell_width: float, witnesses: int
) -> DataFrame:
    """Return each non-empty `cell` with a sample of up to `witnesses` + 1 of its `points`."""
    sample_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("vector"), "vector")
    )
    return (
        points.withColumn("cell", _cell_index(cell_width))
        .withColumn("turn", sample_rank)
        .filter(F.col("turn") <= witnesses + 1)
        .groupBy("cell")
        .agg(F.collect_list("vector").alias("points"))
    )


def _find_adjacent_cell_pairs(cells: DataFrame) -> DataFrame:
    offsets = F.expr(
        f"array({', '.join(f'array{offset}' for offset in _NEIGHBOUR_OFFSETS)})"
    )
    neighbour_cell = F.array(
        *[F.col("cell")[axis] + F.col("step")[axis] for axis in _AXES]
    )
    candidates = cells.withColumn("step", F.explode(offsets)).withColumn(
        "other_cell", neighbour_cell
    )
    return candidates.join(cells.toDF("other_cell", "other_points"), "other_cell")


def _expand_to_subcell_pairs(pairs: DataFrame, subcells: DataFrame) -> DataFrame:
    subcells = subcells.select(
        _ancestor_cell(F.col("cell"), 1).alias("whole"), "cell", "points"
    )
    return (
        pairs.select(
            F.col("cell").alias("whole"), F.col("other_cell").alias("other_whole")
        )
        .join(subcells, "whole")
        .join(subcells.toDF("other_whole", "other_cell", "other_points"), "other_whole")
    )


def _cell_index(cell_width: float) -> Column:
    return F.array(*[F.floor(F.col("vector")[axis] / cell_width) for axis in _AXES])


def _ancestor_cell(cell: Column, levels_up: int) -> Column:
    return F.array(*[F.shiftright(cell[axis], levels_up) for axis in _AXES])


def _root_cell_id(cell: Column, level: int) -> Column:
    """Return the ID of the top-level cell that contains `cell`."""
    return _ancestor_cell(cell, level).cast("string")


def _min_cell_distance() -> Column:
    """Return the minimum distance between two cells, in cell widths."""
    deltas = [F.abs(F.col("cell")[axis] - F.col("other_cell")[axis]) for axis in _AXES]
    return F.sqrt(sum(F.pow(F.greatest(delta - 1, F.lit(0)), 2) for delta in deltas))


def _any_sample_within_radius(radius: float) -> Column:
    def is_within_radius(point: Column, other: Column) -> Column:
        return sum(F.pow(point[axis] - other[axis], 2) for axis in _AXES) <= radius**2

    def has_neighbour(point: Column) -> Column:
        return F.exists("other_points", lambda other: is_within_radius(point, other))

    return F.exists("points", has_neighbour)
