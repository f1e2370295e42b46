"""Exact radius and nearest-neighbour searches that avoid all-pairs joins in dense areas.

Points are indexed in a grid of cubes in 3D Cartesian space. Cubes are subdivided where points are dense, so the work
adapts to the density and each join key has at most a few dozen matches.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from airsift.functions import aliased_columns
from airsift.functions.geo import cartesian, chord_km, distance_km
from airsift.operators.skew import first_per_key, join_lookup
from airsift.storage.scratch import materialize

POINTS_PER_LEAF = 32

_AXES = ("x", "y", "z")
_SPLIT_FACTOR = 4
_POSITION_RESOLUTION_KM = 1e-5
_SQUARED_CHORD = " + ".join(f"pow(to_{axis} - {axis}, 2)" for axis in _AXES)


def _pack_cube_id(indexes: Iterable[str]) -> str:
    """Return SQL packing three 21-bit indexes into one ID. Only cubes under 7 m, millions of cubes apart, can collide."""
    return " + ".join(
        f"shiftleft({index} & {2**21 - 1}, {21 * dimension})"
        for dimension, index in enumerate(indexes)
    )


def _cube_id(side: str) -> str:
    """Return SQL for the ID of the cube containing a point."""
    return _pack_cube_id(f"floor({axis} / {side})" for axis in _AXES)


def _explode_nearby_cubes(
    df: DataFrame, side: str, radius: str, output_col: str
) -> DataFrame:
    """Explode each point into one row per cube that may contain points within ``radius`` of it."""
    columns = df.columns
    for axis in _AXES:
        index_range = f"sequence(floor(({axis} - {radius}) / {side}), floor(({axis} + {radius}) / {side}))"
        df = df.selectExpr("*", f"explode({index_range}) AS _{axis}")
    return df.selectExpr(
        *columns, f"{_pack_cube_id(f'_{axis}' for axis in _AXES)} AS {output_col}"
    )


def _cell_side(radius_km: float) -> float:
    return chord_km(radius_km) / math.sqrt(3)


def with_cell(df: DataFrame, radius_km: float) -> DataFrame:
    """Add ``x``, ``y``, ``z`` and a grid ``cell`` ID. Any two points in the same cell are within the radius."""
    return df.select("*", *aliased_columns(**cartesian())).selectExpr(
        "*", f"{_cube_id(f'{_cell_side(radius_km)}D')} AS cell"
    )


def sum_weights_within_radius(
    probes_df: DataFrame,
    targets_df: DataFrame,
    radius_km: float,
    keys: Sequence[str] = (),
    any_is_enough: bool = False,
) -> DataFrame:
    """Sum the ``weight`` of targets within the radius per ``probe``, key and target ``cell``, omitting empty groups.

    Both inputs come from :func:`with_cell` and are matched only on equal ``keys``. Probes are identified by a ``probe``
    column. Targets must have a ``weight`` and distinct positions. With ``any_is_enough``, the search stops at the first
    match for each probe ID and cell, and the returned weights are not meaningful.

    Cubes entirely inside or outside the radius are resolved immediately. Only cubes on the boundary are expanded.
    """
    chord_radius = chord_km(radius_km)
    side = _cell_side(radius_km)
    min_distance_sq = " + ".join(
        f"pow(greatest({axis}_low - {axis}, {axis} - {axis}_high, 0D), 2)"
        for axis in _AXES
    )
    max_distance_sq = " + ".join(
        f"pow(greatest({axis} - {axis}_low, {axis}_high - {axis}), 2)" for axis in _AXES
    )
    is_resolved = (
        f"{_SQUARED_CHORD if any_is_enough else max_distance_sq} <= {chord_radius**2}D"
    )
    result_keys = ["cell", *keys, "probe"]

    matched_dfs = []
    frontier_df = _explode_nearby_cubes(
        probes_df.select("probe", *keys, *_AXES),
        f"{side * _SPLIT_FACTOR}D",
        f"{chord_radius}D",
        "parent",
    )
    while True:
        classified_df = materialize(
            join_lookup(
                frontier_df,
                materialize(_build_child_nodes(targets_df, keys, side)),
                ["parent", *keys],
            )
            .filter(f"{min_distance_sq} <= {chord_radius**2}D")
            .selectExpr(
                *result_keys,
                "weight",
                f"IF({is_resolved}, NULL, struct(cube AS parent, x, y, z)) AS on_rim",
            )
            .groupBy(*result_keys, "on_rim")
            .agg(*aliased_columns(weight="sum(weight)"))
        )
        matched_dfs.append(classified_df.filter("on_rim IS NULL"))
        boundary_df = classified_df.filter("on_rim IS NOT NULL")
        if any_is_enough:
            boundary_df = boundary_df.join(matched_dfs[-1], result_keys, "left_anti")
        if boundary_df.isEmpty():
            return (
                reduce(DataFrame.union, matched_dfs)
                .groupBy(*result_keys)
                .agg(*aliased_columns(weight="sum(weight)"))
            )
        frontier_df = boundary_df.select("probe", *keys, "on_rim.*")
        boundary_cells_df = materialize(boundary_df.select("cell", *keys).distinct())
        targets_df = materialize(
            join_lookup(targets_df, boundary_cells_df, ["cell", *keys])
        )
        side /= _SPLIT_FACTOR


def _build_child_nodes(
    targets_df: DataFrame, keys: Sequence[str], side: float
) -> DataFrame:
    """Return the child nodes of each ``parent`` cube: its points if it is a leaf, else subcubes of the given ``side``.

    Each node has a bounding box and a representative point in ``to_x``, ``to_y`` and ``to_z``.
    """
    indexed_df = targets_df.select(
        "*",
        *aliased_columns(
            parent=_cube_id(f"{side * _SPLIT_FACTOR}D"), cube=_cube_id(f"{side}D")
        ),
    )
    parent_window = f"OVER (PARTITION BY {', '.join(['parent', *keys])})"
    point_exprs, cube_aggs = {}, {}
    for axis in _AXES:
        for name, agg_func in {
            f"{axis}_low": "min",
            f"{axis}_high": "max",
            f"to_{axis}": "first",
        }.items():
            point_exprs[name], cube_aggs[name] = axis, f"{agg_func}({axis})"
    points_df = (
        first_per_key(indexed_df, ["parent", *keys], "x, y, z", POINTS_PER_LEAF + 1)
        .select(
            "parent",
            *keys,
            "cell",
            "cube",
            "weight",
            *aliased_columns(**point_exprs, crowd=f"count(*) {parent_window}"),
        )
        .filter(f"crowd <= {POINTS_PER_LEAF}")
    )
    cubes_df = (
        indexed_df.groupBy("parent", *keys, "cell", "cube")
        .agg(*aliased_columns(weight="sum(weight)", **cube_aggs, size="count(*)"))
        .selectExpr("* EXCEPT (size)", f"sum(size) {parent_window} AS crowd")
        .filter(f"crowd > {POINTS_PER_LEAF}")
    )
    return points_df.unionByName(cubes_df).drop("crowd")


def find_nearest_points(
    df: DataFrame, name_col: str, k: int, radius_km: float
) -> DataFrame:
    """Find the ``k`` nearest points within the radius of each distinct ``latitude`` and ``longitude``.

    Returns each neighbour's ``name_col`` and its 1-based rank as ``place``. Points at the query position are included,
    and ties are broken by ascending name. Each position halves its search radius as long as its own cube still contains
    at least ``k`` points within that radius.
    """
    coord_cols = ["latitude", "longitude"]
    top_k_df = first_per_key(df, coord_cols, name_col, k)
    candidates_df = materialize(
        top_k_df.select(name_col, *coord_cols, *aliased_columns(**cartesian()))
    )
    max_level = math.ceil(math.log2(radius_km / _POSITION_RESOLUTION_KM))
    radius = f"({radius_km}D / shiftleft(1L, level))"

    levels_df = candidates_df.selectExpr(
        "*", f"explode(sequence(0, {max_level})) AS level"
    )
    indexed_df = levels_df.selectExpr(
        "*", f"{_cube_id(f'({radius} / sqrt(3))')} AS cube"
    )
    dense_cubes_df = (
        indexed_df.groupBy("cube", "level")
        .agg(*aliased_columns(size="count(*)"))
        .filter(f"size >= {k}")
    )
    queries_df = materialize(
        join_lookup(indexed_df, materialize(dense_cubes_df), ["cube", "level"], "left")
        .groupBy(*coord_cols, *_AXES)
        .agg(*aliased_columns(level="max(IF(size IS NULL, 0, level))"))
    )

    active_levels = [
        level for (level,) in queries_df.select("level").distinct().collect()
    ]
    targets_df = levels_df.filter(levels_df.level.isin(active_levels)).selectExpr(
        f"{_cube_id(radius)} AS cube",
        "level",
        name_col,
        *(f"{column} AS to_{column}" for column in (*coord_cols, *_AXES)),
    )
    in_range_df = (
        join_lookup(
            targets_df,
            materialize(_explode_nearby_cubes(queries_df, radius, radius, "cube")),
            ["cube", "level"],
        )
        .filter(f"{_SQUARED_CHORD} <= pow({radius}, 2)")
        .selectExpr(
            *coord_cols,
            name_col,
            f"{distance_km(*coord_cols, 'to_latitude', 'to_longitude')} AS distance",
        )
        .filter(f"distance <= {radius_km}D")
    )
    rank_expr = f"row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance, {name_col})"
    return in_range_df.selectExpr(
        *coord_cols, name_col, f"{rank_expr} AS place"
    ).filter(f"place <= {k}")
