"""Spatial reports: air index maps, neighbour comparisons, station zones and regional pollution events.

The heat map uses each reading's own coordinates. All other reports use the station's site coordinates.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from airsift.functions import count_non_null, row_median, aliased_columns
from airsift.functions.geo import EARTH_RADIUS_KM, distance_km, is_usable
from airsift.functions.times import day_of, hour_start
from airsift.operators.components import with_component
from airsift.operators.proximity import (
    find_nearest_points,
    sum_weights_within_radius,
    with_cell,
)
from airsift.operators.skew import join_lookup
from airsift.reports.history import (
    HIGH_INDEX_THRESHOLD,
    compute_daily_index,
    compute_hourly_index,
)
from airsift.reports.stations import station_sites
from airsift.sources.tables import read_table
from airsift.storage.scratch import materialize

LINK_RADIUS_KM = 5.0

_SITE_COLUMNS = ["latitude", "longitude"]


def build_heat_map(curated_df: DataFrame, cells_per_degree: int = 20) -> DataFrame:
    """Aggregate the reading count, station count, and mean and maximum air index per day and grid cell."""
    return (
        curated_df.filter(f"air_index IS NOT NULL AND {is_usable()}")
        .groupBy(
            *aliased_columns(
                reading_day=day_of("last_updated_datetime"),
                cell_y=f"int(floor(latitude * {cells_per_degree}))",
                cell_x=f"int(floor(longitude * {cells_per_degree}))",
            )
        )
        .agg(
            *aliased_columns(
                readings="count(*)",
                stations="count(DISTINCT station_name)",
                index_mean="avg(air_index)",
                index_max="max(air_index)",
            )
        )
    )


def map_grid_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into 0.05-degree grid cells per day, for a pollution heat map."""
    return build_heat_map(read_table(spark, data_dir, "curated_store"))


def find_nearby_grid_points(
    sites_df: DataFrame, points_per_degree: int, radius_km: float
) -> DataFrame:
    """Return one row per site and grid point within the radius, adding ``grid_y``, ``grid_x`` and ``distance``."""
    angular_radius = radius_km / EARTH_RADIUS_KM
    half_grid_width = 180 * points_per_degree
    max_grid_y = 90 * points_per_degree - 1

    def grid_range_expr(centre: str, radius_deg: str) -> str:
        lower, upper = (
            f"({centre} {sign} {radius_deg}) * {points_per_degree}" for sign in "-+"
        )
        return f"sequence(int(floor({lower})), int(ceil({upper})))"

    # The longitude range widens towards the poles, and covers all longitudes once a pole is within the radius.
    sin_lon_delta = f"({math.sin(angular_radius)}D / cos(radians(latitude)))"
    x_range_expr = f"IF({sin_lon_delta} < 1, {grid_range_expr('longitude', f'degrees(asin({sin_lon_delta}))')}, sequence(1, {2 * half_grid_width}))"
    distance_expr = distance_km(
        "latitude",
        "longitude",
        f"grid_y / {points_per_degree}",
        f"grid_x / {points_per_degree}",
    )
    return (
        sites_df.selectExpr(
            "*",
            f"explode({grid_range_expr('latitude', f'{math.degrees(angular_radius)}D')}) AS grid_y",
        )
        .filter(f"abs(grid_y) <= {max_grid_y}")
        .selectExpr("*", f"explode({x_range_expr}) AS unwrapped")
        .selectExpr(
            "* EXCEPT (unwrapped)",
            f"pmod(unwrapped + {half_grid_width}, {2 * half_grid_width}) - {half_grid_width} AS grid_x",
        )
        .selectExpr("*", f"{distance_expr} AS distance")
        .filter(f"distance <= {radius_km}D")
    )


def build_interpolated_map(
    curated_df: DataFrame,
    points_per_degree: int = 50,
    radius_km: float = LINK_RADIUS_KM,
) -> DataFrame:
    """Return the count of stations in range and the weighted mean of their daily means, per day and grid point.

    Weights are inverse squared distances, with distances clamped to at least 100 m. Grid points with no station in
    range are omitted.
    """
    weights_df = find_nearby_grid_points(
        station_sites(curated_df), points_per_degree, radius_km
    ).selectExpr(
        "station_name",
        "grid_y",
        "grid_x",
        "pow(greatest(distance, 0.1D), -2) AS weight",
    )
    # Clamping only corrects floating-point error: a weighted mean always lies within the range of its inputs.
    estimate_expr = "least(max(index_mean), greatest(min(index_mean), sum(weight * index_mean) / sum(weight)))"
    return (
        compute_daily_index(curated_df)
        .join(weights_df, "station_name")
        .groupBy("reading_day", "grid_y", "grid_x")
        .agg(*aliased_columns(stations="count(*)", index_estimate=estimate_expr))
    )


def interpolated_index_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily air index between stations on a 0.02-degree grid, using inverse distance weighting."""
    return build_interpolated_map(read_table(spark, data_dir, "curated_store"))


def with_neighbour_median(
    values_df: DataFrame,
    sites_df: DataFrame,
    keys: list[str],
    value_column: str,
    k: int = 5,
    radius_km: float = 10.0,
) -> DataFrame:
    """Add ``neighbours`` and ``neighbour_median``: the non-null count and median over the ``k`` nearest neighbours.

    ``values_df`` must have one row per station and ``keys``. Stations without a site are dropped. Co-located stations
    share one list of the ``k`` + 1 nearest stations, and each excludes itself, or the last entry if it is not listed.
    This bounds the number of neighbour values per site, however many stations share it.
    """
    ranks = range(1, k + 2)
    sites_df = materialize(sites_df.select("station_name", *_SITE_COLUMNS))
    nearest_df = materialize(
        find_nearest_points(sites_df, "station_name", k + 1, radius_km)
    )
    neighbour_values_df = (
        values_df.join(nearest_df, "station_name")
        .groupBy(*_SITE_COLUMNS, *keys)
        .agg(
            *aliased_columns(
                **{
                    f"_near_{rank}": f"max(IF(place = {rank}, {value_column}, NULL))"
                    for rank in ranks
                }
            )
        )
    )
    self_ranks_df = sites_df.join(
        nearest_df, ["station_name", *_SITE_COLUMNS], "left"
    ).fillna({"place": k + 1})
    neighbour_exprs = [f"IF(place = {rank}, NULL, _near_{rank})" for rank in ranks]
    return (
        values_df.join(self_ranks_df, "station_name")
        .join(neighbour_values_df, [*_SITE_COLUMNS, *keys], "left")
        .select(
            *values_df.columns,
            *aliased_columns(
                neighbours=count_non_null(neighbour_exprs),
                neighbour_median=row_median(neighbour_exprs),
            ),
        )
    )


def compute_neighbour_deviation(curated_df: DataFrame) -> DataFrame:
    """Compare each station's hourly mean index with the median of its 5 nearest neighbours within 10 km.

    Station-hours with fewer than 2 neighbour values are dropped.
    """
    return (
        with_neighbour_median(
            compute_hourly_index(curated_df),
            station_sites(curated_df),
            ["hour"],
            "index_mean",
        )
        .filter("neighbours >= 2")
        .selectExpr(
            "station_name",
            f"{hour_start('hour')} AS hour_start",
            "index_mean AS own_mean",
            "neighbours",
            "neighbour_median",
            "index_mean - neighbour_median AS deviation",
        )
    )


def neighbour_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station with its neighbours, to distinguish local sources or faults from town-wide pollution."""
    return compute_neighbour_deviation(read_table(spark, data_dir, "curated_store"))


def assign_zones(sites_df: DataFrame, radius_km: float = LINK_RADIUS_KM) -> DataFrame:
    """Return each station's zone (connected component) and direct link count, linking stations within the radius.

    Stations in the same cell are always linked, so the graph uses cells as nodes and stays small in dense areas.
    """
    stations_df = materialize(
        with_cell(sites_df.select("station_name", *_SITE_COLUMNS), radius_km)
    )
    stations_df = stations_df.selectExpr(
        "*", "struct(cell, latitude, longitude) AS probe"
    )
    points_df = stations_df.groupBy("probe", "cell", "x", "y", "z").agg(
        *aliased_columns(weight="count(*)")
    )
    in_range_df = sum_weights_within_radius(points_df, points_df, radius_km)
    link_counts_df = materialize(
        in_range_df.groupBy("probe").agg(
            *aliased_columns(direct_links="sum(weight) - 1")
        )
    )
    members_df = with_component(
        stations_df, "cell", in_range_df.selectExpr("probe.cell AS a", "cell AS b")
    )
    zones_df = members_df.groupBy("component").agg(
        *aliased_columns(zone_name="min(station_name)", zone_size="count(*)")
    )
    return join_lookup(
        join_lookup(members_df, materialize(zones_df), ["component"]),
        link_counts_df,
        ["probe"],
    ).select("station_name", "zone_name", "zone_size", "direct_links")


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into monitoring zones by single-linkage clustering at 5 km, since readings have no town field."""
    return assign_zones(station_sites(read_table(spark, data_dir, "curated_store")))


def find_regional_events(
    curated_df: DataFrame,
    threshold: float = HIGH_INDEX_THRESHOLD,
    radius_km: float = LINK_RADIUS_KM,
) -> DataFrame:
    """Cluster high-index station-hours into events, linking those within the radius in the same or adjacent hours.

    A cell's consecutive high-index hours are always linked, so each such run (``spell``) is a single graph node.
    """
    sites_df = with_cell(station_sites(curated_df), radius_km).select(
        "station_name", "cell", "x", "y", "z"
    )
    high_index_df = materialize(
        compute_hourly_index(curated_df)
        .filter(f"index_mean >= {threshold}")
        .join(sites_df, "station_name")
    )
    run_id_expr = (
        "concat(cell, '@', hour - row_number() OVER (PARTITION BY cell ORDER BY hour))"
    )
    runs_df = materialize(
        high_index_df.select("cell", "hour")
        .distinct()
        .selectExpr("*", f"{run_id_expr} AS spell")
    )
    high_index_df = high_index_df.join(runs_df, ["cell", "hour"])

    points_df = materialize(
        high_index_df.groupBy("spell", "cell", "hour", "x", "y", "z").agg(
            *aliased_columns(weight="count(*)")
        )
    )
    probes_df = points_df.selectExpr(
        "spell AS probe", "x", "y", "z", "explode(array(hour, hour + 1)) AS hour"
    )
    in_range_df = sum_weights_within_radius(
        probes_df, points_df, radius_km, keys=["hour"], any_is_enough=True
    )
    edges_df = in_range_df.join(runs_df, ["cell", "hour"]).selectExpr(
        "probe AS a", "spell AS b"
    )
    return (
        with_component(high_index_df, "spell", edges_df)
        .groupBy("component", "station_name")
        .agg(
            *aliased_columns(
                first="min(hour)",
                last="max(hour)",
                hours="count(*)",
                peak="max(index_mean)",
            )
        )
        .groupBy("component")
        .agg(
            *aliased_columns(
                first_hour=hour_start("min(first)"),
                first_station="min(struct(first, station_name)).station_name",
                last_hour=hour_start("max(last)"),
                stations="count(*)",
                station_hours="sum(hours)",
                peak_index="max(peak)",
            )
        )
        .drop("component")
    )


def regional_pollution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-index hours at stations within 5 km of each other into spatiotemporal pollution events."""
    return find_regional_events(read_table(spark, data_dir, "curated_store"))
