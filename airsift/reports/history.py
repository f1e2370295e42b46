"""Historical air quality reports from the curated table: summaries, rankings, profiles and episodes.

Per-station windows run on hourly means, so they process at most one row per clock hour regardless of input volume.
"""

from pyspark.sql import DataFrame, SparkSession

from airsift.functions import aliased_columns, stack_expr
from airsift.functions.measures import index_points, unrounded_mean
from airsift.functions.times import day_of, epoch_hour, hour_start, period_labels
from airsift.operators.quantiles import median, percentile, value_counts, with_ranks
from airsift.operators.skew import join_lookup
from airsift.schema import MEASURES, POLLUTANTS
from airsift.sources.tables import read_table
from airsift.storage.scratch import materialize

HIGH_INDEX_THRESHOLD = 100

_DAY = day_of("last_updated_datetime")
_HOUR = epoch_hour("last_updated_datetime")
_HOURS_COVERED = "bit_count(bit_or(shiftleft(1, hour(last_updated_datetime))))"


def compute_hourly_index(curated: DataFrame) -> DataFrame:
    """Compute ``index_mean`` per station and ``hour`` (hours since the epoch), skipping rows with a null index."""
    scored = curated.filter("air_index IS NOT NULL")
    return scored.groupBy("station_name", *aliased_columns(hour=_HOUR)).agg(
        *aliased_columns(index_mean="avg(air_index)")
    )


def compute_daily_index(curated: DataFrame, **aggregates: str) -> DataFrame:
    """Compute ``index_mean`` and any extra SQL aggregates per station and ``reading_day``, skipping rows with a null index."""
    grouped = curated.filter("air_index IS NOT NULL").groupBy(
        "station_name", *aliased_columns(reading_day=_DAY)
    )
    return grouped.agg(*aliased_columns(index_mean="avg(air_index)", **aggregates))


def build_daily_summary(curated: DataFrame) -> DataFrame:
    """Compute coverage, measure means, and the index's mean, range, median and peak time per station and day."""
    keys = ["station_name", "reading_day"]
    readings = curated.selectExpr("*", f"{_DAY} AS reading_day")
    daily_means = readings.groupBy(*keys).agg(
        *aliased_columns(readings="count(*)", hours_covered=_HOURS_COVERED),
        *aliased_columns(
            **{name: unrounded_mean(name) for name in MEASURES},
            index_mean="avg(air_index)",
        ),
    )
    index_counts = value_counts(
        readings, keys, "air_index", first_time="min(last_updated_datetime)"
    )
    index_stats = (
        with_ranks(index_counts, keys, "air_index")
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                index_min="min(air_index)",
                index_median=median("air_index"),
                index_max="max(air_index)",
                peak_time="max_by(first_time, air_index)",
            )
        )
    )
    return daily_means.join(index_stats, keys, "left")


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main history table: each station's daily means, index range and coverage."""
    return build_daily_summary(read_table(spark, data_dir, "curated_store"))


def build_calendar_rollup(curated: DataFrame) -> DataFrame:
    """Roll up the index by day, month and all time, per station and network-wide (null ``station_name``)."""
    aggregates = aliased_columns(
        readings="sum(readings)", index_sum="sum(index_sum)", index_max="max(index_max)"
    )
    station_rollup = (
        compute_daily_index(
            curated,
            readings="count(*)",
            index_sum="sum(air_index)",
            index_max="max(air_index)",
        )
        .selectExpr("*", period_labels("reading_day"))
        .groupBy("station_name", "period_label", "grain")
        .agg(*aggregates)
    )
    network_rollup = station_rollup.groupBy("period_label", "grain").agg(
        *aggregates, *aliased_columns(stations="count(*)")
    )
    return (
        station_rollup.selectExpr("*", "1L AS stations")
        .unionByName(network_rollup, allowMissingColumns=True)
        .selectExpr(
            "* EXCEPT (index_sum, index_max)",
            "index_sum / readings AS index_mean",
            "index_max",
        )
    )


def index_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the index at every level of a dashboard's drill-down."""
    return build_calendar_rollup(read_table(spark, data_dir, "curated_store"))


def rank_worst_stations(
    curated: DataFrame, count: int = 10, min_hours: int = 6
) -> DataFrame:
    """Return each day's top ``count`` stations by mean index, with their rank on the previous day.

    Only stations with at least ``min_hours`` of coverage are ranked. A full daily ranking would sort all stations in
    one task, so this selects the top k and derives each previous rank as one plus the number of higher-ranked stations.
    """
    daily_index = compute_daily_index(
        curated, readings="count(*)", hours=_HOURS_COVERED
    )
    daily_index = materialize(daily_index.filter(f"hours >= {min_hours}").drop("hours"))
    rank_expr = "row_number() OVER (PARTITION BY reading_day ORDER BY index_mean DESC, station_name)"
    top_stations = materialize(
        daily_index.selectExpr("*", f"{rank_expr} AS day_rank").filter(
            f"day_rank <= {count}"
        )
    )
    previous_day_means = daily_index.join(
        top_stations.selectExpr(
            "date_sub(reading_day, 1) AS reading_day", "station_name"
        ),
        ["reading_day", "station_name"],
    ).selectExpr("reading_day", "station_name AS leader", "index_mean AS leader_mean")
    previous_ranks = (
        join_lookup(daily_index, materialize(previous_day_means), ["reading_day"])
        .filter(
            "index_mean > leader_mean OR (index_mean = leader_mean AND station_name <= leader)"
        )
        .groupBy(
            *aliased_columns(
                reading_day="date_add(reading_day, 1)", station_name="leader"
            )
        )
        .agg(*aliased_columns(previous_rank="int(count(*))"))
    )
    return top_stations.join(
        previous_ranks, ["reading_day", "station_name"], "left"
    ).select(
        "reading_day",
        "day_rank",
        "station_name",
        "index_mean",
        "readings",
        "previous_rank",
    )


def worst_stations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most polluted stations of each day, with their rank on the previous day."""
    return rank_worst_stations(read_table(spark, data_dir, "curated_store"))


def build_weekly_profile(curated: DataFrame) -> DataFrame:
    """Compute the index's mean, 90th percentile and ratio to the station mean, per station, weekend flag and hour."""
    keys = ["station_name", "is_weekend", "hour_of_day"]
    readings = curated.selectExpr(
        "*",
        "weekday(last_updated_datetime) >= 5 AS is_weekend",
        "hour(last_updated_datetime) AS hour_of_day",
    )
    station_mean = "sum(total) OVER (PARTITION BY station_name) / sum(readings) OVER (PARTITION BY station_name)"
    return (
        with_ranks(value_counts(readings, keys, "air_index"), keys, "air_index")
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                readings="sum(frequency)",
                total="sum(air_index * frequency)",
                index_p90=percentile("air_index", 90),
            )
        )
        .selectExpr(
            *keys,
            "readings",
            "total / readings AS index_mean",
            "index_p90",
            f"try_divide(total / readings, {station_mean}) AS relative_level",
        )
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's hourly weekday and weekend profiles, to reveal rush-hour and night-time pollution."""
    return build_weekly_profile(read_table(spark, data_dir, "curated_store"))


def compute_rolling_means(
    curated: DataFrame,
    pollutants: tuple[str, ...] = ("pm2", "pm10"),
    min_hours: int = 18,
) -> DataFrame:
    """Compute the trailing 24-hour mean of hourly means per station and hour.

    The mean is null if fewer than ``min_hours`` hours in the window have a value.
    """
    window = "OVER (PARTITION BY station_name ORDER BY hour RANGE 23 PRECEDING)"
    rolling_exprs = {}
    for name in pollutants:
        rolling_exprs[f"{name}_hours"] = f"int(count({name}) {window})"
        rolling_exprs[f"{name}_24h"] = (
            f"IF(count({name}) {window} >= {min_hours}, avg({name}) {window}, NULL)"
        )
    return (
        curated.groupBy("station_name", *aliased_columns(hour=_HOUR))
        .agg(*aliased_columns(**{name: unrounded_mean(name) for name in pollutants}))
        .select(
            "station_name",
            *aliased_columns(hour_start=hour_start("hour"), **rolling_exprs),
        )
    )


def rolling_24h_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's trailing 24-hour particulate means, the usual basis for exposure limits."""
    return compute_rolling_means(read_table(spark, data_dir, "curated_store"))


def find_pollution_episodes(
    curated: DataFrame, threshold: float = HIGH_INDEX_THRESHOLD, min_hours: int = 3
) -> DataFrame:
    """Find each station's runs of at least ``min_hours`` consecutive hours with a mean index at or above ``threshold``."""
    return (
        compute_hourly_index(curated)
        .filter(f"index_mean >= {threshold}")
        .selectExpr(
            "*",
            "hour - row_number() OVER (PARTITION BY station_name ORDER BY hour) AS episode",
        )
        .groupBy("station_name", "episode")
        .agg(
            *aliased_columns(
                first_hour=hour_start("min(hour)"),
                last_hour=hour_start("max(hour)"),
                hour_count="count(*)",
                index_mean="avg(index_mean)",
                peak_index="max(index_mean)",
                peak_hour=hour_start("min_by(hour, struct(-index_mean, hour))"),
            )
        )
        .filter(f"hour_count >= {min_hours}")
        .drop("episode")
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sustained periods of high air index at each station, with their duration and peak."""
    return find_pollution_episodes(read_table(spark, data_dir, "curated_store"))


def compute_pollutant_contributions(curated: DataFrame) -> DataFrame:
    """Compute each pollutant's contribution to the index per station and month.

    Reports its mean index points, its share of total points, and the number of rows where it is the top contributor.
    """
    points_sql = ", ".join(index_points(name, name) for name in POLLUTANTS)
    point_totals = {
        f"{name}_points": index_points(name, f"sum({name})") for name in POLLUTANTS
    }
    dominant_counts = {
        f"{name}_leads": f"count_if(leader = {position})"
        for position, name in enumerate(POLLUTANTS, start=1)
    }
    unpivot_columns = {
        name: f"double({name}_points), {name}_leads" for name in POLLUTANTS
    }
    return (
        curated.dropna(subset=POLLUTANTS)
        .selectExpr("*", f"array({points_sql}) AS points")
        .selectExpr("*", "array_position(points, array_max(points)) AS leader")
        .groupBy("station_name", *aliased_columns(month_start=f"trunc({_DAY}, 'MM')"))
        .agg(*aliased_columns(readings="count(*)", **point_totals, **dominant_counts))
        .selectExpr(
            "*", stack_expr("pollutant", "points, leading_rows", unpivot_columns)
        )
        .selectExpr(
            "station_name",
            "month_start",
            "pollutant",
            "points / readings AS mean_points",
            f"try_divide(points, double({' + '.join(point_totals)})) AS points_share",
            "leading_rows",
        )
    )


def pollutant_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pollutant drives each station's air index, by month."""
    return compute_pollutant_contributions(read_table(spark, data_dir, "curated_store"))
