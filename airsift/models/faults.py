"""Rank all sensors by how likely they are to be drifting or faulty.

Weather also affects neighbouring stations, and a local source also affects the station's other exhaust sensors. The
residual after removing both signals is attributed to the sensor itself. This residual and a few simple symptoms are
each scored against a network-wide baseline for the sensor type, estimated from the median and interquartile range.
"""

from pyspark.sql import DataFrame, SparkSession

from airsift.functions import sql_string_list, aliased_columns, stack_expr
from airsift.functions.times import day_of
from airsift.operators.ordered import RunningAggregate, with_running_aggregates
from airsift.operators.skew import join_lookup
from airsift.reports.sensors import find_stuck_runs
from airsift.reports.spatial import with_neighbour_median
from airsift.reports.stations import station_sites
from airsift.schema import POLLUTANTS, SENSOR_RANGE_COLUMNS
from airsift.sources.tables import read_table
from airsift.storage.scratch import materialize

# Minimum z-score scale per symptom, so that tiny deviations do not score highly in a network with little variance.
# The first three are on a natural log scale, where 0.1 is about ten percent; the others are fractions of the readings.
SYMPTOMS = {
    "drift": 0.05,
    "offset": 0.1,
    "erratic": 0.03,
    "stuck": 0.02,
    "dead": 0.02,
    "missing": 0.02,
    "swapped": 0.02,
}

MIN_DAILY_OBSERVATIONS = 6

# Pseudocount of healthy readings that smooths the symptom rates, so that a small sample cannot flag a sensor.
PRIOR_READINGS = 20

# Pollutants co-emitted by traffic and combustion, so these sensors can be cross-checked within a station.
EXHAUST_SENSORS = (*POLLUTANTS, "no")

# Temperature has no natural zero, so its level is linear, not logarithmic. Three degrees count as ten percent.
_IS_TEMPERATURE_SENSOR = "sensor = 'temprature'"
_DEGREES_PER_LEVEL = 30

_SENSOR_KEYS = ["station_name", "sensor"]


def _daily_sensor_stats(raw: DataFrame) -> DataFrame:
    ranges = {
        name: f"double({high}), double({low})"
        for name, (high, low) in SENSOR_RANGE_COLUMNS.items()
    }
    has_min_observations = f"count(level) >= {MIN_DAILY_OBSERVATIONS}"
    return (
        raw.filter("lastupdatedatetime IS NOT NULL")
        .selectExpr(
            "station_name",
            f"{day_of('lastupdatedatetime')} AS day",
            stack_expr("sensor", "high, low", ranges),
        )
        .selectExpr(
            "*",
            f"IF({_IS_TEMPERATURE_SENSOR}, (high + low) / 2 / {_DEGREES_PER_LEVEL}, ln((high + low) / 2)) AS level",
        )
        .groupBy(*_SENSOR_KEYS, "day")
        .agg(
            *aliased_columns(
                readings="count(*)",
                missing="count_if(high IS NULL OR low IS NULL)",
                dead=f"count_if(IF({_IS_TEMPERATURE_SENSOR}, high = 0 AND low = 0, high + low <= 0))",
                swapped="count_if(high < low)",
                level=f"IF({has_min_observations}, avg(level), NULL)",
                noise=f"IF({has_min_observations}, stddev(level), NULL)",
            )
        )
    )


def _subtract_common_signal(value: str) -> str:
    is_exhaust = f"sensor IN ({sql_string_list(EXHAUST_SENSORS)})"
    common_signal = (
        f"median(IF({is_exhaust}, {value}, NULL)) OVER (PARTITION BY station_name, day)"
    )
    return f"{value} - IF({is_exhaust}, {common_signal}, 0)"


def _sensor_residual_stats(daily_stats: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each sensor's residual trend, mean and noise after adjusting for neighbours and co-located sensors."""
    levels = daily_stats.filter("level IS NOT NULL").select(
        *_SENSOR_KEYS, "day", "level", "noise"
    )
    network_levels = materialize(
        levels.groupBy("sensor").agg(*aliased_columns(network_level="avg(level)"))
    )
    sensor_window = "OVER (PARTITION BY station_name, sensor)"
    deviations = materialize(
        join_lookup(levels, network_levels, ["sensor"]).selectExpr(
            "*", f"level - median(level) {sensor_window} AS swing"
        )
    )
    neighbour_deviations = with_neighbour_median(
        deviations.select(*_SENSOR_KEYS, "day", "swing"),
        sites,
        ["sensor", "day"],
        "swing",
    )
    # Fall back to the network-wide mean deviation when a station has too few neighbours.
    network_deviations = materialize(
        deviations.groupBy("sensor", "day").agg(
            *aliased_columns(network_swing="avg(swing)")
        )
    )
    return (
        join_lookup(deviations, network_deviations, ["sensor", "day"])
        .join(
            neighbour_deviations.filter("neighbours >= 3").drop("swing"),
            [*_SENSOR_KEYS, "day"],
            "left",
        )
        .selectExpr(
            "*",
            "level - network_level - coalesce(neighbour_median, network_swing) AS local",
        )
        .selectExpr(
            *_SENSOR_KEYS,
            f"{_subtract_common_signal('local')} AS own_level",
            f"{_subtract_common_signal('noise')} AS own_noise",
            "percent_rank() OVER (PARTITION BY station_name, sensor ORDER BY day) AS age",
        )
        .groupBy(*_SENSOR_KEYS)
        .agg(
            *aliased_columns(
                # Shrink the slope towards zero, since a trend fitted to only a few days is unreliable.
                drift="try_divide(covar_pop(own_level, age), var_pop(age)) * count(*) / (count(*) + 4)",
                offset="avg(own_level)",
                erratic="avg(own_noise)",
            )
        )
    )


def compute_sensor_symptoms(raw: DataFrame) -> DataFrame:
    """Return the ``readings`` count and the value of each of the ``SYMPTOMS`` per station and sensor."""
    daily_stats = materialize(_daily_sensor_stats(raw))
    count_columns = ("missing", "dead", "swapped")
    counts = daily_stats.groupBy(*_SENSOR_KEYS).agg(
        *aliased_columns(
            **{name: f"sum({name})" for name in ("readings", *count_columns)}
        )
    )
    runs = find_stuck_runs(raw, sensors=SENSOR_RANGE_COLUMNS).withColumnRenamed(
        "pollutant", "sensor"
    )
    stuck_counts = (
        runs.filter("stuck_max != 0")
        .groupBy(*_SENSOR_KEYS)
        .agg(*aliased_columns(stuck="sum(readings)"))
    )
    residual_stats = _sensor_residual_stats(
        daily_stats, station_sites(raw.withColumnRenamed("lattitude", "latitude"))
    )
    return (
        counts.join(stuck_counts, _SENSOR_KEYS, "left")
        .join(residual_stats, _SENSOR_KEYS, "left")
        .fillna(0)
        .selectExpr(
            *_SENSOR_KEYS,
            "readings",
            "drift",
            "offset",
            "erratic",
            *(
                f"{name} / (readings + {PRIOR_READINGS}) AS {name}"
                for name in ("stuck", *count_columns)
            ),
        )
    )


def rank_sensors(symptoms: DataFrame) -> DataFrame:
    """Add each sensor's ``main_symptom``, ``fault_score`` (its largest absolute robust z-score) and ``fault_rank``."""
    symptoms = materialize(symptoms)
    quartiles = {
        f"{name}_normal": f"percentile_approx({name}, array(0.25, 0.5, 0.75))"
        for name in SYMPTOMS
    }
    scores = ", ".join(
        f"abs({name} - {name}_normal[1]) / greatest(({name}_normal[2] - {name}_normal[0]) / 1.349D, {min_scale}D)"
        for name, min_scale in SYMPTOMS.items()
    )
    baselines = materialize(
        symptoms.groupBy("sensor").agg(*aliased_columns(**quartiles))
    )
    scored = (
        join_lookup(symptoms, baselines, ["sensor"])
        .selectExpr(*symptoms.columns, f"array({scores}) AS scores")
        .selectExpr(
            "* EXCEPT (scores)",
            "round(array_max(scores), 6) AS fault_score",
            f"elt(int(array_position(scores, array_max(scores))), {sql_string_list(SYMPTOMS)}) AS main_symptom",
        )
    )
    sort_keys = ["-fault_score", *_SENSOR_KEYS]
    bucket_exprs = [["floor(-log1p(fault_score) * 1000)"]]
    return with_running_aggregates(
        scored, {"worse": RunningAggregate("sum", "1")}, [], sort_keys, bucket_exprs
    ).selectExpr(
        "worse + 1 AS fault_rank",
        *_SENSOR_KEYS,
        "fault_score",
        "main_symptom",
        "readings",
        *SYMPTOMS,
    )


def detect_faulty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every station's 14 sensors from most to least likely to be drifting or faulty, with supporting metrics."""
    return rank_sensors(
        compute_sensor_symptoms(read_table(spark, data_dir, "raw_store"))
    )
