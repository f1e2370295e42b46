"""SQL expressions for the eight measures of a reading, mean imputation and the air index."""

from collections.abc import Mapping
from decimal import Decimal

# The weight of each pollutant in the air index, and the factor applied to their sum.
INDEX_WEIGHTS = {"pm2": 0.05, "pm10": 0.025, "no2": 0.015, "so2": 0.05, "co": 0.05}
INDEX_SCALE = 10

# Maps each measure computed as a range midpoint to the sensor that reports its min and max.
RANGE_SENSOR = {
    "pm2": "pm2",
    "pm10": "pm10",
    "no2": "no2",
    "so2": "so2",
    "co": "co",
    "temperature": "temprature",
}


def range_midpoint_unrounded(sensor: str) -> str:
    """Compute the unrounded midpoint of a sensor's range; null if either bound is null."""
    return f"(({sensor}_max + {sensor}_min) / 2)"


def range_midpoint(sensor: str) -> str:
    """Compute the midpoint of a sensor's range, rounded half away from zero to two decimals."""
    return f"round({range_midpoint_unrounded(sensor)}, 2)"


def measure(name: str) -> str:
    """Derive one of the eight measures from a reading's columns, which must be doubles."""
    return range_midpoint(RANGE_SENSOR[name]) if name in RANGE_SENSOR else name


def is_observation(value: str) -> str:
    """Check whether a value is a valid observation. Negatives are valid; zero is not, as a failed sensor reports it."""
    return f"{value} != 0"


def observation_count(name: str) -> str:
    """Aggregate: count the valid observations of a measure."""
    return f"count_if({is_observation(name)})"


def decimal_sum(name: str) -> str:
    """Aggregate: sum a measure as a decimal. Unlike a sum of doubles, the result does not depend on row order."""
    if name in RANGE_SENSOR:
        return f"(sum(CAST(rint({name} * 100) AS BIGINT)) * 0.01BD)"
    return f"sum(CAST({name} AS DECIMAL(28, 20)))"


def fill_value(total: str, count: str) -> str:
    """Compute the imputed value for a missing measure: the mean of the observations, or 0 if there are none."""
    return f"coalesce(try_divide(CAST({total} AS DOUBLE), {count}), 0D)"


def unrounded_mean(column: str) -> str:
    """Aggregate: compute the unrounded mean of a decimal column. ``avg`` would round it to six decimals."""
    return f"try_divide(CAST(sum({column}) AS DOUBLE), count({column}))"


def score(weights: Mapping[str, float] = INDEX_WEIGHTS) -> str:
    """Compute the unrounded index. Terms are summed as doubles from left to right; the order affects rounding ties."""
    terms = " + ".join(
        f"{pollutant} * {weight}D" for pollutant, weight in weights.items()
    )
    return f"(({terms}) * {INDEX_SCALE})"


def air_index(weights: Mapping[str, float] = INDEX_WEIGHTS) -> str:
    """Round the :func:`score` half away from zero to an integer."""
    return f"try_cast(round({score(weights)}, 0) AS INT)"


def index_points(pollutant: str, amount: str) -> str:
    """Compute the exact index contribution of a decimal amount of a pollutant."""
    return f"({amount} * {(Decimal(str(INDEX_WEIGHTS[pollutant])) * INDEX_SCALE).normalize()}BD)"
