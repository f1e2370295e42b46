"""Exact medians and percentiles computed from value counts, so no single task holds all rows of a group.

Call :func:`value_counts`, then :func:`with_ranks`, then group by the keys and apply the aggregates below.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airsift.functions import aliased_columns
from airsift.operators.ordered import RunningAggregate, with_running_aggregates


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, **aggregates: str
) -> DataFrame:
    """Return one row per key and non-null value, with its ``frequency`` and any additional SQL aggregates."""
    non_null_df = df.filter(f"{value_col} IS NOT NULL")
    return non_null_df.groupBy(*keys, value_col).agg(
        *aliased_columns(frequency="count(*)", **aggregates)
    )


def with_ranks(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, band: str | None = None
) -> DataFrame:
    """Add ``last_rank``, each value's highest 1-based rank in ascending order within its group, and ``group_size``.

    Without ``band``, one task sorts each group's distinct values, which suits values with a fixed resolution and range.
    If cardinality grows with the row count, pass ``band``, a SQL bucketing expression that is non-decreasing in the value.
    """
    if band is None:
        partition_by = f"PARTITION BY {', '.join(keys)}"
        return counts_df.selectExpr(
            "*",
            f"sum(frequency) OVER ({partition_by} ORDER BY {value_col} ROWS UNBOUNDED PRECEDING) AS last_rank",
            f"sum(frequency) OVER ({partition_by}) AS group_size",
        )
    aggs = {
        "_below": RunningAggregate("sum", "frequency"),
        "_above": RunningAggregate("sum", "frequency", "after"),
    }
    return with_running_aggregates(
        counts_df, aggs, keys, [value_col], [[band]]
    ).selectExpr(
        *counts_df.columns,
        "_below + frequency AS last_rank",
        "_below + frequency + _above AS group_size",
    )


def percentile(value_col: str, percent: int) -> str:
    """Return a SQL aggregate for the nearest-rank percentile: rank ceil(percent * n / 100) of a group's n values."""
    return f"min(IF(last_rank * 100 >= group_size * {percent}, {value_col}, NULL))"


def median(value_col: str) -> str:
    """Return a SQL aggregate for the median as a double, averaging the two middle values of an even-sized group."""
    upper_median = f"min(IF(last_rank * 2 > group_size, {value_col}, NULL))"
    return f"({percentile(value_col, 50)} / 2D + {upper_median} / 2D)"
