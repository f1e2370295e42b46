"""Distributed running aggregates, row numbering and run detection that avoid sorting a whole group in one task.

A standard window shuffles all rows for a key to a single task. These operators split the sort range into blocks,
evaluate windows within each block, and then combine the results using only per-block summaries.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from airsift.functions import aliased_columns, stack_expr
from airsift.functions.times import day_of

BLOCK_BITS = 18


class RunningAggregate(NamedTuple):
    """An aggregate of the SQL expression ``value`` over all rows strictly before or after the current row."""

    function: Literal["sum", "min", "max"]
    value: str
    side: Literal["before", "after"] = "before"

    def over(self, partition_cols: Sequence[str], order_cols: Sequence[str]) -> str:
        # Reverse the sort for "after", because Spark evaluates UNBOUNDED FOLLOWING frames in quadratic time.
        direction = "ASC" if self.side == "before" else "DESC"
        partition_by = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        order_by = ", ".join(f"{column} {direction}" for column in order_cols)
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window_expr = f"{self.function}({self.value}) OVER ({partition_by} ORDER BY {order_by} {frame})"
        return f"coalesce({window_expr}, 0)" if self.function == "sum" else window_expr

    def combine(self, left: str, right: str) -> str:
        template = {
            "sum": "{} + {}",
            "min": "least({}, {})",
            "max": "greatest({}, {})",
        }[self.function]
        return template.format(left, right)


def number_blocks(column: str) -> list[list[str]]:
    """Return two block levels for a unique integer column. Each block has at most 2**BLOCK_BITS members."""
    return [
        [f"shiftright({column}, {2 * BLOCK_BITS})"],
        [f"shiftright({column}, {BLOCK_BITS})"],
    ]


def day_blocks(time_col: str) -> list[list[str]]:
    """Return a single block level with one block per calendar day."""
    return [[day_of(time_col)]]


def with_running_aggregates(
    df: DataFrame,
    aggs: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order_cols: Sequence[str],
    blocks: Sequence[Sequence[str]],
) -> DataFrame:
    """Add running aggregates per key, ordered by ``order_cols``. Over an empty frame, sum is 0 and min and max are null.

    ``blocks`` lists levels from coarse to fine, each made of SQL expressions that are non-decreasing in the sort order.
    Key and order columns must not be null.
    """
    levels = [
        [f"_block_{depth}_{index}" for index in range(len(level))]
        for depth, level in enumerate(blocks)
    ]
    block_exprs = {
        name: sql
        for names, level in zip(levels, blocks)
        for name, sql in zip(names, level)
    }
    return _prefix_scan(
        df.select("*", *aliased_columns(**block_exprs)), aggs, keys, order_cols, levels
    ).drop(*block_exprs)


def _prefix_scan(
    df: DataFrame,
    aggs: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order_cols: Sequence[str],
    levels: list[list[str]],
) -> DataFrame:
    block_keys = [*keys, *(column for level in levels for column in level)]
    local_df = df.select(
        "*",
        *aliased_columns(
            **{name: agg.over(block_keys, order_cols) for name, agg in aggs.items()}
        ),
    )
    if not levels:
        return local_df
    totals = {
        f"{name}_total": f"{agg.function}({agg.value})" for name, agg in aggs.items()
    }
    carry_aggs = {
        f"{name}_carry": agg._replace(value=f"{name}_total")
        for name, agg in aggs.items()
    }
    carry_df = _prefix_scan(
        df.groupBy(*block_keys).agg(*aliased_columns(**totals)),
        carry_aggs,
        keys,
        levels[-1],
        levels[:-1],
    )
    combined_exprs = {
        name: agg.combine(name, f"{name}_carry") for name, agg in aggs.items()
    }
    return local_df.join(carry_df, block_keys, "left").select(
        *df.columns, *aliased_columns(**combined_exprs)
    )


def with_surrogate_ids(
    df: DataFrame, order_cols: Sequence[str], after: int = 0
) -> DataFrame:
    """Add a sequential ``id`` starting at ``after + 1``, ordered by integer columns that form a unique key."""
    *batch_cols, arrival_col = order_cols
    blocks = number_blocks(arrival_col)
    if batch_cols:
        blocks = [
            [*batch_cols[:-1], *number_blocks(batch_cols[-1])[-1]],
            [batch_cols[-1], *blocks[-1]],
        ]
    numbered_df = with_running_aggregates(
        df, {"_earlier": RunningAggregate("sum", "1")}, [], order_cols, blocks
    )
    return numbered_df.selectExpr(f"_earlier + {after + 1}L AS id", *df.columns)


def find_constant_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    series: Mapping[str, str],
    min_length: int = 1,
) -> DataFrame:
    """Find maximal runs of consecutive equal values in each named SQL series. Rows must be unique by keys and time.

    Returns the keys, ``series``, ``value``, ``first_time``, ``last_time``, ``length`` and ``next_time`` (the timestamp
    of the row after the run) for runs of at least ``min_length`` rows. Runs are first detected per day. Only a day's
    first and last runs can span days, so only those are merged per key; the rest remain partitioned by day.
    """
    runs_df = _find_daily_runs(df, keys, time_col, series).filter(
        f"opens_day OR next_time IS NULL OR length >= {min_length}"
    )
    partition_cols = [*keys, "series", "inner_day"]
    window = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY start)"
    return (
        runs_df.selectExpr(
            "*",
            f"IF(opens_day OR next_time IS NULL, NULL, {day_of('start')}) AS inner_day",
        )
        .selectExpr(
            "* EXCEPT (next_time)",
            f"opens_day AND lag(struct(value)) {window} <=> struct(value) AS continues",
            f"coalesce(next_time, lead(start) {window}) AS next_time",
        )
        .selectExpr("*", f"max(IF(continues, NULL, start)) {window} AS first_time")
        .groupBy(*partition_cols, "value", "first_time")
        .agg(
            *aliased_columns(
                last_time="max(last_time)",
                length="sum(length)",
                next_time="max_by(next_time, start)",
            )
        )
        .filter(f"length >= {min_length}")
        .drop("inner_day")
    )


def _find_daily_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, series: Mapping[str, str]
) -> DataFrame:
    """Find the runs within each day. All series share one sort, and each run is emitted from its last row."""
    day_window = f"OVER (PARTITION BY {', '.join(keys)}, day ORDER BY time)"
    boundary_exprs = {
        "place": f"row_number() {day_window}",
        "next_time": f"lead(time) {day_window}",
    }
    run_start_exprs = {}
    for name in series:
        boundary_exprs[f"{name}_starts"] = (
            f"lag(time) {day_window} IS NULL OR NOT lag({name}) {day_window} <=> {name}"
        )
        boundary_exprs[f"{name}_ends"] = (
            f"lead(time) {day_window} IS NULL OR NOT lead({name}) {day_window} <=> {name}"
        )
        run_start_exprs[f"{name}_time"] = (
            f"max(IF({name}_starts, time, NULL)) {day_window}"
        )
        run_start_exprs[f"{name}_place"] = (
            f"max(IF({name}_starts, place, NULL)) {day_window}"
        )
    cols_by_series = {
        name: f"{name}, {name}_ends, {name}_time, {name}_place" for name in series
    }
    unpivot_expr = stack_expr(
        "series", "value, ends, start, start_place", cols_by_series
    )
    return (
        df.select(
            *keys, *aliased_columns(time=time_col, day=day_of(time_col), **series)
        )
        .select("*", *aliased_columns(**boundary_exprs))
        .select("*", *aliased_columns(**run_start_exprs))
        .selectExpr(*keys, "time", "place", "next_time", unpivot_expr)
        .filter("ends")
        .selectExpr(
            *keys,
            "series",
            "value",
            "start",
            "time AS last_time",
            "next_time",
            "place - start_place + 1 AS length",
            "start_place = 1 AS opens_day",
        )
    )
