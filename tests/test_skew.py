"""Tests that operators which split skewed keys return the same results as their standard equivalents."""

import itertools
import math
import random
import statistics
from datetime import timedelta

import pytest

from airsift.functions import aliased_columns
from airsift.operators.ordered import (
    RunningAggregate,
    find_constant_runs,
    with_surrogate_ids,
    with_running_aggregates,
)
from airsift.operators.quantiles import median, percentile, value_counts, with_ranks
from airsift.operators.skew import join_lookup, salted_join
from tests.support import NOON, assert_same_rows, get_physical_plan, session_setting


def skewed_df(spark):
    """Return a DataFrame where a third of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 50 THEN id % 500 END"
    return spark.range(0, 9000, 1, 4).selectExpr("id", f"{key_expr} AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_salted_join_matches_standard_join(spark, how):
    lookup_df = spark.range(800).selectExpr("id DIV 2 AS key", "id AS value")
    joined_df = salted_join(
        skewed_df(spark), lookup_df, ["key"], how, rows_per_salt=100
    )
    assert_same_rows(joined_df, skewed_df(spark).join(lookup_df, "key", how))


@pytest.mark.alone
def test_salted_join_spreads_hot_key_across_partitions(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        joined_df = salted_join(
            skewed_df(spark), spark.range(500).toDF("key"), ["key"], rows_per_salt=50
        )
        partition_counts = (
            joined_df.groupBy(*aliased_columns(task="spark_partition_id()"))
            .agg(*aliased_columns(rows="count_if(key = 0)"))
            .collect()
        )
    assert max(partition.rows for partition in partition_counts) < 3000 / 3


@pytest.mark.alone
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_salted_join_spreads_hot_key_with_precomputed_counts(spark, how):
    counts_df = (
        skewed_df(spark).groupBy("key").agg(*aliased_columns(row_count="count(*)"))
    )
    lookup_df = spark.range(0 if how == "left" else 1, 400).toDF("key")
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        joined_df = salted_join(
            skewed_df(spark),
            lookup_df,
            ["key"],
            how,
            rows_per_salt=50,
            counts=counts_df,
        )
        partition_counts = (
            joined_df.groupBy(*aliased_columns(task="spark_partition_id()"))
            .agg(*aliased_columns(rows="count_if(key = 0)"))
            .collect()
        )
    assert 0 < max(partition.rows for partition in partition_counts) < 3000 / 3
    assert_same_rows(joined_df, skewed_df(spark).join(lookup_df, "key", how))


@pytest.mark.alone
@pytest.mark.parametrize(
    ("threshold", "is_shuffled"), [("1MB", False), ("1k", True), ("-1", True)]
)
def test_lookup_is_broadcast_only_within_threshold(spark, threshold, is_shuffled):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        plan = get_physical_plan(
            join_lookup(skewed_df(spark), spark.range(500).toDF("key"), ["key"])
        )
    assert ("SortMergeJoin" in plan) == is_shuffled


def test_running_aggregates_match_window_functions_across_blocks(spark):
    df = spark.range(-700, 700).selectExpr(
        "id", "pmod(hash(id), 3) AS key", "IF(id % 40 = 0, hash(id), NULL) AS value"
    )
    frames = {
        "before": "UNBOUNDED PRECEDING AND 1 PRECEDING",
        "after": "1 FOLLOWING AND UNBOUNDED FOLLOWING",
    }
    aggregates, expected_exprs = {}, {}
    for function, direction in itertools.product(("sum", "min", "max"), frames):
        window_expr = f"{function}(value) OVER (PARTITION BY key ORDER BY id ROWS BETWEEN {frames[direction]})"
        aggregates[f"{function}_{direction}"] = RunningAggregate(
            function, "value", direction
        )
        expected_exprs[f"{function}_{direction}"] = (
            f"zeroifnull({window_expr})" if function == "sum" else window_expr
        )
    blocks = [["shiftright(id, 7)"], ["shiftright(id, 3)"]]
    assert_same_rows(
        with_running_aggregates(df, aggregates, ["key"], ["id"], blocks),
        df.select("*", *aliased_columns(**expected_exprs)),
    )


@pytest.mark.parametrize(
    "order", [["arrival"], ["batch", "arrival"], ["source", "batch", "arrival"]]
)
def test_surrogate_ids_are_consecutive_for_sparse_and_negative_sort_keys(spark, order):
    df = spark.range(2000).selectExpr(
        "id % 3 AS source",
        "IF(id % 2 = 0, 5, hash(id % 50)) AS batch",
        "IF(id < 1500, id * 997, xxhash64(id)) AS arrival",
    )
    assert [
        row.id
        for row in with_surrogate_ids(df, order, after=41).orderBy(*order).collect()
    ] == list(range(42, 2042))


@pytest.mark.parametrize("shortest", [1, 4])
def test_constant_runs_are_merged_across_days(spark, shortest):
    rng, rows, expected = random.Random(3), [], []
    for key, max_repeats in {"restless": 2, "mixed": 9, "steady": 60}.items():
        values = [
            value
            for _ in range(40)
            for value in [rng.choice([1, 2, None])] * rng.randint(1, max_repeats)
        ]
        hours = itertools.accumulate(rng.choice([1, 2, 5, 60]) for _ in values)
        times = [NOON + timedelta(hours=hour) for hour in hours] + [None]
        rows += [(key, time, value) for time, value in zip(times, values)]
        for value, run in itertools.groupby(range(len(values)), values.__getitem__):
            run = list(run)
            span = {
                "first_time": times[run[0]],
                "last_time": times[run[-1]],
                "next_time": times[run[-1] + 1],
            }
            expected += [{"key": key, "value": value, "length": len(run)} | span] * (
                len(run) >= shortest
            )
    series_df = spark.createDataFrame(rows, "key STRING, time TIMESTAMP_NTZ, value INT")
    assert_same_rows(
        find_constant_runs(
            series_df, ["key"], "time", {"level": "value"}, shortest
        ).drop("series"),
        expected,
    )


@pytest.mark.parametrize("band", [None, "shiftright(value, 3)"])
def test_percentiles_are_exact(spark, band):
    rng = random.Random(5)
    groups = {
        size: sorted(rng.randint(-60, 60) for _ in range(size))
        for size in (1, 2, 19, 20, 100, 501)
    }
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(pairs, "key INT, value INT")
    ranked_df = with_ranks(value_counts(df, ["key"], "value"), ["key"], "value", band)
    expected = [
        {
            "key": size,
            "middle": float(statistics.median(values)),
            "high": values[math.ceil(95 * size / 100) - 1],
        }
        for size, values in groups.items()
    ]
    assert_same_rows(
        ranked_df.groupBy("key").agg(
            *aliased_columns(middle=median("value"), high=percentile("value", 95))
        ),
        expected,
    )
