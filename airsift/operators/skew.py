"""Skew-resistant joins and top-N selection for data dominated by one station, batch or file."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from airsift.functions import aliased_columns

ROWS_PER_SALT = 100_000
SALTED_KEYS = 10_000
BLOOM_FILTER_BITS = 1 << 25


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by the SQL ``order_by`` clause. Null keys are treated as equal.

    Spark also applies the ``row_number`` limit before the shuffle, so each input partition shuffles at most ``limit``
    rows per key regardless of skew.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        df.selectExpr("*", f"{rank_expr} AS _place")
        .filter(f"_place <= {limit}")
        .drop("_place")
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` with a ``lookup_df`` that has few rows per key.

    The lookup is scanned first to estimate its size, so it should be materialized. It is broadcast if it fits the
    session's broadcast threshold; otherwise hot keys are salted. ``how`` must be inner or one of the left join types.
    If a per-key ``row_count`` is available, pass it as ``counts`` to detect hot keys without another scan.
    """
    if _fits_size_limit(lookup_df, _broadcast_threshold(df.sparkSession)):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, counts=counts)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join that salts hot keys across tasks and replicates only their lookup rows.

    At most the ``SALTED_KEYS`` most frequent keys are salted, which bounds the broadcast size. Any hot key beyond that
    limit holds less than 1 / ``SALTED_KEYS`` of the rows and is joined without salting.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS _key"
    hashed_df = df.selectExpr("*", key_hash)
    if counts is None:
        candidates_df, count_expr = hashed_df, "count(*)"
    else:
        candidates_df = counts.filter(f"row_count > {rows_per_salt}").selectExpr(
            "*", key_hash
        )
        count_expr = "sum(row_count)"
    hot_keys_df = broadcast(
        candidates_df.groupBy("_key")
        .agg(*aliased_columns(_salts=f"ceil({count_expr} / {rows_per_salt})"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_key")
        .limit(SALTED_KEYS)
    )
    # The salt must be deterministic across task retries. Including the partition ID spreads out identical rows.
    salt_expr = f"pmod(xxhash64(spark_partition_id(), {', '.join(df.columns)}), coalesce(_salts, 1))"
    salted_df = hashed_df.join(hot_keys_df, "_key", "left").selectExpr(
        *df.columns, f"{salt_expr} AS _salt"
    )
    replicated_df = (
        lookup_df.selectExpr("*", key_hash)
        .join(hot_keys_df, "_key", "left")
        .selectExpr(
            *lookup_df.columns,
            "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt",
        )
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def selective_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with a materialized lookup that matches few rows of ``df``, avoiding a full shuffle of ``df``."""
    if _fits_size_limit(lookup_df, _broadcast_threshold(df.sparkSession)):
        return df.join(broadcast(lookup_df), list(keys))
    return bloom_filter_by_keys(df, lookup_df, keys).join(lookup_df, list(keys))


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` without shuffling it, using a Bloom filter built from ``keys_df``. False positives may remain.

    The filter size is fixed at ``BLOOM_FILTER_BITS`` bits, so more keys only increase the false positive rate.
    """
    bit_position = f"pmod(xxhash64({', '.join(keys)}), {BLOOM_FILTER_BITS})"
    word = f"{bit_position} DIV 64"
    bit = f"int({bit_position} % 64)"
    bitmap_df = keys_df.groupBy(*aliased_columns(_word=word)).agg(
        *aliased_columns(_bits=f"bit_or(shiftleft(1L, {bit}))")
    )
    return df.join(
        broadcast(bitmap_df),
        expr(f"{word} = _word AND getbit(_bits, {bit}) = 1"),
        "left_semi",
    )


def _fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the estimated in-memory size, rather than the compressed file size, is at most ``max_bytes``.

    A single task sums the row sizes and stops once the fixed per-row overhead alone would exceed the limit.
    """
    fixed_bytes = 8 * (1 + len(df.columns))
    size_exprs = [
        f"octet_length(`{name}`)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    size_exprs += [
        f"octet_length(string(`{name}`))" for name, dtype in df.dtypes if "<" in dtype
    ]
    sizes_df = df.selectExpr(
        " + ".join([f"{fixed_bytes}L", *(f"zeroifnull({size})" for size in size_exprs)])
        + " AS size"
    )
    limited_df = sizes_df.coalesce(1).limit(max(max_bytes, 0) // fixed_bytes + 1)
    return limited_df.selectExpr("zeroifnull(sum(size))").collect()[0][0] <= max_bytes


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
