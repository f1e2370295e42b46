"""Single-pass pairwise Pearson correlations computed from exact sums."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame

from airsift.functions import aliased_columns

_LOW_BITS = 27


def compute_pairwise_correlations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], min_rows: int
) -> DataFrame:
    """Return ``measure_a``, ``measure_b``, ``readings`` and ``correlation`` per key and pair of ``columns``.

    Columns must have two decimal places. Each pair uses the rows where both values are non-null and non-zero. The
    correlation is null if there are fewer than ``min_rows`` such rows or either column is constant.

    To avoid exploding rows per pair, they are pre-aggregated by a bitmask of populated columns, and each pair sums the
    groups containing both its columns. Values are scaled to integer hundredths, which avoids catastrophic cancellation
    and detects constant columns exactly.
    """
    indexes = range(len(columns))
    products = list(combinations_with_replacement(indexes, 2))
    presence_mask = " + ".join(
        f"IF(v{index} = 0, 0, {1 << index})" for index in indexes
    )

    # Sum the high and low bits of each product separately, per input partition, to avoid 64-bit overflow.
    high_sums = ", ".join(
        f"sum(shiftright(v{a} * v{b}, {_LOW_BITS}))" for a, b in products
    )
    low_sums = ", ".join(
        f"sum((v{a} * v{b}) & {(1 << _LOW_BITS) - 1})" for a, b in products
    )
    totals = ", ".join(f"sum(v{index})" for index in indexes)
    partial_sums_df = (
        df.selectExpr(
            *keys,
            *(
                f"zeroifnull(bigint({name} * 100)) AS v{index}"
                for index, name in enumerate(columns)
            ),
        )
        .groupBy(
            *keys, *aliased_columns(pattern=presence_mask, part="spark_partition_id()")
        )
        .agg(
            *aliased_columns(
                size="count(*)",
                totals=f"array({totals})",
                high=f"array({high_sums})",
                low=f"array({low_sums})",
            )
        )
    )

    pairs = ", ".join(
        f"struct('{columns[a]}', '{columns[b]}', {a}, {b}, "
        f"{products.index((a, a))}, {products.index((b, b))}, {products.index((a, b))})"
        for a, b in combinations(indexes, 2)
    )

    def sum_expr(expr: str) -> str:
        return f"sum(IF(getbit(pattern, a) + getbit(pattern, b) = 2, CAST({expr} AS DECIMAL(28, 0)), 0))"

    def scaled_covariance_expr(product: str, left: str, right: str) -> str:
        product_sum = sum_expr(f"high[{product}] * {1 << _LOW_BITS}BD + low[{product}]")
        return f"double({sum_expr('size')} * {product_sum} - {sum_expr(f'totals[{left}]')} * {sum_expr(f'totals[{right}]')})"

    return (
        partial_sums_df.selectExpr(
            "*", f"inline(array({pairs})) AS (measure_a, measure_b, a, b, aa, bb, ab)"
        )
        .groupBy(*keys, "measure_a", "measure_b")
        .agg(
            *aliased_columns(
                readings=f"bigint({sum_expr('size')})",
                joint=scaled_covariance_expr("ab", "a", "b"),
                scale=f"sqrt({scaled_covariance_expr('aa', 'a', 'a')} * {scaled_covariance_expr('bb', 'b', 'b')})",
            )
        )
        .selectExpr(
            "* EXCEPT (joint, scale)",
            f"IF(readings >= {min_rows} AND scale > 0, least(1D, greatest(-1D, joint / scale)), NULL) AS correlation",
        )
    )
