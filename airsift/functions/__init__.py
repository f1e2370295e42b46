"""Row-level transformations written as Spark SQL expressions.

These functions take and return SQL strings for ``selectExpr``, ``where`` and :func:`aliased_columns`. A reading has
28 columns and a stream rebuilds its plans on every trigger; a SQL string costs one JVM call per column, whereas
``Column`` arithmetic costs several calls per operator.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword name, for ``select``, ``groupBy`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def sql_string_list(words: Iterable[str]) -> str:
    """Format ``words`` as comma-separated SQL string literals, without escaping."""
    return ", ".join(f"'{word}'" for word in words)


def stack_expr(label_column: str, columns: str, rows: dict[str, str]) -> str:
    """Build an unpivot with one row per entry of ``rows``: its key as ``label_column``, its SQL as ``columns``."""
    entries = ", ".join(f"'{name}', {sql}" for name, sql in rows.items())
    return f"stack({len(rows)}, {entries}) AS ({label_column}, {columns})"


def count_non_null(values: Sequence[str]) -> str:
    """Count the non-null values in a row."""
    return f"({' + '.join(f'int({value} IS NOT NULL)' for value in values)})"


def row_median(values: Sequence[str]) -> str:
    """Compute the median of a row's non-null values, averaging the middle two if the count is even."""
    sorted_values = f"sort_array(array({', '.join(values)}), false)"
    count = count_non_null(values)
    return f"((get({sorted_values}, shiftright({count} - 1, 1)) + get({sorted_values}, shiftright({count}, 1))) / 2)"
