"""Validate rows against a table's schema constraints before writing. Input must not contain NaN."""

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StructField, StructType, VarcharType

from airsift.functions import sql_string_list
from airsift.schema import to_dataframe_schema

MISSING = "missing"
TOO_LONG = "too_long"
OVERFLOW = "overflow"


def _violation_conditions(field: StructField) -> dict[str, str]:
    """Map each violation type that applies to the field to the SQL predicate that detects it."""
    conditions = {} if field.nullable else {MISSING: f"{field.name} IS NULL"}
    data_type = field.dataType
    if isinstance(data_type, VarcharType):
        conditions[TOO_LONG] = f"length({field.name}) > {data_type.length}"
    if isinstance(data_type, DecimalType):
        # Smallest magnitude that overflows after rounding, e.g. 999.995 for decimal(5,2).
        limit = Decimal(10) ** (data_type.precision - data_type.scale) - Decimal(
            "0.5"
        ).scaleb(-data_type.scale)
        conditions[OVERFLOW] = f"abs({field.name}) >= {limit}D"
    return conditions


def violates(fields: Iterable[StructField], violation: str | None = None) -> str:
    """Return a SQL predicate that is true if any field has the given violation, or any violation if none is given."""
    conditions = [
        sql
        for field in fields
        for kind, sql in _violation_conditions(field).items()
        if violation in (None, kind)
    ]
    return f"({' OR '.join(conditions)})"


def filter_valid_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Return the rows that satisfy the schema's constraints.

    Invalid rows are dropped with a generator. A filter would be pushed below the projections that compute its columns,
    duplicating them in a method too large to JIT-compile, and the optimizer would infer 2**n constraints from n columns.
    """
    return df.selectExpr(
        "*", f"explode(IF({violates(schema)}, NULL, array(true))) AS _fits"
    ).drop("_fits")


def check_constraints(
    df: DataFrame, fields: Iterable[StructField], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per invalid field, with ``keep_cols``, ``column_name`` and ``problem``."""
    fields = [field for field in fields if _violation_conditions(field)]
    violation_exprs = [
        "CASE "
        + " ".join(
            f"WHEN {sql} THEN '{kind}'"
            for kind, sql in _violation_conditions(field).items()
        )
        + " END"
        for field in fields
    ]
    violations_array = (
        f"IF({violates(fields)}, array({', '.join(violation_exprs)}), NULL)"
    )
    return (
        df.selectExpr(
            *keep_cols, f"posexplode({violations_array}) AS (_field, problem)"
        )
        .filter("problem IS NOT NULL")
        .selectExpr(
            *keep_cols,
            f"elt(_field + 1, {sql_string_list(field.name for field in fields)}) AS column_name",
            "problem",
        )
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns. Numbers are rounded half away from zero and become null on overflow."""
    types = {
        field.name: field.dataType.simpleString()
        for field in to_dataframe_schema(schema)
    }
    return df.selectExpr(
        *(
            f"try_cast({name} AS {data_type}) AS {name}"
            for name, data_type in types.items()
        )
    )
