"""Helpers for building small test tables and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema

from airsift.schema import WIRE_KEYS
from airsift.sources.tables import SCHEMAS, table_path
from airsift.storage import Table

NOON = datetime(2024, 3, 1, 12)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named schema. Missing columns are null; decimal columns accept plain numbers."""
    schema = to_arrow_schema(SCHEMAS[name])
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    typed_rows = [
        {
            key: (
                Decimal(str(value))
                if key in decimal_cols and value is not None
                else value
            )
            for key, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to the folder as Parquet and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def make_reading(
    row_id: int, batch_id: int = 0, name: str | None = "A", minute: int = 0, **values
) -> dict:
    """Build an archived reading. A tuple value expands to the sensor's max and min columns."""
    row = {
        "row_id": row_id,
        "batch_id": batch_id,
        "station_name": name,
        "lattitude": 10.0,
        "longitude": 20.0,
    }
    row["lastupdatedatetime"] = f"01-03-2024 {minute // 60:02}:{minute % 60:02}"
    for sensor, value in values.items():
        row |= (
            {f"{sensor}_max": value[0], f"{sensor}_min": value[1]}
            if isinstance(value, tuple)
            else {sensor: value}
        )
    return row


def make_message(
    offset: int, batch_id: int = 0, name: str | None = "A", minute: int = 0, **values
) -> dict:
    """Build a topic message with a JSON payload from :func:`make_reading`."""
    row = make_reading(offset, batch_id, name, minute, **values) | {"name": name}
    body = {key: row[key.lower()] for key in WIRE_KEYS if key.lower() in row}
    return {
        "msg_offset": offset,
        "batch_id": batch_id,
        "broker_time": NOON,
        "payload": json.dumps(body).encode(),
    }


def make_curated_row(name: str = "A", time: datetime = NOON, **values) -> dict:
    return {
        "last_updated_datetime": time,
        "station_name": name,
        "latitude": 10,
        "longitude": 20,
    } | values


class FailingTable:
    """Table wrapper whose writes raise ``ConnectionError`` once ``after`` appends have succeeded."""

    def __init__(self, table: Table, after: int = 0):
        self.read = table.read
        self.highest = table.highest
        self._table = table
        self._appends_left = after

    def append(self, df: DataFrame, label: str | None = None) -> None:
        if not self._appends_left:
            raise ConnectionError("made-up outage")
        self._appends_left -= 1
        self._table.append(df, label)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def list_files(folder: Path) -> list[Path]:
    return sorted(path for path in folder.rglob("*") if path.is_file())


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts every row read."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def increment_read_count() -> bool:
        read_count.add(1)
        return True

    return (
        df.where(udf(increment_read_count, "boolean").asNondeterministic()()),
        read_count,
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_duckdb_query(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal as multisets, matching columns by name and doubles within a 1e-9 tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        differences = {
            key: (actual_row[key], expected_row[key])
            for key in actual_row
            if not _values_match(actual_row[key], expected_row[key])
        }
        assert not differences, f"(found, wanted) {differences} in {actual_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for _, value in sorted(row.items()) if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{round(value, 7) + 0.0:.7g}"
        for _, value in sorted(row.items())
        if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
