"""Directory-backed Parquet tables. Each table supports a single writer at a time.

Each write to an :class:`AppendTable` or a :class:`SnapshotTable` atomically commits a new directory, tagged with a
label such as a streaming trigger number. A write whose label already exists is skipped, which makes trigger replays
idempotent.
"""

import re
import uuid
from collections.abc import Container, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from airsift.functions.times import day_of
from airsift.schema import to_dataframe_schema
from airsift.storage.folders import Folder, OwnFolder

UNPARTITIONED = "0"

_MERGED_LOADS = "_merged/loads"


def empty_dataframe(spark: SparkSession, layout: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in _as_schema(layout)
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def read_partitions(
    folder: Folder, schema: StructType, partitions: Container[str] | None = None
) -> DataFrame:
    """Read a folder's current ``key=value`` subdirectories, optionally restricted to ``partitions``."""
    paths = [
        f"{folder.path}/{name}"
        for name in folder.names()
        if partitions is None or name in partitions
    ]
    if not paths:
        return empty_dataframe(folder.spark, schema)
    # Spark treats reads with the same path and options as identical and may reuse one, so give each a unique ID.
    reader = folder.spark.read.schema(schema).options(
        recursiveFileLookup=True, readId=uuid.uuid4().hex
    )
    return reader.parquet(folder.path) if partitions is None else reader.parquet(*paths)


def highest(rows: DataFrame, column: str) -> int:
    """Return the maximum of an integer column, or 0 if it has no values."""
    return rows.selectExpr(f"zeroifnull(max({column}))").collect()[0][0]


def _as_schema(layout: StructType | str) -> StructType:
    return to_dataframe_schema(
        StructType.fromDDL(layout) if isinstance(layout, str) else layout
    )


class AppendTable:
    """An append-only table with one ``load=<label>`` directory per append, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, layout: StructType | str):
        self.folder = Folder(spark, path).create()
        self.schema = _as_schema(layout)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append the schema's columns from ``rows``, unless a load with this label already exists."""
        if self._is_versioned:
            raise ValueError(
                f"{self.folder.path} is kept in versions, and its readers would not see an appended load"
            )
        load_name = f"load={label or uuid.uuid4()}"
        if (
            not (self.folder / load_name).exists()
            and load_name not in self._merged_loads
        ):
            with self.folder.publishing(load_name) as staging_dir:
                rows.selectExpr(*self.schema.names).write.mode("append").parquet(
                    staging_dir.path
                )

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return read_partitions(self.folder, self.schema)

    def highest(self, column: str) -> int:
        """Return the maximum of an integer column, or 0 if it has no values."""
        return highest(self.read(), column) if self.folder.names() else 0

    def merge_into(self, path: str) -> "AppendTable":
        """Compact the table into a single load at a new ``path``. There must be no concurrent writes.

        The copy records the labels of the compacted loads, so a stream redirected to it still skips replayed triggers.
        """
        spark, (parent, _, name) = self.folder.spark, str(path).rstrip("/").rpartition(
            "/"
        )
        loads = pa.table(
            {"load": pa.array([*self._merged_loads, *self.folder.names()], pa.string())}
        )
        with Folder(spark, parent or ".").publishing(name) as staging_dir:
            self.read().hint("rebalance").write.parquet(
                f"{staging_dir.path}/load=merged"
            )
            spark.createDataFrame(loads).coalesce(1).write.parquet(
                f"{staging_dir.path}/{_MERGED_LOADS}"
            )
        return AppendTable(spark, path, self.schema)

    @cached_property
    def _is_versioned(self) -> bool:
        return SnapshotTable.lies_in(self.folder)

    @cached_property
    def _merged_loads(self) -> frozenset[str]:
        manifest = self.folder / _MERGED_LOADS
        rows = (
            manifest.spark.read.parquet(manifest.path).collect()
            if manifest.exists()
            else []
        )
        return frozenset(row.load for row in rows)


class DayTable:
    """An ordinary partitioned table, with a ``reading_day=<date>`` folder for each calendar day of a time column."""

    def __init__(
        self, spark: SparkSession, path: str, layout: StructType | str, time: str
    ):
        self.folder = Folder(spark, path).create()
        self.schema = _as_schema(layout)
        self._day = day_of(time)

    def days_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition dates in ``rows``."""
        return [
            day
            for (day,) in rows.selectExpr(f"{self._day} AS day")
            .distinct()
            .selectExpr("string(day)")
            .collect()
        ]

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the given days, or all days by default. Other partitions are pruned before file listing."""
        return read_partitions(
            self.folder,
            self.schema,
            None if days is None else {f"reading_day={day}" for day in days},
        )

    def append(self, rows: DataFrame) -> None:
        """Append the schema's columns from ``rows``."""
        self._writer(rows).mode("append").parquet(self.folder.path)

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the date partitions present in ``rows``, leaving the others unchanged."""
        self._writer(rows).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).parquet(self.folder.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        by_day = rows.selectExpr(
            *self.schema.names, f"{self._day} AS reading_day"
        ).hint("rebalance", "reading_day")
        return by_day.write.partitionBy("reading_day")


class SnapshotTable:
    """A versioned, copy-on-write table that replaces partitions without overwriting files in use by readers.

    Each commit adds a ``v<number>-<label>`` directory with the partitions it replaces; reads use the latest version of
    each partition. ``partition_by`` is a SQL expression that gives a row's partition as a date or an integer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: StructType | str,
        partition_by: str = UNPARTITIONED,
    ):
        self.folder = Folder(spark, path).create()
        self.schema = _as_schema(layout)
        self.partition_by = partition_by
        self._own_versions: list[OwnFolder] = []

    @staticmethod
    def lies_in(folder: Folder) -> bool:
        """Return whether the folder contains a snapshot table."""
        return any(re.match(r"v\d{10}-", name) for name in folder.names())

    def holds(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(
            version.partition("-")[2] == label for version in self.folder.names()
        )

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self.folder.names()

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition names for ``rows``."""
        names = (
            rows.selectExpr(f"{self.partition_by} AS part")
            .distinct()
            .selectExpr("concat('part=', string(part))")
        )
        return [name for (name,) in names.collect()]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the latest version of the given partitions, or of all partitions by default."""
        current = self._current()
        paths = [
            current[name]
            for name in (current if partitions is None else partitions)
            if name in current
        ]
        spark = self.folder.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, self.schema)
        )

    def clustered(self, rows: DataFrame, split_by: str = "0") -> DataFrame:
        """Cluster rows by partition to reduce the number of output files.

        Spark splits large partitions automatically. The SQL expression ``split_by`` further splits them by its values.
        """
        if self.partition_by == UNPARTITIONED:
            return rows
        keyed = rows.selectExpr(
            "*", f"{self.partition_by} AS _part", f"{split_by} AS _file"
        )
        return keyed.hint("rebalance", "_part", "_file").drop("_part", "_file")

    def replace(
        self,
        rows: DataFrame,
        partitions: Sequence[str] | None = None,
        label: str | None = None,
    ) -> None:
        """Replace the given partitions, or the whole table by default, with ``rows``."""
        if label and self.holds(label):
            return
        previous = self._current()
        next_version = (
            max(
                (int(version[1:].partition("-")[0]) for version in self.folder.names()),
                default=0,
            )
            + 1
        )
        with self.folder.publishing(
            f"v{next_version:010}-{label or uuid.uuid4()}"
        ) as version:
            partitioned = rows.selectExpr(
                *self.schema.names, f"{self.partition_by} AS part"
            )
            partitioned.write.mode("append").partitionBy("part").parquet(version.path)
            for empty_partition in set(
                previous if partitions is None else partitions
            ) - set(version.names()):
                (version / empty_partition).create()
        self._own_versions.append(version)
        self._remove_own_copies(keep={*previous.values(), *self._current().values()})

    def _current(self) -> dict[str, str]:
        """Map each partition to the path of its latest version."""
        versions = (self.folder / name for name in self.folder.names())
        return {
            partition: f"{version.path}/{partition}"
            for version in versions
            for partition in version.names()
        }

    def _remove_own_copies(self, keep: set[str]) -> None:
        """Delete superseded partitions written by this instance. The previous snapshot is kept for active readers."""
        for version in list(self._own_versions):
            for partition in version.names():
                if f"{version.path}/{partition}" not in keep:
                    (version / partition).remove()
            if version is not self._own_versions[-1] and not version.names():
                version.remove()
                self._own_versions.remove(version)
