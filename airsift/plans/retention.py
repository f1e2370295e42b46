"""Raw table retention: move expired readings to an archive in the data lake to limit the table's size."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airsift.functions import aliased_columns
from airsift.functions.times import day_of
from airsift.schema import RAW
from airsift.sources.tables import read_table
from airsift.storage.folders import Folder
from airsift.storage.parquet import DayTable, SnapshotTable, highest
from airsift.storage.scratch import cached, create_scratch_dir

RETENTION_CUTOFF = datetime(2024, 3, 1)

_TIME_COLUMN = "lastupdatedatetime"
_MAX_ID_DIR = "_highest-id"


class ExpiringTable(SnapshotTable):
    """A day-partitioned raw table, writable by the consumer, that keeps its id high-water mark across deletes."""

    def __init__(self, spark: SparkSession, path: str, layout: StructType = RAW):
        super().__init__(
            spark, path, layout, f"coalesce(string({day_of(_TIME_COLUMN)}), 'timeless')"
        )
        if not self.is_new() and not self.lies_in(self.folder):
            raise ValueError(f"{path} holds a table of another kind")
        self._id_marks = (self.folder / _MAX_ID_DIR).create()

    @staticmethod
    def lies_in(folder: Folder) -> bool:
        """Return whether ``folder`` contains an ``ExpiringTable``."""
        return (folder / _MAX_ID_DIR).exists()

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows by rewriting the affected day partitions."""
        with cached(df.select(*self.schema.names)) as new_rows:
            partitions = self.partitions_of(new_rows)
            self.replace(
                self.clustered(new_rows.union(self.read(partitions))), partitions, label
            )

    def remove(self, condition: str) -> None:
        """Delete the rows matching a SQL condition by rewriting the affected day partitions."""
        rows_to_delete = self.read().filter(condition)
        if partitions := self.partitions_of(rows_to_delete):
            (self._id_marks / str(highest(rows_to_delete, "id"))).create()
            self.replace(
                self.clustered(
                    self.read(partitions).filter(f"({condition}) IS NOT TRUE")
                ),
                partitions,
            )

    def highest(self, column: str) -> int:
        """Return an integer column's maximum, or 0 if it has no values. For ``id``, this includes deleted rows."""
        return max(
            [
                highest(self.read(), column),
                *map(int, self._id_marks.names() if column == "id" else []),
            ]
        )


def open_archive_table(spark: SparkSession, path: str) -> DayTable:
    """Open the day-partitioned archive of raw rows at ``path``."""
    return DayTable(spark, path, RAW, _TIME_COLUMN)


def copy_expired(live: ExpiringTable, archive: DayTable, cutoff: datetime) -> None:
    """Copy unarchived rows older than ``cutoff`` to the archive, comparing ids only in the affected day partitions."""
    expired = live.read().filter(_before(cutoff))
    archive.append(
        expired.join(archive.read(archive.days_of(expired)), "id", "left_anti")
    )


def move_expired(live: ExpiringTable, archive: DayTable, cutoff: datetime) -> None:
    """Archive rows older than ``cutoff``, then delete them from ``live``. Rows with a null timestamp never expire.

    After a crash between the two steps, a retry completes the move without creating duplicates. No other writer may
    modify the live table while this runs.
    """
    copy_expired(live, archive, cutoff)
    live.remove(_before(cutoff))


def _before(cutoff: datetime) -> str:
    return f"{_TIME_COLUMN} < TIMESTAMP_NTZ '{cutoff}'"


def compute_daily_control_totals(df: DataFrame, table_label: str) -> DataFrame:
    """Compute counts, id bounds and an exact sum per calendar day for reconciling an archival run."""
    return df.groupBy(
        *aliased_columns(place=f"'{table_label}'", reading_day=day_of(_TIME_COLUMN))
    ).agg(
        *aliased_columns(
            row_count="count(*)",
            stations="count(DISTINCT station_name)",
            first_id="min(id)",
            last_id="max(id)",
            pm2_max_sum="sum(CAST(pm2_max AS DECIMAL(18, 2)))",
        )
    )


def archive_expired_raw(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Archive expired rows from a copy of the raw table and return control totals for both tables.

    A crash and restart are simulated between the copy and delete steps.
    """
    base_dir = create_scratch_dir(spark, "retention")

    def open_tables() -> tuple[ExpiringTable, DayTable]:
        return ExpiringTable(spark, f"{base_dir}/live"), open_archive_table(
            spark, f"{base_dir}/archive"
        )

    live, archive = open_tables()
    live.replace(live.clustered(read_table(spark, data_dir, "raw_store")))
    copy_expired(live, archive, cutoff)

    live, archive = open_tables()
    move_expired(live, archive, cutoff)
    return compute_daily_control_totals(live.read(), "live").union(
        compute_daily_control_totals(archive.read(), "archive")
    )
