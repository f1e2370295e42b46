"""Table maintenance: upserts, backfills, compaction and repair."""

from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from airsift.functions import aliased_columns
from airsift.functions.times import day_of
from airsift.operators.cleaning import (
    select_curated_columns,
    dedup_readings,
    fill_null_measures,
    compute_nonzero_means,
    cast_decimals_to_double,
    with_air_index,
)
from airsift.operators.constraints import cast_to_schema, filter_valid_rows
from airsift.operators.ordered import with_surrogate_ids
from airsift.operators.skew import first_per_key, join_lookup
from airsift.plans.curation import load_archived_readings, curate, filter_valid_readings
from airsift.schema import (
    ARCHIVE_ENVELOPE,
    CURATED,
    CURATED_KEY,
    RAW,
    RAW_KEY,
    Envelope,
)
from airsift.sources.tables import read_table
from airsift.storage import Table
from airsift.storage.parquet import AppendTable, SnapshotTable, highest
from airsift.storage.scratch import (
    cached,
    materialize,
    scratch_scope,
    create_scratch_dir,
)

CURATED_DAY = day_of("last_updated_datetime")

# ``outcome`` is the result of the latest upsert of a row's key: 'inserted' or 'updated', or 'kept' if never upserted.
MERGED_SCHEMA = StructType([*CURATED, StructField("outcome", StringType())])

# Backfilled and repaired rows carry a lineage column: the archive's row_id or the raw row's id, respectively.
BACKFILLED_RAW_SCHEMA = Envelope(batch=(), arrival="row_id").around(RAW)
REPAIRED_CURATED_SCHEMA = Envelope(batch=(), arrival="id").around(CURATED)


def upsert(table: SnapshotTable, incoming: DataFrame) -> None:
    """Upsert curated rows into a ``MERGED_SCHEMA`` table, replacing all existing rows with matching keys.

    Incoming rows must be unique by time and station. Only affected partitions are rewritten, and the write is atomic.
    """
    join_keys = list(CURATED_KEY)
    with cached(incoming.select(*CURATED.names)) as updates:
        partitions = table.partitions_of(updates)
        existing = table.read(partitions)
        # Spark would infer this null filter for the first join only, preventing the two joins from reusing the counts.
        matchable = existing.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in join_keys)
        )
        key_counts = matchable.groupBy(*join_keys).agg(
            *aliased_columns(row_count="count(*)")
        )
        outcome_expr = "IF(row_count IS NULL, 'inserted', 'updated') AS outcome"
        merged = updates.join(key_counts, join_keys, "left").selectExpr(
            *CURATED.names, outcome_expr
        )
        unchanged = join_lookup(
            existing,
            updates.select(*join_keys),
            join_keys,
            "left_anti",
            counts=key_counts,
        )
        table.replace(table.clustered(merged.unionByName(unchanged)), partitions)


def upsert_curated_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive, upsert the latest reading per key into a copy of the curated table, and return the table."""
    table = SnapshotTable(
        spark, create_scratch_dir(spark, "curated"), MERGED_SCHEMA, CURATED_DAY
    )
    table.replace(
        table.clustered(
            read_table(spark, data_dir, "curated_store").selectExpr(
                "*", "'kept' AS outcome"
            )
        )
    )
    with scratch_scope(), curate(
        load_archived_readings(spark, data_dir), ARCHIVE_ENVELOPE, with_raw=False
    ) as curation:
        upsert(
            table, first_per_key(curation.curated_rows(), CURATED_KEY, "row_id DESC")
        )
    return table.read()


def append_new_readings(table: Table, readings: DataFrame) -> None:
    """Append the first valid reading for each time and station missing from a raw table, continuing its id sequence."""
    existing = table.read().select("id", *RAW_KEY)
    observation = Observation()
    existing_keys = (
        existing.observe(observation, *aliased_columns(last_id="coalesce(max(id), 0)"))
        .select(*RAW_KEY)
        .distinct()
    )
    deduped = dedup_readings(filter_valid_readings(readings), "row_id")
    with cached(
        deduped.join(existing_keys, list(RAW_KEY), "left_anti")
    ) as new_readings:
        # Trigger the observed scan and populate the cache, so the three id assignment branches do not race to do so.
        new_readings.count()
        last_id = _last_id(existing, observation, new_readings.sparkSession)
        table.append(
            cast_to_schema(
                with_surrogate_ids(new_readings, ["row_id"], last_id),
                BACKFILLED_RAW_SCHEMA,
            )
        )


def _last_id(
    existing: DataFrame, observation: Observation, scan_session: SparkSession
) -> int:
    """Return the maximum id from the completed ``observation``, rescanning only if the metric is unavailable.

    That happens if another session ran the scan, or if Spark optimized the join away because one side was empty.
    """
    if scan_session is existing.sparkSession:
        with suppress(Py4JJavaError, KeyError):
            return observation.get["last_id"]
    return highest(existing, "id")


def append_unseen_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the raw table with missing readings from the archive, and return the appended rows."""
    table = AppendTable(spark, create_scratch_dir(spark, "raw"), BACKFILLED_RAW_SCHEMA)
    table.append(
        read_table(spark, data_dir, "raw_store").selectExpr(
            "*", "bigint(NULL) AS row_id"
        ),
        label="initial",
    )
    append_new_readings(table, load_archived_readings(spark, data_dir))
    return table.read().filter("row_id IS NOT NULL")


def dedup_curated_rows(curated: DataFrame) -> DataFrame:
    """Return the most frequent full row per time and station, with counts of ``copies`` and distinct ``variants``."""
    value_cols = ", ".join(name for name in CURATED.names if name not in CURATED_KEY)
    return (
        curated.groupBy(*CURATED.names)
        .agg(*aliased_columns(times="count(*)"))
        .groupBy(*CURATED_KEY)
        .agg(
            *aliased_columns(
                survivor=f"max(struct(times, {value_cols}))",
                copies="sum(times)",
                variants="count(*)",
            )
        )
        .select(*CURATED_KEY, "survivor.*", "copies", "variants")
        .drop("times")
    )


def compact(curated: DataFrame, table: SnapshotTable) -> DataFrame:
    """Overwrite ``table`` with the result of :func:`dedup_curated_rows` and return those rows.

    ``curated`` may be read from the table being overwritten.
    """
    compacted = materialize(dedup_curated_rows(curated))
    table.replace(table.clustered(compacted))
    return compacted


def compact_curated_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the curated table without duplicates from resends and retries, and return the retained rows."""
    table = SnapshotTable(spark, create_scratch_dir(spark, "curated"), CURATED)
    return compact(read_table(spark, data_dir, "curated_store"), table)


def filter_curatable_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that have the timestamp and coordinates required by the curated table."""
    return raw.dropna(subset=["lastupdatedatetime", "lattitude", "longitude"])


def rebuild_missing_curated_rows(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Rebuild curated rows, with their raw ``id``, for keys that exist only in the raw table.

    The original batches are no longer known, so nulls are imputed with the daily means of non-zero values.
    """

    def select_measures(df: DataFrame) -> DataFrame:
        return select_curated_columns(
            cast_decimals_to_double(df),
            ["id", f"{day_of('lastupdatedatetime')} AS reading_day"],
        )

    first_ids = (
        filter_curatable_rows(raw).groupBy(*RAW_KEY).agg(*aliased_columns(id="min(id)"))
    )
    missing_ids = first_ids.join(
        curated.select(*CURATED_KEY).distinct().toDF(*RAW_KEY),
        list(RAW_KEY),
        "left_anti",
    )
    missing = raw.join(materialize(missing_ids.select("id")), "id", "left_semi")
    imputed = fill_null_measures(
        select_measures(missing),
        materialize(compute_nonzero_means(select_measures(raw), ["reading_day"])),
        ["reading_day"],
    )
    return cast_to_schema(
        filter_valid_rows(with_air_index(imputed), CURATED), REPAIRED_CURATED_SCHEMA
    )


def repair(table: Table, raw: DataFrame) -> None:
    """Rebuild a curated table's missing rows from ``raw`` and append them."""
    with scratch_scope():
        table.append(rebuild_missing_curated_rows(raw, table.read()))


def repair_curated_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore rows lost between the raw and curated writes to a copy of the curated table, and return those rows."""
    table = AppendTable(
        spark, create_scratch_dir(spark, "curated"), REPAIRED_CURATED_SCHEMA
    )
    table.append(
        read_table(spark, data_dir, "curated_store").selectExpr(
            "*", "bigint(NULL) AS id"
        ),
        label="initial",
    )
    repair(table, read_table(spark, data_dir, "raw_store"))
    return table.read().filter("id IS NOT NULL")
