"""Streaming filters for topic readings: cross-batch deduplication and anomaly detection against station baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airsift.functions import aliased_columns, stack_expr
from airsift.functions.measures import is_observation
from airsift.operators.cleaning import select_curated_columns
from airsift.operators.quantiles import percentile, value_counts, with_ranks
from airsift.operators.skew import first_per_key, join_lookup
from airsift.plans.curation import from_messages, filter_valid_readings
from airsift.schema import MEASURES, POLLUTANTS, TOPIC_ENVELOPE
from airsift.sources.tables import read_table, stream_table
from airsift.storage import Table
from airsift.storage.parquet import AppendTable, DayTable
from airsift.storage.scratch import cached, create_scratch_dir
from airsift.streaming.replay import replay, stream_table_in_halves
from airsift.streaming.triggers import RunConfig, Trigger

BASELINE_PERCENTILE = 99
BASELINE_MIN_VALUES = 20

FIRST_READINGS_SCHEMA = (
    "station_name STRING, reading_time TIMESTAMP_NTZ, msg_offset BIGINT, batch_id BIGINT, "
    f"{', '.join(f'{name} DOUBLE' for name in MEASURES)}"
)
ANOMALIES_SCHEMA = (
    "msg_offset BIGINT, pollutant STRING, station_name STRING, reading_time TIMESTAMP_NTZ, "
    "observed DECIMAL(8, 2), baseline DECIMAL(8, 2)"
)


def _extract_valid_measures(messages: DataFrame, extra_columns: list[str]) -> DataFrame:
    measures = select_curated_columns(
        filter_valid_readings(from_messages(messages)), extra_columns
    )
    return measures.withColumnRenamed("last_updated_datetime", "reading_time").drop(
        "latitude", "longitude"
    )


def pass_first_readings(
    messages: DataFrame, table: DayTable, run: RunConfig
) -> StreamingQuery:
    """Append only the first valid reading per timestamp and station to a table with ``FIRST_READINGS_SCHEMA``.

    The target table serves as the deduplication state, so a replayed trigger adds only missing rows. Each trigger reads
    only the keys in the date partitions for which it has readings.
    """
    dedup_keys = ["reading_time", "station_name"]

    def append_new_readings(batch: DataFrame, _: Trigger) -> None:
        measures = _extract_valid_measures(batch, TOPIC_ENVELOPE.columns)
        with cached(
            first_per_key(measures, dedup_keys, "batch_id, msg_offset")
        ) as deduplicated:
            table.append(
                deduplicated.join(
                    table.read(table.days_of(deduplicated)), dedup_keys, "left_anti"
                )
            )

    return run.for_each_trigger(messages, append_new_readings)


def stream_dedup_across_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed readings across batches and return them without imputing missing measures."""
    table = DayTable(
        spark,
        create_scratch_dir(spark, "first-readings"),
        FIRST_READINGS_SCHEMA,
        "reading_time",
    )
    streams = stream_table_in_halves(spark, data_dir, "topic_messages")
    replay(spark, streams, lambda stream, run: pass_first_readings(stream, table, run))
    return table.read()


def compute_pollutant_baselines(curated: DataFrame) -> DataFrame:
    """Compute ``<pollutant>_baseline`` per station: the 99th percentile of non-zero values, requiring at least 20."""
    keys = ["station_name", "pollutant"]
    cast_exprs = {name: f"CAST({name} AS DECIMAL(8, 2))" for name in POLLUTANTS}
    values = curated.selectExpr(
        "station_name", stack_expr("pollutant", "value", cast_exprs)
    )
    ranked = with_ranks(
        value_counts(values.filter(is_observation("value")), keys, "value"),
        keys,
        "value",
    )
    baselines = {
        f"{name}_baseline": f"{percentile('value', BASELINE_PERCENTILE)} FILTER (WHERE pollutant = '{name}')"
        for name in POLLUTANTS
    }
    return (
        ranked.filter(f"group_size >= {BASELINE_MIN_VALUES}")
        .groupBy("station_name")
        .agg(*aliased_columns(**baselines))
    )


def flag_anomalies(
    messages: DataFrame, history: DataFrame, table: Table, run: RunConfig
) -> StreamingQuery:
    """Append every streamed pollutant value above its station's baseline to a table with ``ANOMALIES_SCHEMA``.

    Baselines are computed from the curated ``history`` on the first run and stored with the checkpoint, so restarts
    reuse them.
    """
    computed_baselines = compute_pollutant_baselines(history)
    baseline_table = AppendTable(
        history.sparkSession, f"{run.progress}/baselines", computed_baselines.schema
    )
    baseline_table.append(computed_baselines, label="first-start")
    baselines = baseline_table.read()
    unpivot_expr = stack_expr(
        "pollutant",
        "value, baseline",
        {name: f"{name}, {name}_baseline" for name in POLLUTANTS},
    )

    def append_anomalies(batch: DataFrame, trigger: Trigger) -> None:
        with cached(_extract_valid_measures(batch, ["msg_offset"])) as measures:
            joined = join_lookup(measures, baselines, ["station_name"])
            anomalies = joined.selectExpr(
                "msg_offset", "station_name", "reading_time", unpivot_expr
            ).filter("value > baseline")
            table.append(
                anomalies.selectExpr("*", "CAST(value AS DECIMAL(8, 2)) AS observed"),
                trigger.label,
            )

    return run.for_each_trigger(messages, append_anomalies)


def stream_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed pollutant values above their station's historical 99th percentile."""
    scratch_dir = create_scratch_dir(spark, "anomalies")
    table = AppendTable(spark, f"{scratch_dir}/findings", ANOMALIES_SCHEMA)
    messages = stream_table(spark, data_dir, "topic_messages")
    history = read_table(spark, data_dir, "curated_store")
    flag_anomalies(
        messages, history, table, RunConfig(f"{scratch_dir}/progress")
    ).awaitTermination()
    return table.read()
