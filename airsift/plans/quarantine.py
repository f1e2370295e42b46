"""Replay quarantined messages through the consumer's validation after operators have fixed keys and coordinates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airsift.functions import sql_string_list, aliased_columns
from airsift.functions.geo import is_usable
from airsift.operators.cleaning import (
    select_curated_columns,
    fill_null_measures,
    with_air_index,
)
from airsift.operators.codec import is_valid_json_object, json_members
from airsift.operators.constraints import cast_to_schema
from airsift.operators.ordered import with_surrogate_ids
from airsift.operators.skew import first_per_key, join_lookup, bloom_filter_by_keys
from airsift.plans.curation import (
    CURATED_REJECTION_REASON,
    RAW_REJECTION_REASON,
    from_messages,
)
from airsift.schema import (
    CURATED,
    CURATED_KEY,
    MEASURES,
    RAW,
    TOPIC_ENVELOPE,
    WIRE_KEYS,
    Envelope,
)
from airsift.sources.tables import read_table, table_path
from airsift.storage import Table
from airsift.storage.parquet import AppendTable
from airsift.storage.scratch import materialize, scratch_scope, create_scratch_dir
from airsift.streaming.consumer import Targets, consume_table, create_folder_targets

# The result of replaying a message once. ``outcome`` is a rejection reason, 'duplicate' or 'recovered'.
REPLAY_RESULT_SCHEMA = (
    StructType()
    .add("replay_no", "long")
    .add("outcome", "string")
    .add("raw_added", "boolean")
)


@dataclass(frozen=True)
class Quarantine:
    """The consumer's invalid messages, excluding those resolved by a replay.

    Replay results are appended to a separate table, so rejected rows are never rewritten and their history is kept.
    """

    rejects: Table
    verdicts: Table
    envelope: Envelope = TOPIC_ENVELOPE

    def read(self) -> DataFrame:
        """Return the messages that are still invalid, with their original payload and latest rejection reason."""
        id_cols = self.envelope.columns
        invalid = self.rejects.read().filter("reason != 'duplicate'")
        latest_results = (
            self.verdicts.read()
            .groupBy(*id_cols)
            .agg(*aliased_columns(outcome="max_by(outcome, replay_no)"))
        )
        joined = invalid.join(latest_results, id_cols, "left")
        current = joined.selectExpr(
            *id_cols, "coalesce(outcome, reason) AS reason", "in_raw", "payload"
        )
        return current.filter("reason NOT IN ('duplicate', 'recovered')")


def create_folder_quarantine(
    spark: SparkSession, base_dir: str, targets: Targets, envelope: Envelope
) -> Quarantine:
    """Create a quarantine over the rejects table of ``targets``, storing replay results under ``base_dir``."""
    results_table = AppendTable(
        spark,
        table_path(base_dir, "replay_verdicts"),
        envelope.around(REPLAY_RESULT_SCHEMA),
    )
    return Quarantine(targets.rejects, results_table, envelope)


def with_fixed_keys(
    messages: DataFrame, key_fixes: DataFrame, id_cols: list[str]
) -> DataFrame:
    """Add missing wire keys to each parseable ``payload``, copying values from the misspelled keys in ``key_fixes``.

    If several fixes supply a key, the latest is used. Fixes that map from a wire key or to a non-wire key are ignored.
    """
    in_wire_keys = f"IN ({sql_string_list(WIRE_KEYS)})"
    valid_fixes = key_fixes.filter(
        f"wire_key {in_wire_keys} AND sent_key NOT {in_wire_keys}"
    )
    parsed = messages.selectExpr(*id_cols, f"{json_members('payload')} AS members")
    exploded = parsed.selectExpr(
        *id_cols, "members.key AS keys", "posexplode(members) AS (place, member)"
    )
    added_members = (
        join_lookup(
            exploded.selectExpr("*", "member.key AS sent_key"),
            valid_fixes,
            ["sent_key"],
        )
        .filter("NOT array_contains(keys, wire_key)")
        .groupBy(*id_cols, "wire_key")
        .agg(*aliased_columns(json="max_by(member.json, struct(fix_id, place))"))
        .groupBy(*id_cols)
        .agg(
            *aliased_columns(
                added="""concat_ws('', collect_list(concat('"', wire_key, '":', json, ',')))"""
            )
        )
    )
    fixed_payload_expr = "binary(concat('{', added, substr(string(payload), instr(string(payload), '{') + 1)))"
    return messages.join(added_members, id_cols, "left").selectExpr(
        "* EXCEPT (payload, added)",
        f"coalesce({fixed_payload_expr}, payload) AS payload",
    )


def with_fixed_positions(readings: DataFrame, position_fixes: DataFrame) -> DataFrame:
    """Replace missing or invalid coordinates with the station's latest valid surveyed position."""
    latest_fixes = first_per_key(
        position_fixes.filter(is_usable()), ["station_name"], "fix_id DESC"
    )
    surveyed = materialize(
        latest_fixes.selectExpr(
            "station_name", "double(latitude) AS north", "double(longitude) AS east"
        )
    )
    keep_original = f"north IS NULL OR {is_usable('lattitude', 'longitude')}"
    return join_lookup(readings, surveyed, ["station_name"], "left").selectExpr(
        "* EXCEPT (lattitude, longitude, north, east)",
        f"IF({keep_original}, lattitude, north) AS lattitude",
        f"IF({keep_original}, longitude, east) AS longitude",
    )


def replay(
    quarantine: Quarantine,
    key_fixes: DataFrame,
    position_fixes: DataFrame,
    targets: Targets,
) -> None:
    """Fix and revalidate quarantined messages, and write those that now pass. The consumer must be stopped.

    Nulls are imputed with the batch's original fill values. A message is a duplicate if its batch already has its time
    and station. Results are written last and already stored messages are skipped, so a failed replay is safe to retry.
    """
    if targets.fills is None:
        raise ValueError(
            "a replay needs the table of fill values that the consumer wrote"
        )
    envelope = quarantine.envelope
    id_cols = quarantine.envelope.columns
    with scratch_scope():
        messages = with_fixed_keys(
            materialize(quarantine.read().drop("reason")), key_fixes, id_cols
        )
        decoded = materialize(
            from_messages(
                messages.selectExpr(
                    "*", f"{is_valid_json_object('payload')} AS readable"
                )
            )
        )
        corrected = with_fixed_positions(decoded, position_fixes)
        readings = materialize(
            corrected.selectExpr(
                "*", f"IF(readable, {RAW_REJECTION_REASON}, 'unreadable') AS refusal"
            )
        )

        stored_fills = targets.fills.read()
        fill_values = materialize(
            first_per_key(stored_fills, envelope.batch, ", ".join(stored_fills.columns))
        )
        measures = select_curated_columns(readings, [*id_cols, "in_raw", "refusal"])
        imputed = fill_null_measures(measures, fill_values, envelope.batch).fillna(
            0.0, list(MEASURES)
        )
        validated = materialize(
            imputed.selectExpr(
                "*", f"coalesce(refusal, {CURATED_REJECTION_REASON}) AS reason"
            )
        )

        recovered = materialize(
            _dedup_replayed_messages(
                validated.filter("reason IS NULL"), targets.curated.read(), envelope
            )
        )
        raw_candidates = readings.join(
            recovered.filter("NOT in_raw"), id_cols, "left_semi"
        )
        new_raw_rows = with_surrogate_ids(
            _exclude_stored_rows(raw_candidates, targets.raw, id_cols),
            envelope.key,
            targets.raw.highest("id"),
        )
        targets.raw.append(cast_to_schema(new_raw_rows, envelope.around(RAW)))
        scored = with_air_index(
            _exclude_stored_rows(recovered, targets.curated, id_cols)
        )
        targets.curated.append(cast_to_schema(scored, envelope.around(CURATED)))

        results = validated.join(
            recovered.selectExpr(*id_cols, "'recovered' AS success"), id_cols, "left"
        ).selectExpr(
            *id_cols,
            f"{quarantine.verdicts.highest('replay_no') + 1}L AS replay_no",
            "coalesce(reason, success, 'duplicate') AS outcome",
            "success IS NOT NULL AND NOT in_raw AS raw_added",
        )
        quarantine.verdicts.append(results)


def _dedup_replayed_messages(
    valid_messages: DataFrame, curated: DataFrame, envelope: Envelope
) -> DataFrame:
    """Keep the first message per batch, time and station, unless ``curated`` has that key from another message."""
    dedup_keys = [*envelope.batch, *CURATED_KEY]
    id_cols = envelope.columns
    deduped = materialize(first_per_key(valid_messages, dedup_keys, envelope.order))
    conflicts = bloom_filter_by_keys(curated, deduped, dedup_keys).join(
        deduped, id_cols, "left_anti"
    )
    return deduped.join(
        conflicts.select(*dedup_keys).distinct(), dedup_keys, "left_anti"
    )


def _exclude_stored_rows(df: DataFrame, table: Table, id_cols: list[str]) -> DataFrame:
    return materialize(
        df.join(
            bloom_filter_by_keys(table.read().select(*id_cols), df, id_cols),
            id_cols,
            "left_anti",
        )
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic, replay quarantined messages with the fixes in ``data_dir``, and return each one's outcome."""
    base_dir = create_scratch_dir(spark, "consumer")
    id_cols = TOPIC_ENVELOPE.columns
    targets = consume_table(
        spark, data_dir, create_folder_targets(spark, base_dir, fills=True)
    )
    quarantine = create_folder_quarantine(spark, base_dir, targets, TOPIC_ENVELOPE)
    original_reasons = quarantine.read().selectExpr(*id_cols, "reason AS first_reason")
    replay(
        quarantine,
        read_table(spark, data_dir, "key_fixes"),
        read_table(spark, data_dir, "position_fixes"),
        targets,
    )
    results = quarantine.verdicts.read().drop("replay_no")
    appended = bloom_filter_by_keys(targets.curated.read(), results, id_cols)
    return original_reasons.join(results, id_cols).join(appended, id_cols, "left")
