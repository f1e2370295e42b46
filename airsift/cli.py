"""Load, clean, score and analyse air-quality sensor readings on Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from airsift.catalog import jobs
from airsift.operators.codec import decode_readings
from airsift.plans.feeder import CHUNK_SIZE, Feeder
from airsift.plans.lake import export_day, open_export_table
from airsift.plans.loads import backfill, load_feeds
from airsift.plans.maintenance import repair
from airsift.plans.quarantine import create_folder_quarantine, replay
from airsift.plans.retention import ExpiringTable, open_archive_table, move_expired
from airsift.reports.dashboard import refresh
from airsift.reports.database import stored_tables
from airsift.reports.stores import load_counts, preview, table_count
from airsift.schema import (
    CURATED,
    FEED_ENVELOPE,
    FEED_MESSAGE_SCHEMA,
    FEED_OFFSETS_SCHEMA,
    RAW,
    TOPIC_ENVELOPE,
    Envelope,
)
from airsift.session import build_session
from airsift.sources.csv_files import (
    FeedFile,
    Feeds,
    scan_csv,
    scan_feeds,
    scan_numbered_feeds,
)
from airsift.sources.tables import SCHEMAS, read_table, stream_table, table_path
from airsift.sources.topics import (
    FolderTopic,
    KafkaTopic,
    Topic,
    numbered_feed_messages,
)
from airsift.storage import Table
from airsift.storage.database import Database, DatabaseTable
from airsift.storage.folders import Folder
from airsift.storage.parquet import AppendTable
from airsift.storage.scratch import scratch_scope, create_scratch_dir
from airsift.streaming import live_tables, monitors, traffic
from airsift.streaming.consumer import (
    Consumer,
    Targets,
    create_database_targets,
    create_folder_targets,
)
from airsift.streaming.triggers import RunConfig, Source

KAFKA_SCHEME = "kafka://"

VIEWS = {
    "hourly-means": live_tables.HOURLY_MEANS,
    "sliding-exposure": live_tables.SLIDING_EXPOSURE,
    "latest-values": live_tables.LATEST_VALUES,
    "daily-totals": live_tables.DAILY_TOTALS,
    "uptime-sessions": live_tables.UPTIME_SESSIONS,
    "late-readings": monitors.LATE_READINGS,
    "running-mean-fill": monitors.RUNNING_MEAN_FILL,
    "index-alerts": monitors.INDEX_ALERTS,
    "topic-traffic": traffic.TRAFFIC,
}


def _read_json_options(path: str) -> dict[str, str]:
    return {
        name: str(value) for name, value in json.loads(Path(path).read_text()).items()
    }


def _topic(spark: SparkSession, options: argparse.Namespace) -> tuple[Topic, Envelope]:
    address = options.topic or f"{options.data}/topic"
    if address.startswith(KAFKA_SCHEME):
        servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaTopic(spark, servers, name, options.kafka_options), TOPIC_ENVELOPE
    return FolderTopic(spark, address, FEED_MESSAGE_SCHEMA), FEED_ENVELOPE


def _scan_input_feeds(spark: SparkSession, options: argparse.Namespace) -> Feeds:
    if not options.feed_id:
        return scan_csv(spark, *options.csv)
    files = list(
        map(
            FeedFile,
            options.csv,
            options.feed_id,
            options.start_row or [None] * len(options.csv),
        )
    )
    return (
        scan_numbered_feeds(spark, files)
        if options.numbered
        else scan_feeds(spark, files)
    )


def _get_database(options: argparse.Namespace) -> Database | None:
    return (
        Database(options.data, options.jdbc_options)
        if options.data.startswith("jdbc:")
        else None
    )


def _positions(spark: SparkSession, options: argparse.Namespace) -> Table:
    if database := _get_database(options):
        return DatabaseTable(
            spark,
            database,
            "feed_offsets",
            FEED_OFFSETS_SCHEMA,
            key=["last_row", "source_id"],
        )
    return AppendTable(
        spark, table_path(options.data, "feed_offsets"), FEED_OFFSETS_SCHEMA
    )


def _build_targets(
    spark: SparkSession,
    options: argparse.Namespace,
    envelope: Envelope,
    expiring: bool = False,
) -> Targets:
    if database := _get_database(options):
        return create_database_targets(
            spark, database, envelope, options.existing_tables
        )
    targets = create_folder_targets(
        spark, options.data, envelope, metrics=True, fills=True
    )
    raw_folder = Folder(spark, table_path(options.data, "raw_store"))
    if expiring or ExpiringTable.lies_in(raw_folder):
        return replace(
            targets, raw=ExpiringTable(spark, raw_folder.path, envelope.around(RAW))
        )
    return targets


def _resolve_data_dir(spark: SparkSession, options: argparse.Namespace) -> str:
    """Return the data directory. For JDBC, stage the raw and curated tables in scratch so each is fetched only once."""
    if not (database := _get_database(options)):
        return options.data
    staging_dir = create_scratch_dir(spark, "fetched")
    for name, table in zip(
        ("raw_store", "curated_store"),
        stored_tables(spark, database, options.existing_tables),
    ):
        table.read().write.parquet(table_path(staging_dir, name))
    return staging_dir


def _get_view_source(
    spark: SparkSession, options: argparse.Namespace, table_name: str
) -> Source:
    """Return a streaming source with the schema of ``table_name``, reading from that table or from the topic."""
    if table_name == "curated_store" or (
        not options.topic
        and Folder(spark, table_path(options.data, table_name)).exists()
    ):
        return stream_table(spark, options.data, table_name)
    topic, envelope = _topic(spark, options)
    messages = topic.subscribe_in_batches(options.progress, options.start or "earliest")
    messages = (
        messages.then(numbered_feed_messages) if envelope == FEED_ENVELOPE else messages
    )
    return (
        messages
        if table_name == "topic_messages"
        else messages.then(_decode_to_archive_rows)
    )


def _decode_to_archive_rows(messages: DataFrame) -> DataFrame:
    return decode_readings(
        messages.selectExpr("msg_offset AS row_id", "batch_id", "payload")
    ).drop("parse_status")


def _show_state(targets: Targets) -> None:
    raw_df = targets.raw.read()
    curated_df = targets.curated.read()
    rejects_df = targets.rejects.read()
    table_count(raw_df, "raw").union(table_count(curated_df, "curated")).union(
        table_count(rejects_df, "rejects")
    ).show()
    preview(curated_df, 5).show(truncate=False)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the unsent lines of CSV files as JSON messages and commit their offsets."""
    (topic, _), offsets_table = _topic(spark, options), _positions(spark, options)
    feeder = Feeder(
        _scan_input_feeds(spark, options),
        topic,
        offsets_table,
        options.chunk_size,
        options.chunks_per_delivery,
    )
    print(f"Published {feeder.run()} lines.")


def _consume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Consume a topic into the raw and curated tables."""
    topic, envelope = _topic(spark, options)
    targets = _build_targets(spark, options, envelope, options.expiring)
    run_config = RunConfig(options.progress, options.every)
    messages = topic.subscribe_in_batches(
        run_config.progress, options.start or "latest"
    )
    Consumer(targets, envelope, options.on_invalid, options.preview).start(
        messages, run_config
    ).awaitTermination()
    _show_state(targets)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish CSV files and consume them into a data directory in a single run."""
    _show_state(
        load_feeds(
            spark,
            _scan_input_feeds(spark, options),
            options.data,
            options.chunk_size,
            fills=True,
        )
    )


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show table row counts, unsent line counts for any given CSV files, and the latest curated rows."""
    if database := _get_database(options):
        raw, curated = stored_tables(spark, database, options.existing_tables)
        latest_df = preview(curated.read())
    else:
        raw, curated = (
            read_table(spark, options.data, name)
            for name in ("raw_store", "curated_store")
        )
        latest_df = preview(curated)
    print(f"raw_store: {raw.count()} rows\ncurated_store: {curated.count()} rows")
    if options.csv:
        for feed in load_counts(
            _scan_input_feeds(spark, options), _positions(spark, options).read(), {}
        ).collect():
            print(f"{feed.item}: {feed.row_count} rows, {feed.unsent_rows} unsent")
    latest_df.show(truncate=False)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill a data directory from a Parquet archive of decoded readings in one batch job."""
    tables = backfill(
        spark.read.schema(SCHEMAS["wire_readings"]).parquet(options.archive),
        options.output,
    )
    for name, table in tables.items():
        print(f"{name.removesuffix('_store')}: {table.read().count()} rows")


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a live view from new topic messages or new rows in the data directory."""
    view = VIEWS[options.view]
    table = view.at(spark, options.output)
    run_config = RunConfig(options.progress, options.every)
    view.follow(
        _get_view_source(spark, options, view.source), table, run_config
    ).awaitTermination()


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply key and position fixes to quarantined messages and store those that become valid."""
    _, envelope = _topic(spark, options)
    targets = _build_targets(spark, options, envelope)
    quarantine = create_folder_quarantine(spark, options.data, targets, envelope)
    replay(
        quarantine,
        *(
            read_table(spark, options.fixes, name)
            for name in ("key_fixes", "position_fixes")
        ),
        targets,
    )
    print(f"{quarantine.read().count()} messages stay in quarantine.")


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move expired rows from a raw table created with "consume --expiring" to an archive partitioned by day."""
    if not ExpiringTable.lies_in(Folder(spark, table_path(options.data, "raw_store"))):
        raise SystemExit(
            "this raw table only grows; it was not begun with consume --expiring"
        )
    _, envelope = _topic(spark, options)
    move_expired(
        _build_targets(spark, options, envelope).raw,
        open_archive_table(spark, options.output),
        options.before,
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a table's small loads into a single-load copy, to be swapped in while its consumer is stopped."""
    schema = (
        spark.read.option("mergeSchema", True)
        .parquet(options.table)
        .drop("load")
        .schema
    )
    AppendTable(spark, options.table, schema).merge_into(options.output)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the rows missing from a consumer's curated table, using its raw table as the source."""
    curated_table = AppendTable(
        spark, table_path(options.data, "curated_store"), CURATED
    )
    repair(curated_table, read_table(spark, options.data, "raw_store"))


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the curated table, or one day of it, partitioned by day."""
    curated_df = read_table(spark, _resolve_data_dir(spark, options), "curated_store")
    export_table = open_export_table(spark, options.output)
    if options.day:
        export_day(curated_df, export_table, options.day)
    else:
        export_table.replace_days(curated_df)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a new version of the dashboard tables."""
    data_dir = _resolve_data_dir(spark, options)
    refresh(
        read_table(spark, data_dir, "curated_store"),
        read_table(spark, data_dir, "raw_store"),
        options.output,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job on the tables; use "jobs" to list the available jobs."""
    result_df = jobs()[options.job](spark, _resolve_data_dir(spark, options))
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airsift", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    feed_args = argparse.ArgumentParser(add_help=False)
    feed_args.add_argument(
        "--chunk-size",
        type=int,
        default=CHUNK_SIZE,
        help="rows per chunk (default: %(default)s)",
    )
    feed_args.add_argument(
        "--feed-id",
        type=int,
        nargs="+",
        help="a fixed id for each file, so that it may move",
    )
    feed_args.add_argument(
        "--start-row",
        type=int,
        nargs="+",
        help="for each feed id, where to start without a position",
    )
    feed_args.add_argument(
        "--numbered",
        action="store_true",
        help="the first column of each feed is the row's number",
    )

    topic_args = argparse.ArgumentParser(add_help=False)
    topic_args.add_argument(
        "--topic",
        help=f"a shared folder or {KAFKA_SCHEME}HOST:PORT/NAME (default: DATA/topic)",
    )
    topic_args.add_argument(
        "--kafka-options",
        type=_read_json_options,
        default={},
        help="a JSON file of connector options",
    )

    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "--data", "--tables", required=True, help="a data folder, or a JDBC URL"
    )
    table_args.add_argument(
        "--jdbc-options",
        type=_read_json_options,
        default={},
        help="a JSON file with user and password",
    )
    table_args.add_argument(
        "--existing-tables",
        nargs=2,
        metavar=("RAW", "CURATED"),
        help="your own database tables",
    )

    data_dir_args = argparse.ArgumentParser(add_help=False)
    data_dir_args.add_argument("--data", required=True, help="the data folder")

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument("--output", required=True, help="the folder to write to")

    stream_args = argparse.ArgumentParser(add_help=False)
    stream_args.add_argument(
        "--progress",
        required=True,
        help="a shared folder from which a restart continues",
    )
    stream_args.add_argument(
        "--every",
        help="keep running, with this time between triggers, such as '10 seconds'",
    )
    stream_args.add_argument(
        "--start",
        choices=["latest", "earliest"],
        help="where in the topic a first start begins",
    )

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        if feed_args in parents:
            subparser.add_argument(
                "csv",
                nargs="*" if action is _status else "+",
                help="files, folders or patterns",
            )
        return subparser

    publish_parser = add_command("publish", _publish, feed_args, topic_args, table_args)
    publish_parser.add_argument(
        "--chunks-per-delivery",
        type=int,
        help="save positions after so many chunks of each file",
    )

    consume_parser = add_command(
        "consume", _consume, topic_args, table_args, stream_args
    )
    consume_parser.add_argument(
        "--on-invalid", choices=["quarantine", "fail"], default="quarantine"
    )
    consume_parser.add_argument(
        "--preview",
        type=int,
        default=0,
        metavar="ROWS",
        help="print curated rows of every trigger",
    )
    consume_parser.add_argument(
        "--expiring",
        action="store_true",
        help="begin a raw table whose old rows can be archived",
    )

    add_command("load", _load, feed_args, data_dir_args)
    add_command("status", _status, feed_args, table_args)
    add_command("backfill", _backfill, output_args).add_argument(
        "archive", help="row_id, batch_id and the 28 reading columns"
    )
    add_command(
        "follow", _follow, topic_args, data_dir_args, output_args, stream_args
    ).add_argument("view", choices=list(VIEWS))
    add_command("replay", _replay, topic_args, data_dir_args).add_argument(
        "--fixes", required=True, help="the data folder with fixes"
    )
    add_command(
        "archive", _archive, topic_args, data_dir_args, output_args
    ).add_argument("before", type=datetime.fromisoformat)
    add_command("merge", _merge, output_args).add_argument(
        "table", help="a table that a consumer has written"
    )
    add_command("repair", _repair, data_dir_args)
    add_command("export", _export, table_args, output_args).add_argument(
        "--day", type=date.fromisoformat, help="as YYYY-MM-DD"
    )
    add_command("dashboard", _dashboard, table_args, output_args)

    run_parser = add_command("run", _run, table_args)
    run_parser.add_argument("job", choices=list(jobs()), metavar="job")
    run_parser.add_argument(
        "--output",
        help="a new Parquet folder for the result, which is otherwise only previewed",
    )

    commands.add_parser("jobs", help="List the jobs that run on a data folder.")
    return parser


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "csv" in options:
        if (options.start_row or options.numbered) and not options.feed_id:
            parser.error("--start-row and --numbered need --feed-id")
        if any(
            values and len(values) != len(options.csv)
            for values in (options.feed_id, options.start_row)
        ):
            parser.error("--feed-id and --start-row need one value for each file")
    if "topic" in options and not options.topic and options.data.startswith("jdbc:"):
        parser.error("a database needs --topic")
    return options


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is given."""
    options = _parse_args(argv)
    if options.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("airsift").setLevel(logging.INFO)
    with scratch_scope():
        options.action(spark or build_session(), options)
