"""Readers for the tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory of files)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airsift.schema import (
    ARCHIVE_ENVELOPE,
    CURATED,
    POSITION_FIX_SCHEMA,
    FEED_OFFSETS_SCHEMA,
    RAW,
    TOPIC_MESSAGE_SCHEMA,
    WIRE_READING_SCHEMA,
    to_dataframe_schema,
)
from airsift.storage.folders import Folder
from airsift.storage.parquet import SnapshotTable

SCHEMAS = {
    "feed_files": StructType()
    .add("source_id", "long")
    .add("file_name", "string")
    .add("header_line", "string"),
    "feed_lines": StructType()
    .add("source_id", "long")
    .add("row_no", "long")
    .add("line_text", "string"),
    "feed_offsets": to_dataframe_schema(FEED_OFFSETS_SCHEMA),
    "topic_messages": to_dataframe_schema(TOPIC_MESSAGE_SCHEMA),
    "wire_readings": to_dataframe_schema(ARCHIVE_ENVELOPE.around(WIRE_READING_SCHEMA)),
    "raw_store": to_dataframe_schema(RAW),
    "curated_store": to_dataframe_schema(CURATED),
    "key_fixes": StructType()
    .add("fix_id", "long")
    .add("sent_key", "string")
    .add("wire_key", "string"),
    "position_fixes": to_dataframe_schema(POSITION_FIX_SCHEMA),
}

# Tables of unparsed JSON or CSV text, mapped to the sequence column used as their repartition key.
UNPARSED_TABLES = {"topic_messages": "msg_offset", "feed_lines": "row_no"}

FILES_PER_TRIGGER = 1000


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory, ignoring any columns that are not in its schema."""
    path = table_path(data_dir, table_name)
    schema = SCHEMAS[table_name]
    if SnapshotTable.lies_in(Folder(spark, path)):
        return SnapshotTable(spark, path, schema).read()
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the ``UNPARSED_TABLES``, repartitioning it if the scan would leave cores idle."""
    df = read_table(spark, data_dir, table_name)
    return repartition_small_scan(df, df, UNPARSED_TABLES[table_name])


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, paused: bool = False
) -> DataFrame:
    """Read a table in place as a file stream. No files are consumed if ``paused`` is set.

    Each trigger reads at most ``FILES_PER_TRIGGER`` files. Tables with a ``batch_id`` have no limit, because a batch
    may span multiple files.
    """
    # An empty table may gain ``load=`` partitions later, and a stream's schema cannot change once it has started.
    stream_schema = StructType([*SCHEMAS[table_name]]).add("load", "string")
    reader = spark.readStream.schema(stream_schema).option(
        "pathGlobFilter", "_nothing" if paused else "*"
    )
    if "batch_id" not in stream_schema.names:
        reader = reader.option("maxFilesPerTrigger", FILES_PER_TRIGGER)
    path = table_path(data_dir, table_name)
    if SnapshotTable.lies_in(Folder(spark, path)):
        raise ValueError(
            f"{path} is kept in versions, and a stream would take every rewritten row for a new one"
        )
    if Folder(spark, path).is_file():
        # The file stream source accepts a single file only as a glob pattern, so wrap the name in braces.
        path = table_path(data_dir, f"{{{table_name}}}")
    stream_df = reader.parquet(path).selectExpr(*SCHEMAS[table_name].names)
    partition_key = UNPARSED_TABLES.get(table_name)
    return (
        repartition_small_scan(
            stream_df, read_table(spark, data_dir, table_name), partition_key
        )
        if partition_key
        else stream_df
    )


def repartition_small_scan(
    df: DataFrame, scan_df: DataFrame, partition_key: str
) -> DataFrame:
    """Repartition ``df`` by key across all cores if its source, ``scan_df``, reads only a few small files.

    Parsing costs several times as much as a shuffle, and a small table may be a single row group. Tables with more
    than one split per core are never repartitioned.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        len(scan_df.inputFiles()) < parallelism
        and scan_df.rdd.getNumPartitions() <= parallelism
    ):
        return df.repartition(parallelism, partition_key)
    return df
