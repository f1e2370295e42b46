"""Read CSV exports as numbered lines, so that a feed can resume from a row offset."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airsift.functions import aliased_columns
from airsift.operators.skew import join_lookup
from airsift.sources.tables import read_for_parsing, read_table
from airsift.storage.folders import Folder
from airsift.storage.scratch import materialize


class Feeds(NamedTuple):
    """CSV files, kept as unparsed text because each file has its own schema.

    ``files`` has ``source_id``, ``file_name``, ``header_line`` and an optional ``first_row`` to send. ``lines`` has
    ``source_id``, ``line_text`` and ``row_no``, the zero-based index among the file's data lines.
    """

    files: DataFrame
    lines: DataFrame


class FeedFile(NamedTuple):
    """A feed's current file path, the ID its offset is stored under, and the start row to use if it has no offset."""

    path: str
    feed_id: int
    start_row: int | None = None


def load_stored_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Load the feeds stored as tables in the data directory."""
    return Feeds(
        read_table(spark, data_dir, "feed_files"),
        read_for_parsing(spark, data_dir, "feed_lines"),
    )


def scan_csv(spark: SparkSession, *paths: str) -> Feeds:
    """Read CSV files, directories or glob patterns. Empty lines are skipped, and multiline fields are not supported.

    A file's ``source_id`` is a hash of its path, so it can be resumed as long as it is append-only and is not moved.
    Large files are read in parallel: each task numbers the lines in its own split, and those numbers are then offset
    by the line count of the preceding splits.
    """
    text_df = materialize(
        spark.read.text(list(paths))
        .filter("value != ''")
        .selectExpr(
            "value AS line_text",
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
        )
    )
    preceding_lines_expr = (
        "sum(lines) OVER (PARTITION BY file_name ORDER BY split) - lines"
    )
    split_offsets_df = (
        text_df.groupBy("file_name", "split")
        .agg(*aliased_columns(lines="count(*)", first_serial="min(serial)"))
        .selectExpr(
            "file_name", "split", f"{preceding_lines_expr} - first_serial AS shift"
        )
    )
    numbered_df = join_lookup(
        text_df, materialize(split_offsets_df), ["file_name", "split"]
    ).selectExpr(
        "xxhash64(file_name) AS source_id",
        "file_name",
        "serial + shift - 1 AS row_no",
        "line_text",
    )
    files_df = numbered_df.filter("row_no < 0").selectExpr(
        "source_id", "file_name", "line_text AS header_line"
    )
    return Feeds(
        materialize(files_df),
        numbered_df.filter("row_no >= 0").select("source_id", "row_no", "line_text"),
    )


def scan_feeds(spark: SparkSession, feeds: Sequence[FeedFile]) -> Feeds:
    """Read individual CSV files with caller-supplied feed IDs, so that a file can be moved between loads."""
    if invalid_paths := [
        feed.path for feed in feeds if not Folder(spark, feed.path).is_file()
    ]:
        raise ValueError(
            f"a feed id belongs to one file, which {invalid_paths[0]} is not"
        )
    id_lookup_df = materialize(
        _build_feed_table(spark, feeds).selectExpr(
            "xxhash64(file_name) AS path_id", "source_id", "first_row"
        )
    )
    files_df, lines_df = (
        join_lookup(
            df.withColumnRenamed("source_id", "path_id"), id_lookup_df, ["path_id"]
        ).drop("path_id")
        for df in scan_csv(spark, *(feed.path for feed in feeds))
    )
    return Feeds(files_df, lines_df.drop("first_row"))


def scan_numbered_feeds(spark: SparkSession, feeds: Sequence[FeedFile]) -> Feeds:
    """Read CSV exports whose first column is the row number.

    Row numbers may have gaps, and an export may be a directory of part files in any order. The line with a non-numeric
    first field is treated as the header.
    """
    files_df = materialize(_build_feed_table(spark, feeds))
    text_df = spark.read.text([feed.path for feed in feeds]).filter("value != ''")
    candidate_paths_expr = (
        "array(_metadata.file_path, regexp_replace(_metadata.file_path, '/[^/]*$', ''))"
    )
    numbered_df = text_df.selectExpr(
        f"explode({candidate_paths_expr}) AS file_name",
        "try_cast(substring_index(value, ',', 1) AS BIGINT) AS row_no",
        "substr(value, instr(value, ',') + 1) AS line_text",
    )
    lines_df = materialize(
        join_lookup(numbered_df, files_df.drop("first_row"), ["file_name"]).drop(
            "file_name"
        )
    )
    headers_df = (
        lines_df.filter("row_no IS NULL")
        .groupBy("source_id")
        .agg(*aliased_columns(header_line="min(line_text)"))
    )
    return Feeds(
        files_df.join(headers_df, "source_id"), lines_df.filter("row_no IS NOT NULL")
    )


def _build_feed_table(spark: SparkSession, feeds: Sequence[FeedFile]) -> DataFrame:
    if len({feed.feed_id for feed in feeds}) < len(feeds):
        raise ValueError("two files have the same feed id")
    columns = {
        "file_name": pa.array(
            [Folder(spark, feed.path).uri for feed in feeds], pa.string()
        ),
        "source_id": pa.array([feed.feed_id for feed in feeds], pa.int64()),
        "first_row": pa.array([feed.start_row for feed in feeds], pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))
