"""Replay historical data through a streaming job, restarting the job between chunks.

A replay takes a sequence of streaming DataFrames, each representing the same stream at one start of the job.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airsift.sources.tables import read_table, stream_table
from airsift.sources.topics import FolderTopic
from airsift.storage.scratch import scratch_scope, create_scratch_dir
from airsift.streaming.triggers import RunConfig

StreamJob = Callable[[DataFrame, RunConfig], StreamingQuery]


def replay(spark: SparkSession, streams: Iterable[DataFrame], job: StreamJob) -> None:
    """Run the job once per stream, resuming from its checkpoint and state each time to process the new data."""
    with scratch_scope():
        run_config = RunConfig(create_scratch_dir(spark, "progress"))
        for stream in streams:
            job(stream, run_config).awaitTermination()


def split_range_predicates(
    df: DataFrame, split_expr: str = "batch_id"
) -> tuple[str, str]:
    """Return SQL predicates for the lower and upper halves of the range of the integer expression ``split_expr``."""
    min_value, max_value = df.selectExpr(
        f"min({split_expr})", f"max({split_expr})"
    ).first()
    midpoint = 0 if min_value is None else (min_value + max_value) // 2
    return f"{split_expr} <= {midpoint}L", f"{split_expr} > {midpoint}L"


def stream_table_in_halves(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    split_expr: str = "batch_id",
    columns: Sequence[str] = ("*",),
) -> list[DataFrame]:
    """Return two streams that replay a whole table without copying it, split by :func:`split_range_predicates`.

    Each half is a separate source over the table's files. The first run reads the lower half, the second the upper.
    """
    lower_predicate, upper_predicate = split_range_predicates(
        read_table(spark, data_dir, table_name), split_expr
    )
    return [
        stream_table(spark, data_dir, table_name)
        .filter(lower_predicate)
        .union(
            stream_table(spark, data_dir, table_name, defer_upper_half).filter(
                upper_predicate
            )
        )
        .selectExpr(*columns)
        for defer_upper_half in (True, False)
    ]


def stream_via_temp_topic(batches: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Publish each batch of arbitrary rows to a temporary topic, yielding a stream of the topic after each."""
    spark = batches[0].sparkSession
    scratch_dir = create_scratch_dir(spark, "replay")
    topic = FolderTopic(spark, f"{scratch_dir}/topic", batches[0].schema)
    for batch_df in batches:
        topic.publish(batch_df)
        yield topic.subscribe(scratch_dir, start="earliest")
