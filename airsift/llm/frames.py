"""Shared Spark utilities for the text operators: input column selection, text UDFs and checkpointing."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airsift.llm.text import text_blocks
from airsift.storage.folders import Folder
from airsift.storage.scratch import scratch_scope, create_scratch_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with columns that operators add."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_record_batch(columns: Mapping[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named lists, NumPy arrays or Arrow arrays, using the order and types of ``schema``."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def apply_text_udf(
    func: Callable[[pa.Array], Mapping[str, object]],
    schema_ddl: str,
    column: str = "text",
) -> Column:
    """Apply ``func`` to size-limited blocks of texts in an Arrow UDF, returning a ``schema_ddl`` struct per row."""
    schema = arrow_schema(schema_ddl)

    @arrow_udf(StructType.fromDDL(schema_ddl))
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, block in text_blocks(texts):
                yield to_record_batch(func(block), schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not copy the expensive call into every filter on its result.
    return process_batches.asNondeterministic()(column)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def stored(
    rows: DataFrame,
    path: str | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage, which survives executor loss, and clean up shuffle files.

    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = path or create_scratch_dir(spark, "table")
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.options(**(options or {})).mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class RollingCheckpoint:
    """Checkpoints steps that each depend only on the previous one, keeping at most two checkpoints on disk."""

    def __init__(self, spark: SparkSession):
        self._home = Folder(spark, create_scratch_dir(spark, "steps"))
        self._previous = None

    def store(self, *dfs: DataFrame) -> DataFrame:
        """Write the DataFrames sequentially to one table, then delete the previous checkpoint."""
        checkpoint_dir = self._home.new_child("step")
        *_, checkpoint_df = (stored(df, checkpoint_dir.path) for df in dfs)
        if self._previous:
            self._previous.remove()
        self._previous = checkpoint_dir
        return checkpoint_df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created in this context on exit, except the result saved with the yielded function."""
    path = create_scratch_dir(spark, "result")
    with scratch_scope():
        yield lambda rows: stored(rows, path)


def arrow_batch_limit(spark: SparkSession, size: int) -> AbstractContextManager:
    """Limit Arrow batches sent to Python to about ``size`` bytes for jobs that run in this context."""
    return _temporary_conf(spark, _ARROW_BATCH_BYTES_CONF, str(size))


def set_arrow_batch_limit(spark: SparkSession, size: int) -> None:
    """Like :func:`arrow_batch_limit`, but session-wide, since Spark reads the setting only when an action runs."""
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(size))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # If another thread had already set this value, that thread is responsible for restoring the original.
        if previous_value != value:
            spark.conf.set(name, previous_value)
