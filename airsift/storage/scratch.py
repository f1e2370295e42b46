"""Intermediate results. Those on disk lie under ``spark.checkpoint.dir``, so they outlive any executor."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airsift.session import is_single_process
from airsift.storage.folders import Folder

_RESIZE_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

_settings_lock = threading.Lock()
_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only single-process sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_single_process(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airsift-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory, deleted when the enclosing :func:`scratch_scope` (or else the application) exits."""
    folder = Folder(spark, shared_root(spark)).new_child(f"airsift-{purpose}")
    cleanup = _cleanup.get()
    if cleanup is None:
        folder.remove_at_exit()
    else:
        cleanup.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in a long-running stream."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to Parquet and read them back, truncating lineage and giving the planner accurate size statistics."""
    spark = rows.sparkSession
    path = create_scratch_dir(spark, "table")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for reuse across actions within the block; partitions on a lost executor are recomputed.

    The cached plan may coalesce small shuffle partitions. Otherwise, a small batch would produce hundreds of files.
    """
    conf = rows.sparkSession.conf
    with _settings_lock, ExitStack() as stack:
        stack.callback(
            conf.set, _RESIZE_CACHED_PARTITIONS, conf.get(_RESIZE_CACHED_PARTITIONS)
        )
        conf.set(_RESIZE_CACHED_PARTITIONS, "true")
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
