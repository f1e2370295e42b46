"""SparkSession setup for the CLI and tests. Library functions work with any session."""

import re

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Every trigger runs the same plans, which generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each streaming query runs in a cloned session, which would recompile those classes if isolation were enabled.
    "spark.sql.artifact.isolation.enabled": "false",
}


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the ``spark-submit`` setting applies."""
    builder = SparkSession.builder.appName("airsift").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
