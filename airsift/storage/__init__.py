"""Storage for job output: Parquet directories, database tables and the shared scratch space."""

from typing import Protocol

from pyspark.sql import DataFrame


class Table(Protocol):
    """Interface for an appendable table backed by a directory or a database."""

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows. The call is idempotent for the same rows and ``label``."""

    def read(self) -> DataFrame:
        """Read all stored rows."""

    def highest(self, column: str) -> int:
        """Return the high-water mark of an integer column, or 0 if there is none."""
