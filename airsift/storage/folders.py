"""Directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves identically on every node and matches Spark's file metadata."""
        return (
            Folder(self.spark, self._files.makeQualified(self._location).toString())
            ._location.toUri()
            .toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> "Folder":
        self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding the hidden entries that Spark's readers ignore."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def new_child(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory."""
        return OwnFolder(
            self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        ).create()

    @contextmanager
    def publishing(self, name: str) -> Iterator["OwnFolder"]:
        """Yield a hidden staging directory, and commit it by renaming it to ``name`` if the block succeeds.

        Readers never see partial output, provided that the file system renames directories atomically.
        """
        staging_dir = self.new_child("_draft")
        try:
            yield staging_dir
            staging_dir.move_to(self / name)
        except Exception:
            staging_dir.remove()
            raise


class OwnFolder(Folder):
    """A directory created by the current run. Only these directories can be moved or deleted."""

    def __truediv__(self, name: str) -> "OwnFolder":
        return OwnFolder(self.spark, f"{self.path}/{name}")

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")
        self.path, self._location = target.path, target._location

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
