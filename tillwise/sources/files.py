"""File operations for any Hadoop-compatible file system."""

import posixpath
import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from tillwise.errors import MissingDataError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path or glob pattern unchanged, or raise `MissingDataError` if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise MissingDataError(f"Nothing found at {path}")
    return path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist.

    The listing is fetched as one string, since thousands of per-entry JVM calls would take seconds.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(posixpath.basename(path) for path in listing.split("\0") if path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file along with its parent folders. Fails if the file exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    overwrite = False
    fs.create(hadoop_path, overwrite).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if the target exists, so nothing is overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}")


class TemporaryFolder:
    """A new, uniquely named folder that is deleted on close or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self.path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def close(self) -> None:
        """Delete the folder immediately."""
        recursive = True
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, recursive)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects. PySpark has no file system API of its own."""
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")
