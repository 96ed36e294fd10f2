"""File system helpers that use the Hadoop FileSystem API to support any path Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split ``path`` into its fully qualified parent directory and base name."""
    fs, hadoop_path = _resolve_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    return hadoop_path.getParent().toString().rstrip("/"), hadoop_path.getName()


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether ``path`` equals or is under ``folder``, comparing fully qualified paths."""

    def qualify_path(raw_path: str) -> str:
        fs, hadoop_path = _resolve_path(spark, raw_path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify_path(path).startswith(qualify_path(folder))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, source_path = _resolve_path(spark, source)
    if not fs.rename(source_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


class OwnedFolder:
    """A directory created by this process. Only directories it created may be deleted."""

    def __init__(self, spark: SparkSession, parent: str, name: str) -> None:
        self.path = f"{parent.rstrip('/')}/{name}"
        self._system, self._location = _resolve_path(spark, self.path)
        if self._system.exists(self._location):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)
