"""Single-path file operations using the Hadoop file systems configured for the session."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def normalize_uri(uri: str) -> str:
    """Normalize a URI to ``scheme://authority/path``, e.g. ``file:/x`` to ``file:///x``."""
    return re.sub(r"^([a-z][a-z0-9+.-]*):/(?!/)", r"\1:///", uri)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, using the default file system if it has no scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return normalize_uri(fs.makeQualified(hadoop_path).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """List the direct children of a small metadata directory by name. Use ``sources.listing`` for data directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def version(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Return the URI, size and modification time that identify a stored table and its current version."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        qualify_path(spark, path),
        get_total_bytes(spark, path),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def create_directory(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, destination_path = _resolve_hadoop_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(source_path, destination_path):
        raise OSError(f"could not move {source} to {destination}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


class OwnedDirectories:
    """Tracks the directories created by a running job, which are the only ones it may clean up."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    @contextmanager
    def creating(self, *directories: str) -> Iterator[None]:
        """Wrap a write and, on success, mark any of ``directories`` that did not previously exist as owned."""
        new_directories = [
            directory for directory in directories if not exists(self._spark, directory)
        ]
        yield
        self._created.update(new_directories)

    def remove(self, is_obsolete: Callable[[str], bool]) -> None:
        for directory in list(filter(is_obsolete, self._created)):
            fs, hadoop_path = _resolve_hadoop_path(self._spark, directory)
            fs.delete(hadoop_path, True)
            self._created.remove(directory)
