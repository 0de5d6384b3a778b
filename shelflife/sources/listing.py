"""Distributed listing of live directories on the executors.

Spark's built-in file index holds every path in driver memory and skips marker files. Here, tasks traverse the
directories and write their results to storage, so a listing scales like any other table.
"""

import errno
import os
import stat
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflife.session import new_temp_dir_uri

LISTING_SCHEMA = "root string, uri string, size_bytes bigint, time_created timestamp, error_text string"
FIRST_PASS_SECONDS = 2.0
_BATCH_ROWS = 10_000
_NOT_FOUND_ERRNOS = {errno.ENOENT, errno.ENOTDIR, errno.ELOOP}
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_connections: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``scheme://authority/path`` to an Arrow file system and path. The path is not URL-decoded."""
    scheme, _, authority, path = uri.split("/", 3)
    key = (scheme.removesuffix(":"), authority)
    if key not in _connections:
        try:
            _connections[key] = fs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES.get(key[0], key[0])}://{authority}/"
            )
        except pa.ArrowException as error:
            raise OSError(str(error)) from error
    filesystem, base_path = _connections[key]
    return filesystem, f"{base_path.rstrip('/')}/{path}"


def get_mounted_path(uri: str) -> str | None:
    """Return the local path of a ``file:///`` URI, else ``None``. Direct OS calls are much cheaper than Arrow's."""
    return uri.removeprefix("file://") if uri.startswith("file:///") else None


class DirectoryEntry(NamedTuple):
    """An immediate child of a directory. A file's size and timestamp are looked up later if omitted."""

    uri: str
    is_folder: bool = False
    size_bytes: int | None = None
    written_at: datetime | None = None


Lister = Callable[[str], Iterable[DirectoryEntry]]


def _stat_mounted_file(uri: str, path: str) -> DirectoryEntry | None:
    try:
        status = os.stat(path)
    except OSError as error:
        if error.errno in _NOT_FOUND_ERRNOS:
            return None
        raise
    modified_at = datetime.fromtimestamp(status.st_mtime_ns / 1e9, UTC)
    return (
        DirectoryEntry(uri, False, status.st_size, modified_at)
        if stat.S_ISREG(status.st_mode)
        else None
    )


def describe_file(uri: str) -> DirectoryEntry | None:
    """Return a file's entry with its size and modification time, or ``None`` if there is no such file."""
    if path := get_mounted_path(uri):
        return _stat_mounted_file(uri, path)
    filesystem, path = open_uri(uri)
    info = filesystem.get_file_info(path)
    return DirectoryEntry(uri, False, info.size, info.mtime) if info.is_file else None


def described(child: DirectoryEntry) -> DirectoryEntry | None:
    return (
        child
        if child.is_folder or child.size_bytes is not None
        else describe_file(child.uri)
    )


def children(folder: str) -> Iterator[DirectoryEntry]:
    """Yield the immediate children of a directory, or nothing if it does not exist.

    Mounted file systems are scanned lazily. For other stores, Arrow loads the whole directory listing at once, so
    stores with very large flat directories should use a custom paginated lister instead of ``children``.
    """
    if folder.startswith("file://"):
        with suppress(FileNotFoundError), os.scandir(
            folder.removeprefix("file://")
        ) as entries:
            yield from (
                DirectoryEntry(f"{folder}/{entry.name}", entry.is_dir())
                for entry in entries
            )
        return
    filesystem, path = open_uri(folder)
    for info in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        yield DirectoryEntry(
            f"{folder}/{info.base_name}",
            info.type == fs.FileType.Directory,
            info.size,
            info.mtime,
        )


def _walk(
    queue: deque[tuple[str, str]], lister: Lister, seconds: float
) -> Iterator[dict]:
    """Yield listing rows for queued files and, recursively, the contents of queued directories (trailing slash).

    Paths that need another request after the deadline, or that would overflow the queue, are marked ``unvisited``.
    """
    deadline = time.monotonic() + seconds
    while queue:
        root, uri = queue.popleft()
        try:
            for child in (
                lister(uri[:-1])
                if uri.endswith("/")
                else filter(None, [describe_file(uri)])
            ):
                timed_out = time.monotonic() > deadline
                if child.is_folder:
                    yield {"root": root, "uri": f"{child.uri}/", "size_bytes": 0}
                    if timed_out or len(queue) >= _BATCH_ROWS:
                        yield {"root": root, "uri": f"{child.uri}/", "unvisited": True}
                    else:
                        queue.append((root, f"{child.uri}/"))
                elif timed_out and child.size_bytes is None:
                    yield {"root": root, "uri": child.uri, "unvisited": True}
                elif file := described(child):
                    metadata = {
                        "size_bytes": file.size_bytes,
                        "time_created": file.written_at,
                    }
                    yield {"root": root, "uri": file.uri} | metadata
        except OSError as error:
            yield {"root": root, "uri": uri, "size_bytes": 0, "error_text": str(error)}
        if uri.endswith("/") and time.monotonic() > deadline:
            break
    yield from ({"root": root, "uri": uri, "unvisited": True} for root, uri in queue)


def _run_listing_task(
    schema: pa.Schema, walk: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = walk(deque(zip(batch["root"].to_pylist(), batch["uri"].to_pylist())))
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema)


def list_objects(
    roots_df: DataFrame,
    first_pass_seconds: float = FIRST_PASS_SECONDS,
    lister: Lister = children,
) -> DataFrame:
    """Recursively list the directory URIs in column ``root``, including marker files, as ``LISTING_SCHEMA`` rows.

    Directories appear as zero-byte objects with a trailing slash and no timestamp. Unreadable directories also have
    an ``error_text``. A file's modification time is used as its creation time.

    Each task runs within a time budget and returns the directories and files it did not visit. These are
    repartitioned across tasks for another pass with double the budget. This parallelizes a single very large
    directory, whether deep or flat, while small ones finish in one pass.
    """
    spark = roots_df.sparkSession
    schema = StructType.fromDDL(f"{LISTING_SCHEMA}, unvisited boolean")
    temp_dir = new_temp_dir_uri(spark, "listing")
    pass_dirs = []
    pending_df = roots_df.selectExpr("root", "concat(root, '/') AS uri")
    while True:
        walk = partial(
            _walk, lister=lister, seconds=first_pass_seconds * 2 ** len(pass_dirs)
        )
        task = partial(_run_listing_task, to_arrow_schema(schema), walk)
        pass_dirs.append(f"{temp_dir}/pass-{len(pass_dirs)}")
        metrics = Observation()
        pending_df.mapInArrow(task, schema).observe(
            metrics, F.count("unvisited").alias("left")
        ).write.parquet(pass_dirs[-1])
        if not metrics.get["left"]:
            return (
                spark.read.schema(schema)
                .parquet(*pass_dirs)
                .where("unvisited IS NULL")
                .drop("unvisited")
            )
        unvisited_df = (
            spark.read.schema(schema)
            .parquet(pass_dirs[-1])
            .where("unvisited")
            .select("root", "uri")
        )
        pending_df = unvisited_df.repartition(
            min(metrics.get["left"], spark.sparkContext.defaultParallelism), "uri"
        )
