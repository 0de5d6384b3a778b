"""Distributed file and directory deletion with bounded concurrency and retries."""

import math
import random
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflife.operators.unions import union_by_name
from shelflife.session import materialize_with_metric
from shelflife.sinks.store import Store, Throttled, lister_of, present_state
from shelflife.sources.listing import Lister, described, list_objects


@dataclass(frozen=True)
class DeleteLimits:
    """Concurrency, retry and batch size limits for deleting from a store.

    Attributes:
        tasks: Number of concurrent delete tasks. Defaults to the session's default parallelism.
        threads: Number of concurrent requests per task.
        attempts: Maximum attempts for a throttled request before its unit is marked as failed.
        first_wait: Initial backoff in seconds. Doubles on each subsequent retry, with jitter.
        batch_units: Units processed between audit log appends. Bounds the work repeated after an interruption.
        large_folder: Entry count above which a directory is emptied in parallel by all tasks before it is deleted.
    """

    tasks: int | None = None
    threads: int = 8
    attempts: int = 7
    first_wait: float = 0.5
    batch_units: int = 10_000_000
    large_folder: int = 10_000


class _DeleteRequest(NamedTuple):
    location: str
    kind: str
    size_bytes: int | None
    cutoff_time: datetime | None


class _DeleteResult(NamedTuple):
    outcome: str
    bytes_freed: int | None = None
    error_text: str | None = None
    attempts: int = 1


_OPTIONAL_COLUMN_DEFAULTS = {
    "size_bytes": "bigint(NULL)",
    "cutoff_time": "timestamp(NULL)",
}
_RESULT_SCHEMA = "outcome string, bytes_freed bigint, error_text string, attempts int"
_RESULT_TYPES = (pa.string(), pa.int64(), pa.string(), pa.int32())


def _get_small_directory_size(
    lister: Lister, directory: str, max_entries: int
) -> int | None:
    """Return a directory's total size in bytes, or ``None`` as soon as its listing exceeds ``max_entries``."""
    n_entries = n_bytes = 0
    pending_dirs = [directory]
    while pending_dirs:
        for child in filter(None, map(described, lister(pending_dirs.pop()))):
            n_entries += 1
            if n_entries > max_entries:
                return None
            if child.is_folder:
                pending_dirs.append(child.uri)
            else:
                n_bytes += child.size_bytes
    return n_bytes


def _execute_delete(
    store: Store, pace: DeleteLimits, request: _DeleteRequest
) -> _DeleteResult:
    size = request.size_bytes
    if request.kind == "FOLDER":
        size = _get_small_directory_size(
            lister_of(store), request.location, pace.large_folder
        )
        if size is None:
            return _DeleteResult("LARGE")
    if (
        request.kind == "FILE"
        and request.cutoff_time
        and (file_status := present_state(store, request.location))
    ):
        if file_status.written_at >= request.cutoff_time:
            return _DeleteResult("REWRITTEN")
        size = file_status.size_bytes if size is None else size
    remove = store.remove_file if request.kind == "FILE" else store.remove_folder
    return (
        _DeleteResult("DELETED", size)
        if remove(request.location)
        else _DeleteResult("MISSING")
    )


def _try_delete(
    store: Store, pace: DeleteLimits, request: _DeleteRequest
) -> _DeleteResult:
    try:
        return _execute_delete(store, pace, request)
    except (Throttled, TimeoutError, ConnectionError) as error:
        return _DeleteResult("RETRY", error_text=str(error))
    except OSError as error:
        return _DeleteResult("FAILED", error_text=str(error))


def _delete_with_retries(
    store: Store, pace: DeleteLimits, requests: list[_DeleteRequest]
) -> dict[_DeleteRequest, _DeleteResult]:
    """Run all requests, retrying transient failures with a shared exponential backoff up to the attempt limit."""

    def delete_chunk(
        chunk: list[_DeleteRequest],
    ) -> list[tuple[_DeleteRequest, _DeleteResult]]:
        return [(request, _try_delete(store, pace, request)) for request in chunk]

    results = {}
    with ThreadPoolExecutor(pace.threads) as pool:
        for attempt in range(1, pace.attempts + 1):
            if attempt > 1:
                time.sleep(
                    pace.first_wait * 2 ** (attempt - 2) * random.uniform(0.5, 1.5)
                )
            for chunk_results in pool.map(
                delete_chunk,
                [requests[start :: pace.threads] for start in range(pace.threads)],
            ):
                results.update(
                    (request, result._replace(attempts=attempt))
                    for request, result in chunk_results
                )
            requests = [
                request for request in requests if results[request].outcome == "RETRY"
            ]
            if not requests:
                break
    return results | {
        request: results[request]._replace(outcome="FAILED") for request in requests
    }


def _delete_task(
    store: Store, pace: DeleteLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        requests = list(
            map(
                _DeleteRequest,
                *(batch[name].to_pylist() for name in _DeleteRequest._fields),
            )
        )
        results = _delete_with_retries(store, pace, list(dict.fromkeys(requests)))
        for name, arrow_type, values in zip(
            _DeleteResult._fields, _RESULT_TYPES, zip(*map(results.get, requests))
        ):
            batch = batch.append_column(name, pa.array(values, arrow_type))
        yield batch


def _run_delete_tasks(
    units: DataFrame, kind_expr: str, store: Store, pace: DeleteLimits, n_tasks: int
) -> tuple[DataFrame, int]:
    """Issue one delete per unit. Return the materialized results and the count of directories too large for a task."""
    default_columns = [
        f"{default} AS {name}"
        for name, default in _OPTIONAL_COLUMN_DEFAULTS.items()
        if name not in units.columns
    ]
    requests = units.selectExpr("*", f"{kind_expr} AS kind", *default_columns)
    schema = StructType(
        requests.schema.fields + StructType.fromDDL(_RESULT_SCHEMA).fields
    )
    # Hash partitioning spreads out adjacent keys, which object stores serve from one shard and throttle together.
    repartitioned = requests.repartition(n_tasks, "location")
    return materialize_with_metric(
        repartitioned.mapInArrow(partial(_delete_task, store, pace), schema),
        "count_if(outcome = 'LARGE')",
    )


def _delete_large_directories(
    units: DataFrame, store: Store, pace: DeleteLimits, n_tasks: int
) -> DataFrame:
    """Empty the directories in parallel, then delete them. Results are reported as for small directories."""
    listing = list_objects(
        units.selectExpr("location AS root").distinct(), lister=lister_of(store)
    )
    # A file that fails to delete here is retried, and any error reported, when its directory is deleted.
    _run_delete_tasks(
        listing.filter("NOT endswith(uri, '/')").selectExpr("uri AS location"),
        "'FILE'",
        store,
        pace,
        n_tasks,
    )
    sizes = listing.groupBy(F.expr("root AS location")).agg(
        F.expr("sum(size_bytes) AS listed_bytes")
    )
    results, _ = _run_delete_tasks(
        units.join(sizes, "location", "left"), "'EMPTIED_FOLDER'", store, pace, n_tasks
    )
    # In an object store, a directory no longer exists once its last object is deleted.
    is_deleted = F.expr("outcome != 'FAILED' AND listed_bytes IS NOT NULL")
    outcome = F.when(is_deleted, "DELETED").otherwise(F.col("outcome"))
    return results.withColumns(
        {"bytes_freed": F.when(is_deleted, F.col("listed_bytes")), "outcome": outcome}
    )


def modification_cutoff(timestamp_expr: str) -> str:
    """Return a ``cutoff_time`` SQL expression that protects files modified after ``timestamp_expr`` from deletion."""
    return f"timestamp_micros(unix_micros({timestamp_expr}) + 1) AS cutoff_time"


def delete_locations(
    units: DataFrame, store: Store, pace: DeleteLimits, n_units: int | None = None
) -> DataFrame:
    """Eagerly delete each unit's ``location``: a file if its ``unit_kind`` is ``FILE``, otherwise a whole directory.

    Returns the units with ``outcome`` (``DELETED``, ``MISSING`` or ``FAILED``), ``bytes_freed``, ``error_text`` and
    ``attempts``. A file with a ``cutoff_time`` is rechecked first, and is skipped as ``REWRITTEN`` if it was modified
    at or after the cutoff.

    The result is materialized, so later actions do not repeat the deletes. A task retried after executor loss
    reports the locations it already deleted as ``MISSING``. If given, ``n_units`` caps the task count to avoid idle
    tasks; large directories still use all tasks.
    """
    max_tasks = pace.tasks or units.sparkSession.sparkContext.defaultParallelism
    n_tasks = (
        min(max_tasks, math.ceil(n_units / pace.threads)) if n_units else max_tasks
    )
    results, n_large = _run_delete_tasks(
        units, "if(unit_kind = 'FILE', 'FILE', 'FOLDER')", store, pace, n_tasks
    )
    if n_large:
        large_dirs = results.filter("outcome = 'LARGE'").select(*units.columns)
        results = union_by_name(
            results.filter("outcome != 'LARGE'"),
            _delete_large_directories(large_dirs, store, pace, max_tasks),
        )
    return results.select(*units.columns, *_DeleteResult._fields)
