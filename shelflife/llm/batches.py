"""Utilities for processing Arrow batches inside tasks, with memory usage independent of partition size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Target slice size. Vectorised code needs tens of bytes of memory per byte of text, so texts are processed in slices.
SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


class WorkerSingleton:
    """An object built lazily from broadcast data, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an array's concatenated bytes and offsets, where value i is ``data[offsets[i]:offsets[i + 1]]``."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of :func:`flatten_binary_array`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal keys. The key arrays must be non-empty."""
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys[0])]])


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Batches:
    """Split batches into slices with about ``SLICE_BYTES`` of data in ``column``. Larger values are not split."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = flatten_binary_array(batch[column])
            for start, end in pairwise(find_run_offsets(offsets[:-1] // SLICE_BYTES)):
                yield batch.slice(start, end - start)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to each slice of a DataFrame with a ``text`` column."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch)) for batch in split_batches_by_size(batches)
        ),
        schema,
    )


def iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[column].to_pylist() for column in columns))


def iter_groups(batches: Batches, *keys: str) -> Iterator[tuple[tuple, Batches]]:
    """Yield ``(key, batches)`` for each group in sorted input. Groups are streamed, so they can be any size."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            if batch.num_rows:
                key_columns = [
                    batch[key].to_numpy(zero_copy_only=False) for key in keys
                ]
                for start, end in pairwise(find_run_offsets(*key_columns)):
                    yield tuple(
                        column[start].item() for column in key_columns
                    ), batch.slice(start, end - start)

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def rebatch_by_group(batches: Batches, *keys: str) -> Batches:
    """Rebatch sorted input so that no group spans two batches. Intended for many groups of bounded size."""
    pending = None
    for batch in batches:
        if batch.num_rows:
            pending = batch if pending is None else pa.concat_batches([pending, batch])
            if last_group_start := find_run_offsets(
                *(pending[key].to_numpy() for key in keys)
            )[-2]:
                yield pending.slice(0, last_group_start)
                pending = pending.slice(last_group_start)
    if pending is not None:
        yield pending
