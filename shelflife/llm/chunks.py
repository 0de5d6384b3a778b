"""Tokenization with chunk-level deduplication and caching.

Splitting a corpus at boundaries that no token can span yields roughly word-sized chunks, most of which repeat. Each
distinct chunk is tokenized once, and the token ids of full texts are assembled without looping over their words.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelflife.llm.batches import build_binary_array, flatten_binary_array

ID_TYPE = np.dtype("<i4")
# Per-worker cache capacity. Each cached chunk uses about 60 bytes.
MAX_CACHED_CHUNKS = 1 << 21
SLOTS_PER_CHUNK = 4

_HASH_WEIGHTS = np.random.default_rng(0).integers(1 << 63, size=64, dtype=np.uint64)


class _AppendOnlyBuffer:
    """A fixed-size buffer of byte strings, indexed by insertion order. Entry 0 is the empty string."""

    def __init__(self, capacity: int, bytes_per_entry: int):
        self._data = np.empty(capacity * bytes_per_entry, np.uint8)
        self._bounds = np.zeros(capacity + 2, np.int32)
        self.count = 1

    def has_room(self, values: pa.Array) -> bool:
        free_bytes = len(self._data) - self._bounds.item(self.count)
        return (
            self.count + len(values) < len(self._bounds)
            and values.total_values_length <= free_bytes
        )

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_binary_array(values)
        used_bytes = self._bounds[self.count]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        return build_binary_array(self._data, self._bounds[: self.count + 1]).take(
            indices
        )


class ChunkEncoder:
    """Tokenizes texts chunk by chunk, using a direct-mapped cache that is cleared when full."""

    def __init__(
        self,
        tokenize: Callable[[list[str]], Iterable[list[int]]],
        capacity: int = MAX_CACHED_CHUNKS,
    ):
        self._tokenise = tokenize
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._entry_in_slot = np.zeros(SLOTS_PER_CHUNK * self._capacity, np.int32)
        self._chunks, self._ids = _AppendOnlyBuffer(
            self._capacity, 16
        ), _AppendOnlyBuffer(self._capacity, 24)

    def _slots(self, chunks: pa.Array) -> np.ndarray:
        data, offsets = flatten_binary_array(chunks)
        positions = np.arange(len(data), dtype=np.int32) - np.repeat(
            offsets[:-1].astype(np.int32), np.diff(offsets)
        )
        hashes = np.add.reduceat(
            data * _HASH_WEIGHTS.take(positions & len(_HASH_WEIGHTS) - 1), offsets[:-1]
        )
        return (hashes >> 24).astype(np.int64) % len(self._entry_in_slot)

    def _learn(self, chunks: pa.Array, slots: np.ndarray) -> pa.Array:
        encoded = self._tokenise(
            [chunk.decode(errors="replace") for chunk in chunks.to_pylist()]
        )
        id_lists = pa.array(encoded, pa.list_(pa.int32()))
        ids = build_binary_array(
            id_lists.values.to_numpy().view(np.uint8),
            id_lists.offsets.to_numpy() * ID_TYPE.itemsize,
        )
        if self._chunks.has_room(chunks) and self._ids.has_room(ids):
            self._entry_in_slot[slots] = self._chunks.count + np.arange(len(chunks))
            self._chunks.extend(chunks)
            self._ids.extend(ids)
        else:
            self._forget()
        return ids

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return each distinct chunk's token ids, packed as bytes. Cache hits are verified against the chunk."""
        slots = self._slots(chunks)
        entry_indices = self._entry_in_slot[slots]
        is_miss = pc.not_equal(self._chunks.take(entry_indices), chunks)
        cached_ids = self._ids.take(entry_indices)
        new_ids = self._learn(
            chunks.filter(is_miss), slots[is_miss.to_numpy(zero_copy_only=False)]
        )
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode flattened texts as concatenated ids and offsets. ``split_mask[i]`` allows a split after byte i."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(split_mask) + 1] = split_mask
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = build_binary_array(data, boundaries).dictionary_encode()
        packed_ids, chunk_offsets = flatten_binary_array(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        return (
            packed_ids.view(ID_TYPE),
            chunk_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )
