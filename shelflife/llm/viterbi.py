"""SentencePiece encoding with a streaming Viterbi search, and the corresponding decoding."""

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.batches import (
    Batches,
    WorkerSingleton,
    lengths_to_offsets,
    build_binary_array,
    flatten_binary_array,
    map_text_batches,
)
from shelflife.llm.chunks import ChunkEncoder
from shelflife.llm.corpus import select_texts
from shelflife.llm.vocabulary import Vocabulary


class _Boundary:
    """A lattice node between two characters, holding the last piece of the best path to it.

    The node is open while a piece starting at it can still match.
    """

    __slots__ = ("back", "followers", "ids", "is_open", "score")

    def __init__(
        self, score: float, back_pointer: "_Boundary | None", ids: tuple[int, ...]
    ):
        self.score = score
        self.back = back_pointer
        self.ids = ids
        self.followers: list[_Boundary] = []
        self.is_open = True

    def close(self) -> None:
        """Close this node and prune the part of its path that no active path depends on."""
        self.is_open = False
        boundary = self
        while not (boundary.is_open or boundary.followers):
            boundary.back.followers.remove(boundary)
            boundary = boundary.back


def iter_token_ids(vocabulary: Vocabulary, characters: Iterable[str]) -> Iterator[int]:
    """Yield the token ids of the most likely segmentation, each as soon as further input cannot change it.

    The window holds the boundaries that start a partial match, so its size is bounded by the longest piece. Their
    back pointers form a tree. When the root is closed and has a single child, all active paths pass through that
    child, so its piece is emitted. Paths are slow to converge only within a run of one repeated pattern. Ties go to
    the path with the longer last piece.
    """
    trie = vocabulary.trie
    root = latest = _Boundary(0.0, None, ())
    window = [(root, trie)]
    for character in characters:
        best = _Boundary(-math.inf, None, ())
        active, finished = [], []
        for boundary, trie_node in window:
            step = trie_node.get(character) or (
                vocabulary.fallback(character) if trie_node is trie else None
            )
            if step and boundary.score + step.score > best.score:
                best.score, best.back, best.ids = (
                    boundary.score + step.score,
                    boundary,
                    step.ids,
                )
            if step and step.onward:
                active.append((boundary, step.onward))
            else:
                finished.append(boundary)
        best.back.followers.append(best)
        latest, window = best, [*active, (best, trie)]
        for boundary in finished:
            boundary.close()
        while not root.is_open and len(root.followers) == 1:
            root = root.followers[0]
            root.back = None
            yield from root.ids
    for boundary, _ in window[:-1]:
        boundary.close()
    while root is not latest:
        root = root.followers.pop()
        yield from root.ids


class PieceCodec:
    """Encodes and decodes arrays of texts.

    All paths converge between two characters that are never adjacent within a piece, so texts are split into chunks
    there. Each chunk is encoded once, and its ids are reused when it recurs.
    """

    def __init__(self, model_bytes: bytes):
        self._vocabulary = vocabulary = Vocabulary(model_bytes)
        self._parts = vocabulary.parting_pairs()
        self._chunks = ChunkEncoder(
            lambda chunks: (list(iter_token_ids(vocabulary, chunk)) for chunk in chunks)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_binary_array(
            pa.array(
                map(self._vocabulary.normalised, texts.to_pylist()), pa.large_binary()
            )
        )
        ids, offsets = self._chunks.encode(
            data, offsets, self._parts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        vocabulary = self._vocabulary
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(vocabulary.spellings)), ids, vocabulary.unknown_id
        )
        data, offsets = flatten_binary_array(vocabulary.spellings.take(ids))
        raw_texts = build_binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        ).to_pylist()
        dummy_prefix = b" " if vocabulary.adds_space else b""
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in raw_texts
            ],
            pa.string(),
        )


def encode_documents(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids`` and whether decoding restores the text (``round_trip``).

    A null or empty text has no ids. The round trip is exact for a model with byte pieces and no normalization rules.
    A BPE model is treated as a unigram model, so the ids are valid but may differ from those its merges produce.
    """
    codec = WorkerSingleton(
        docs_df.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = codec.get().encode(batch["text"])
        is_lossless = pc.equal(codec.get().decode(ids).cast(pa.binary()), batch["text"])
        return {"doc_id": batch["doc_id"], "ids": ids, "round_trip": is_lossless}

    return map_text_batches(
        select_texts(docs_df),
        encode_batch,
        "doc_id long, ids array<int>, round_trip boolean",
    )


def decode_documents(
    encoded_df: DataFrame, model_path: str, batch_size: int = 512
) -> DataFrame:
    """Decode each document's ``ids``, returning ``doc_id`` and ``text``.

    A null ``ids`` array and control ids produce no text. A null or out-of-vocabulary id decodes as the unknown
    piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = WorkerSingleton(
        encoded_df.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                sub_batch = batch.slice(start, batch_size)
                yield pa.record_batch(
                    {
                        "doc_id": sub_batch["doc_id"],
                        "text": codec.get().decode(sub_batch["ids"]),
                    }
                )

    input_df = encoded_df.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return input_df.mapInArrow(decode_batches, "doc_id long, text string")
