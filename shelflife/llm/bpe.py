"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelflife.llm.batches import WorkerSingleton, flatten_binary_array
from shelflife.llm.chunks import ChunkEncoder

CHUNKS_PER_CALL = 4096
# UTF-8 lead bytes that never start whitespace. All non-ASCII whitespace starts with C2, E1, E2 or E3.
NON_WHITESPACE_LEAD_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    """Return whether the tokenizer first splits unmodified text with the standard byte-level BPE regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n")
            for token in config["added_tokens"]
        )
    )


def _build_byte_mask(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class DocumentEncoder:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, many times faster.

    Byte-level BPE never merges across pre-tokenizer boundaries, so texts are split where the regex is guaranteed to
    split them, and each distinct chunk is tokenized once. Other tokenizer types receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._chunks = ChunkEncoder(self._tokenise)
        self._can_cut = _uses_byte_level_pretokenizer(config)
        special_token_bytes = {
            byte
            for token in config["added_tokens"]
            for byte in token["content"].encode()
        }
        special_lead_bytes = {
            token["content"].encode()[0] for token in config["added_tokens"]
        }
        self._is_visible = _build_byte_mask(
            NON_WHITESPACE_LEAD_BYTES - special_lead_bytes
        )
        self._is_letter = _build_byte_mask(string.ascii_letters.encode())
        self._is_mark = _build_byte_mask(
            set(string.punctuation.encode()) - special_token_bytes
        )

    def _tokenise(self, chunks: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(chunks), CHUNKS_PER_CALL):
            batch = chunks[start : start + CHUNKS_PER_CALL]
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    def _may_cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points.

        Splits are allowed before a space or on either side of a line feed, provided a non-whitespace character
        follows it, and between a letter and punctuation.
        """
        if not self._can_cut:
            return np.zeros(0, bool)
        is_visible = self._is_visible.take(data)
        # Don't treat the first character of a text as following the last character of the previous text.
        is_visible[offsets[offsets < len(data)]] = False
        next_is_visible = is_visible[1:]
        line_feed = (data[:-1] == ord("\n")) & next_is_visible
        space = (data[:-1] == ord(" ")) & next_is_visible
        split_mask = line_feed | (
            self._is_letter.take(data[:-1]) & self._is_mark.take(data[1:])
        )
        split_mask[:-1] |= (line_feed | space)[1:]
        return split_mask

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` appended to each text, and the per-text offsets."""
        data, offsets = flatten_binary_array(texts)
        ids, offsets = self._chunks.encode(data, offsets, self._may_cut(data, offsets))
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, specials_as_text: bool = False
) -> WorkerSingleton:
    """Create a per-worker :class:`DocumentEncoder`. The file is broadcast, so executors don't need a local copy."""
    return WorkerSingleton(
        spark,
        DocumentEncoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        specials_as_text,
    )
