"""Vectorized word tokenization: split texts on ASCII whitespace and lowercase A to Z."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelflife.llm.batches import build_binary_array, flatten_binary_array

SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes.maketrans(
    f"\t\n\v\f\r{string.ascii_uppercase}".encode(),
    f"     {string.ascii_lowercase}".encode(),
)


class Words(NamedTuple):
    """The words of a batch of texts, stored in a flat buffer.

    Word i is ``data[bounds[i]:bounds[i + 1]]``, with one leading space. Text j has words ``firsts[j]:firsts[j + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the dictionary of distinct words."""
        encoded = build_binary_array(self.data, self.bounds).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def split_words(texts: pa.Array) -> Words:
    _, text_offsets = flatten_binary_array(texts)
    normalized = np.frombuffer(
        b" ".join([b"", *texts.to_pylist(), b""]).translate(_NORMALIZATION_TABLE),
        np.uint8,
    )
    keep_mask = normalized != SPACE
    leading_space_indices = np.flatnonzero(keep_mask[1:] & ~keep_mask[:-1])
    keep_mask[leading_space_indices] = True
    data = normalized[keep_mask]
    first_word_indices = np.searchsorted(
        leading_space_indices, text_offsets + np.arange(len(text_offsets))
    )
    return Words(
        data, np.append(np.flatnonzero(data == SPACE), len(data)), first_word_indices
    )
