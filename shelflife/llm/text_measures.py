"""Language-independent text features: character class ratios, word statistics and repetition."""

import string

import numpy as np
import pyarrow as pa

from shelflife.llm.batches import flatten_binary_array
from shelflife.llm.words import Words, split_words

# Byte classes to count. Lowercase letters and non-ASCII characters are not counted.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "quotes": "\"'()-",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "controls": "".join(
        chr(code) for code in range(32) if chr(code) not in string.whitespace
    ),
}
WORD_FEATURES = (
    "log_words",
    "brevity",
    "log_word_size",
    "one_byte_words",
    "short_words",
    "repeated_words",
    "top_word",
    "repeated_pairs",
)
TEXT_FEATURES = (*BYTE_CLASSES, *WORD_FEATURES)
SHORT_WORD_BYTES = 3

_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(BYTE_CLASSES.values(), 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)


def _count_byte_classes(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary_array(texts)
    class_ids = _BYTE_TO_CLASS.take(data)
    positions = np.flatnonzero(class_ids)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
    )
    counts = np.bincount(
        text_indices * len(BYTE_CLASSES) + class_ids[positions] - 1,
        minlength=len(texts) * len(BYTE_CLASSES),
    )
    return counts.reshape(len(texts), -1)


def _count_repeats(
    text_indices: np.ndarray, item_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's repeats (occurrences after the first), both in total and for its most frequent item."""
    keys, counts = np.unique(item_ids * n_texts + text_indices, return_counts=True)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys % n_texts, counts - 1)
    return np.bincount(keys % n_texts, counts - 1, n_texts), max_repeats


def _extract_word_features(words: Words, word_bytes: np.ndarray) -> list[np.ndarray]:
    word_ids, vocab = words.numbered()
    text_indices = words.owners
    n_texts = len(words.counts)
    word_lengths = np.diff(words.bounds) - 1
    same_text = text_indices[1:] == text_indices[:-1]
    repeated_bigrams, _ = _count_repeats(
        text_indices[1:][same_text],
        (word_ids[:-1] * len(vocab) + word_ids[1:])[same_text],
        n_texts,
    )
    feature_counts = [
        np.bincount(text_indices[word_lengths == 1], minlength=n_texts),
        np.bincount(
            text_indices[(word_lengths > 1) & (word_lengths <= SHORT_WORD_BYTES)],
            minlength=n_texts,
        ),
        *_count_repeats(text_indices, word_ids, n_texts),
        repeated_bigrams,
    ]
    n_words = np.maximum(words.counts, 1)
    return [
        np.log1p(words.counts),
        n_words**-0.5,
        np.log1p(word_bytes / n_words),
        *(count / n_words for count in feature_counts),
    ]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``TEXT_FEATURES`` per text.

    Byte class ratios are relative to the total bytes in words, and word ratios are relative to the word count.
    """
    words = split_words(texts)
    word_bytes = np.diff(words.bounds[words.firsts]) - words.counts
    byte_ratios = _count_byte_classes(texts) / np.maximum(word_bytes, 1)[:, None]
    return np.column_stack(
        [byte_ratios, *_extract_word_features(words, word_bytes)]
    ).astype(np.float32)
