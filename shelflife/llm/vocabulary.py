"""Load the pieces and scores of an existing SentencePiece model as a unigram vocabulary."""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

# The symbol that represents a space in a model file.
SPACE_MARK = "▁"
# An unknown character scores this much below the least likely piece, as in SentencePiece's own unigram encoder.
UNKNOWN_PENALTY = 10.0
# The shift in the Zipf-Mandelbrot law p ~ 1 / (rank + shift), at its usual value for natural language.
RANK_SHIFT = 2.7


class Step(NamedTuple):
    """A trie transition on one character: the ids and score of any piece ending here, and the child transitions."""

    ids: tuple[int, ...]
    score: float
    onward: dict[str, "Step"]


def _log_probabilities(model) -> np.ndarray:
    """Return the log probability of each piece.

    Unigram scores are returned unchanged. BPE scores only rank the pieces, so probabilities are estimated with
    Zipf's law. BPE ids follow merge order, which is descending frequency. Byte pieces are ranked last.
    """
    if model.trainer_spec.model_type == model.trainer_spec.UNIGRAM:
        return np.array([piece.score for piece in model.pieces])
    is_normal = np.array([piece.type == piece.NORMAL for piece in model.pieces])
    weights = 1 / (
        np.where(is_normal, np.cumsum(is_normal), len(is_normal)) + RANK_SHIFT
    )
    return np.log(weights / weights.sum())


class Vocabulary:
    """A trie of pieces with natural-log probabilities and byte fallback for out-of-vocabulary characters.

    If given, ``scores`` (one per id) overrides the model's scores.
    """

    def __init__(self, model_bytes: bytes, scores: np.ndarray | None = None):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(
                "models that attach white space to the end of pieces are not supported"
            )
        normalizer_spec = model.normalizer_spec
        self.adds_space = normalizer_spec.add_dummy_prefix
        self._rewrites = (
            bool(normalizer_spec.precompiled_charsmap)
            or normalizer_spec.remove_extra_whitespaces
        )
        self._processor = SentencePieceProcessor(model_proto=model_bytes)
        self.scores = _log_probabilities(model) if scores is None else scores
        self.pieces: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surface_forms = []
        for piece_id, piece in enumerate(model.pieces):
            if piece.type in (piece.NORMAL, piece.USER_DEFINED):
                self.pieces[text := piece.piece.replace(SPACE_MARK, " ")] = piece_id
                surface_forms.append(text.encode())
            elif piece.type == piece.BYTE:
                self._byte_ids[byte := int(piece.piece.strip("<>"), 16)] = piece_id
                surface_forms.append(bytes([byte]))
            else:
                surface_forms.append(
                    model.trainer_spec.unk_surface.encode()
                    if piece.type == piece.UNKNOWN
                    else b""
                )
        self.spellings = pa.array(surface_forms, pa.large_binary())
        self.unknown_id = self._processor.unk_id()
        self.unknown_score = (
            float(self.scores[list(self.pieces.values())].min()) - UNKNOWN_PENALTY
        )
        self.trie = self._build_trie()

    def _build_trie(self) -> dict[str, Step]:
        trie: dict[str, Step] = {}
        for text, piece_id in sorted(self.pieces.items()):
            node = trie
            for character in text[:-1]:
                if character not in node:
                    node[character] = (
                        self.fallback(character)
                        if node is trie
                        else Step((), -math.inf, {})
                    )
                node = node[character].onward
            node[text[-1]] = Step((piece_id,), float(self.scores[piece_id]), {})
        return trie

    def fallback(self, character: str) -> Step:
        """Return the step for an out-of-vocabulary character: its byte ids, or the unknown id if the model has none."""
        ids = (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self.unknown_id]
        )
        return Step(tuple(ids), self.unknown_score, {})

    def normalised(self, text: bytes) -> bytes:
        """Apply the model's normalization rules, adding a leading space if the model requires one."""
        if self._rewrites:
            return (
                self._processor.normalize(text.decode(errors="replace"))
                .replace(SPACE_MARK, " ")
                .encode()
            )
        return b" " + text if text and self.adds_space else text

    def parting_pairs(self) -> np.ndarray:
        """Return a mask of the byte pairs that are safe to split, indexed by ``256 * first + second``.

        A pair is safe if its bytes belong to different characters and are never adjacent within a piece.
        """
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for first, second in {
            pair for text in self.pieces for pair in pairwise(text.encode())
        }:
            can_split[first, second] = False
        return can_split.ravel()
