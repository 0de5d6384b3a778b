"""Shared tokenizer vocabulary fixtures and Hypothesis settings."""

from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from sentencepiece import sentencepiece_model_pb2

from shelflife.llm.corpus import resolve_tokenizer_path
from shelflife.llm.queries import BYTE_VOCABULARY_FILE, PIECE_VOCABULARY_FILE
from shelflife.llm.vocabulary import Vocabulary

# Generate deterministic examples, and disable timing checks so that load from Spark cannot make tests flaky.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def byte_model() -> str:
    return resolve_tokenizer_path(BYTE_VOCABULARY_FILE)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return resolve_tokenizer_path(PIECE_VOCABULARY_FILE)


@pytest.fixture(scope="session")
def vocabulary(piece_model) -> Vocabulary:
    return Vocabulary(Path(piece_model).read_bytes())


@pytest.fixture
def unigram_model(piece_model, vocabulary):
    """Return a unigram model with the same pieces and scores, so SentencePiece runs its own Viterbi search."""
    model = sentencepiece_model_pb2.ModelProto.FromString(
        Path(piece_model).read_bytes()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score
    return model
