"""Builders for small test corpora. All texts are synthetic, and many are edge cases."""

import random
import re
import string
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.session import create_local_df

SYLLABLES = (
    "an",
    "ble",
    "ed",
    "er",
    "ha",
    "ing",
    "ly",
    "on",
    "re",
    "st",
    "th",
    "tion",
    "é",
    "ße",
    "ño",
)
STOP_WORDS = ("the", "of", "and", "a", "to", "in", "is", "it")
# Intermediate and output column names used by the operators. Input columns with these names must not affect results.
CONFLICTING_COLUMNS = (
    "blocks",
    "candidates",
    "component_id",
    "content",
    "copies",
    "digest",
    "fingerprint",
    "found",
    "gaps",
    "held_out",
    "ids",
    "keep_id",
    "kept",
    "length",
    "offset",
    "path",
    "piece",
    "place",
    "row",
    "salt",
    "score",
    "sequence_id",
    "shard",
    "trusted",
    "version",
    "word",
)


def generate_text(seed: int, n_words: int, words_per_line: int = 25) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    parts, starts_sentence = [], True
    for position in range(1, n_words + 1):
        is_stop_word = rng.random() < 0.35
        word = (
            rng.choice(STOP_WORDS)
            if is_stop_word
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        ends_sentence = rng.random() < 0.1 or position % words_per_line == 0
        parts += [
            word.capitalize() if starts_sentence else word,
            "." * ends_sentence,
            " " if position % words_per_line else "\n",
        ]
        starts_sentence = ends_sentence
    return "".join(parts).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "Two  words\n",
    "two\twords ",
    "It's 3.14,  isn't it?\n\n  (Yes.)\r\nNo\n b   c  d  e\x85 f\x1cg \n",
    "ÉCOLE École école 漢字 😀 ▁mark \x00 �",
    "a  <|endoftext|> b<|endoftext|>\n<s> 's ''s",
    "x" * 5_000,
    "same " * 300,
    generate_text(1, 60),
    generate_text(1, 60),
    generate_text(2, 30_000),
]
# The edge-case documents with a non-null ID, including one duplicate row.
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS, -2), (2, "one")]


def make_documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` plus a row with a null ID, with ``CONFLICTING_COLUMNS`` added as null columns."""
    docs_df = make_documents(spark, [*EDGE_CASE_ROWS, (None, "one")])
    return docs_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit(None).cast("string"))
    )


def words_of(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))
