"""Language-model scoring: the probability of a text, marginalized over all its segmentations into subword pieces.

A text is modelled as its lowercased words, each prefixed with a space, followed by an end token. No piece spans two
words, so a text's lattice is the concatenation of its word lattices, and each distinct word needs one forward pass.
Words seen in training have an additional whole-word path.
"""

import math
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.llm.batches import (
    Batches,
    WorkerSingleton,
    map_text_batches,
    split_batches_by_size,
)
from shelflife.llm.corpus import select_texts
from shelflife.llm.piece_training import (
    MAX_SPAN_LENGTH,
    SPANS_PER_BATCH,
    PieceIndex,
    forward_backward,
    train_scores,
)
from shelflife.llm.spread import get_shuffle_partitions
from shelflife.llm.vocabulary import Vocabulary
from shelflife.llm.words import split_words
from shelflife.session import materialize_with_metric
from shelflife.sinks.tables import written

# Words are never empty, so this sentinel cannot collide with one.
END_MARKER = b""
# Limits on the number and byte length of the frequent words to broadcast. All other words are looked up with a join.
MAX_BROADCAST_WORDS = 400_000
MAX_BROADCAST_WORD_BYTES = 48
MAX_BUFFERED_COUNTS = 1_000_000
# Absolute discounting: the amount subtracted from each distinct training word's count and given to the subword paths.
DISCOUNT = 0.75
# Metrics that each token occurrence contributes to its document's totals.
TOKEN_METRICS = ("known", "log_count", "log_marginal")


def log_marginal(vocabulary: Vocabulary, text: str) -> float:
    """Return the natural log of the total probability of all segmentations, using the log-space forward algorithm."""
    log_alpha, active_prefixes = 0.0, []
    for character in text:
        arcs = [
            (start_score, children[character])
            for start_score, children in active_prefixes
            if character in children
        ]
        arcs.append(
            (
                log_alpha,
                vocabulary.trie.get(character) or vocabulary.fallback(character),
            )
        )
        path_scores = [start_score + node.score for start_score, node in arcs]
        max_score = max(path_scores)
        log_alpha = max_score + math.log(
            sum([math.exp(score - max_score) for score in path_scores])
        )
        active_prefixes = [(start_score, node.onward) for start_score, node in arcs]
    return log_alpha


class _LatticeScorer:
    """Computes :func:`log_marginal` for many words, batching short words and scoring long ones individually."""

    def __init__(self, model: bytes, scores: np.ndarray):
        self._vocabulary = Vocabulary(model, scores)
        self._index = PieceIndex(self._vocabulary.pieces)
        self._scores = np.append(scores, self._vocabulary.unknown_score)

    def log_marginals(self, words: list[str]) -> np.ndarray:
        log_probs = np.array(
            [
                (
                    log_marginal(self._vocabulary, word)
                    if len(word) > MAX_SPAN_LENGTH
                    else 0.0
                )
                for word in words
            ]
        )
        short_indices = [
            i for i, word in enumerate(words) if 0 < len(word) <= MAX_SPAN_LENGTH
        ]
        for start in range(0, len(short_indices), SPANS_PER_BATCH):
            batch_indices = short_indices[start : start + SPANS_PER_BATCH]
            log_probs[batch_indices] = forward_backward(
                self._index, self._scores, [words[i] for i in batch_indices]
            )[0]
        return log_probs


def _compute_partial_counts(batches: Batches) -> Batches:
    """Yield partial training counts for every token in a partition. Held-out occurrences count as zero."""

    def merge_counts(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            sums.select(["word", "count_sum"])
            .rename_columns(["word", "count"])
            .to_batches(1 << 16)
        )

    buffer: list[pa.Table] = []
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"])
        word_ids, distinct_words = words.numbered()
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            word_ids[np.repeat(is_train, words.counts)], minlength=len(distinct_words)
        )
        buffer += [
            pa.table({"word": distinct_words, "count": counts}),
            pa.table({"word": [END_MARKER], "count": [is_train.sum()]}),
        ]
        if (
            sum(map(len, buffer)) > MAX_BUFFERED_COUNTS
            or sum(table.nbytes for table in buffer) > 32 * MAX_BUFFERED_COUNTS
        ):
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _aggregate_token_counts(docs: DataFrame) -> DataFrame:
    """Return each distinct token in the corpus with its training ``count``."""
    partial_counts = docs.select("text", "held_out").mapInArrow(
        _compute_partial_counts, "word binary, count long"
    )
    partitioned = partial_counts.repartition(
        get_shuffle_partitions(docs.sparkSession), "word"
    )
    return partitioned.groupBy("word").agg(F.sum("count").alias("count"))


def _build_lexicon(
    counts: DataFrame, model_path: str, n_words: int, n_distinct: int
) -> DataFrame:
    """Add the ``TOKEN_METRICS`` columns (logs in base 10), given the total and distinct training word counts.

    Pieces are needed to model unseen words, so they are trained on each distinct word once, regardless of frequency.
    """
    model = Path(model_path).read_bytes()
    scores = train_scores(counts.filter("count > 0"), Vocabulary(model))
    scorer = WorkerSingleton(counts.sparkSession, _LatticeScorer, model, scores)

    def add_log_marginals(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "word"):
            subword_log_probs = scorer.get().log_marginals(
                [word.decode(errors="replace") for word in batch["word"].to_pylist()]
            )
            log_weights = subword_log_probs + math.log(DISCOUNT * n_distinct + 1)
            train_counts = batch["count"].to_numpy()
            log_weights[train_counts > 0] = np.logaddexp(
                log_weights[train_counts > 0],
                np.log(train_counts[train_counts > 0] - DISCOUNT),
            )
            yield batch.append_column(
                "log_marginal",
                pa.array((log_weights - math.log(n_words + 1)) / math.log(10)),
            )

    return counts.mapInArrow(
        add_log_marginals, "word binary, count long, log_marginal double"
    ).withColumns(
        {
            "known": (F.col("count") > 0).cast("double"),
            "log_count": F.log10(F.col("count") + 1),
        }
    )


class _FrequentWordScorer:
    """Sums the metrics of each text's frequent words and emits the remaining words for a later join."""

    def __init__(self, table: pa.Table):
        self._places = {
            word: index for index, word in enumerate(table["word"].to_pylist(), 1)
        }
        self._measures = {
            name: np.concatenate([[0.0], table[name].to_numpy()])
            for name in TOKEN_METRICS
        }

    def tally(self, batch: pa.RecordBatch) -> dict:
        """Return one row of metric sums per text, then one row per (text, rare word) with its count in ``times``."""
        words = split_words(batch["text"])
        n_docs = batch.num_rows
        word_ids, distinct_words = words.numbered()
        doc_indices = words.owners
        lookup_indices = np.array(
            [self._places.get(word, 0) for word in distinct_words.to_pylist()], np.int64
        )[word_ids]
        rare_pairs, rare_counts = np.unique(
            word_ids[lookup_indices == 0] * n_docs + doc_indices[lookup_indices == 0],
            return_counts=True,
        )
        rare_word_ids, rare_doc_indices = np.divmod(rare_pairs, n_docs)
        keys = batch.drop_columns("text").take(
            np.concatenate([np.arange(n_docs), rare_doc_indices])
        )
        sums = {
            name: np.bincount(doc_indices, values[lookup_indices], len(keys))
            for name, values in self._measures.items()
        }
        return dict(zip(keys.schema.names, keys.columns)) | {
            "word": pa.concat_arrays(
                [pa.nulls(n_docs, pa.binary()), distinct_words.take(rare_word_ids)]
            ),
            "times": np.concatenate([words.counts, rare_counts]),
            **{name: values.astype(float) for name, values in sums.items()},
        }


def _collect_frequent_words(lexicon: DataFrame, max_words: int) -> pa.Table:
    """Collect the words in the highest frequency buckets that fit ``max_words``. A histogram avoids a global sort."""
    words = lexicon.filter(F.length("word").between(1, MAX_BROADCAST_WORD_BYTES))
    frequency_bucket = F.floor(32 * F.col("log_count"))
    histogram = sorted(words.groupBy(frequency_bucket).count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            bucket
            for (bucket, _), total in zip(histogram, cumulative_counts)
            if total > max_words
        ),
        -1,
    )
    return (
        words.filter(frequency_bucket > cutoff).select("word", *TOKEN_METRICS).toArrow()
    )


def _aggregate_document_metrics(
    docs: DataFrame, lexicon: DataFrame, max_broadcast_words: int
) -> DataFrame:
    """Return the word count (``words``) and summed ``TOKEN_METRICS`` for each distinct row."""
    scorer = WorkerSingleton(
        docs.sparkSession,
        _FrequentWordScorer,
        _collect_frequent_words(lexicon, max_broadcast_words),
    )
    partial_metrics = map_text_batches(
        docs.withColumn("version", F.xxhash64("text")),
        lambda batch: scorer.get().tally(batch),
        "doc_id long, held_out boolean, version long, word binary, times long, "
        + ", ".join(f"{name} double" for name in TOKEN_METRICS),
    )
    # Rows with a null word never match. Salt them by doc_id so they don't all land in one partition.
    salted = partial_metrics.withColumn("salt", F.expr("if(word IS NULL, doc_id, 0)"))
    word_metrics = lexicon.select(
        "word",
        F.expr("least(count, 0)").alias("salt"),
        F.struct(*TOKEN_METRICS).alias("each"),
    )
    copy_count_expr = "count_if(word IS NULL)"
    return (
        salted.join(word_metrics, ["word", "salt"], "left")
        .groupBy("doc_id", "held_out", "version")
        .agg(
            F.expr("max(times) FILTER (WHERE word IS NULL)").alias("words"),
            *(
                F.expr(
                    f"sum(coalesce(times * each.{name}, {name})) / {copy_count_expr}"
                ).alias(name)
                for name in TOKEN_METRICS
            ),
        )
    )


def score_documents(
    docs: DataFrame,
    model_path: str,
    held_out: Column | None = None,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return each text's log10 probability under the subword lattice (``score``) and a word model (``base_score``).

    Pieces come from the SentencePiece model. Documents that are not ``held_out`` are used to estimate the piece,
    whole-word and end-of-text probabilities, and the counts of the word model. The word model uses add-one smoothing
    and maps all unknown words to a single extra token, whereas the lattice scores them by their subword pieces.
    Also returns ``n_tokens`` (words plus the end token), how many of those occur in training (``n_known``), and the
    training token count (``train_tokens``).

    A null or empty text consists of just the end token. Duplicate rows each count in training but produce a single
    output row. ``max_broadcast_words`` affects performance only, never the result.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = select_texts(docs, held_out=is_held_out)
    totals_expr = "struct(sum(count) AS tokens, count_if(count > 0) AS kinds, sum(if(word = X'', count, 0)) AS ends)"
    counts, totals = materialize_with_metric(
        _aggregate_token_counts(texts), totals_expr, written
    )
    train_tokens, vocab_size, eos_count = (value or 0 for value in totals)
    lexicon = written(
        _build_lexicon(
            counts,
            model_path,
            train_tokens - eos_count,
            vocab_size - int(eos_count > 0),
        )
    )
    eos_prob = (eos_count + 1) / (train_tokens + 2)
    word_count = F.col("words")
    return _aggregate_document_metrics(texts, lexicon, max_broadcast_words).select(
        "doc_id",
        "held_out",
        (word_count + 1).alias("n_tokens"),
        (F.round("known").cast("long") + int(eos_count > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_count")
            + math.log10(eos_count + 1)
            - (word_count + 1) * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        (
            F.col("log_marginal")
            + word_count * math.log10(1 - eos_prob)
            + math.log10(eos_prob)
        ).alias("score"),
    )
