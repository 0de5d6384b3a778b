"""Queries that run each operator with its production settings on a full table from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm import (
    exact_dedup,
    lattice,
    line_dedup,
    multi_index,
    packing,
    quality,
    secret_scan,
    simhash,
    viterbi,
)
from shelflife.llm.corpus import in_fold, read_table, resolve_tokenizer_path

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
NUM_NEIGHBOURS = 5
QUERY_ID_MODULUS = 50


def _in_quality_holdout() -> Column:
    return in_fold(1, 3)


def build_quality_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Extract features, marking documents labelled good and not held out as trusted. No other labels are used."""
    return quality.extract_document_features(
        docs, labels.filter((F.col("quality") == 1) & ~_in_quality_holdout())
    )


def _pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return packing.tokenize_and_split(
        docs,
        resolve_tokenizer_path(BYTE_VOCABULARY_FILE, tokenizer_dir),
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the position of each piece in the packed sequences, with a checksum of its token ids."""
    return packing.plan_pieces(
        _pieces(docs, tokenizer_dir), SEQUENCE_LENGTH, packing.compute_shard_count(docs)
    )


def build_sequences_from_plan(
    docs: DataFrame, plan: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble the token ids of each sequence, given the :func:`build_packing_plan` output for the same documents."""
    return packing.assemble_sequences(
        packing.attach_token_ids(plan, _pieces(docs, tokenizer_dir))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest by cosine similarity to each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return multi_index.MultiIndex(vectors, NUM_NEIGHBOURS).search(
        vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text after whitespace normalization."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's probability under the subword lattice and a word model, holding out one seventh."""
    docs = read_table(spark, data_dir, "documents")
    return lattice.score_documents(
        docs,
        resolve_tokenizer_path(PIECE_VOCABULARY_FILE, tokenizer_dir),
        held_out=in_fold(2, 7),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents")
    return viterbi.encode_documents(
        docs, resolve_tokenizer_path(PIECE_VOCABULARY_FILE, tokenizer_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 4)."""
    clustered_df = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return clustered_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, holding out the labels of one third of the documents."""
    features_df = build_quality_features(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    scored_df = quality.score_features(
        features_df, quality.fit_quality_model(features_df)
    )
    return scored_df.select(
        "doc_id", _in_quality_holdout().alias("held_out"), "score", "predicted"
    )


def without_copied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that appear in an earlier document."""
    return line_dedup.deduplicate_lines(read_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece when packed into sequences of 1,024 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)
