"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage consumes the output of the previous one. All but the last preserve the ``documents`` schema.
See each operator for how it handles nulls, duplicate rows and empty tables; extra columns pass through unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm import exact_dedup, quality, queries, secret_scan, simhash
from shelflife.llm.corpus import read_table
from shelflife.llm.secret_examples import starter_findings
from shelflife.session import build_session, new_temp_dir_uri
from shelflife.sinks.tables import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and their trusted subset, then drop those it rejects."""
    features = queries.build_quality_features(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, quality.fit_quality_model(features))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and documents that differ only in whitespace, keeping the first of each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash cluster (four-word shingles, linked at Hamming distance <= 4)."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped, and null text stays null."""
    forest = secret_scan.train_forest(starter_findings(spark))
    redacted = secret_scan.redact_secrets(docs, forest, F.col("source"))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a packing plan that assigns each document chunk a position in a 1,024-token sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each to ``output_dir`` (default: a shared temp directory)."""
    output_dir = output_dir or new_temp_dir_uri(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


def write_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Build token id sequences from a completed run and write them to the ``sequences`` table for training."""
    docs, plan = (spark.read.parquet(f"{output_dir}/{name}") for name, _ in STAGES[-2:])
    return write_table(
        queries.build_sequences_from_plan(docs, plan), output_dir, "sequences"
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="a folder in which each stage is written as a new table"
    )
    parser.add_argument(
        "--plan-only",
        action="store_true",
        help="place the documents, but write no token ids",
    )
    options = parser.parse_args()
    spark = build_session()
    packing_plan = run(spark, options.data_dir, options.output_dir)
    if not options.plan_only:
        write_sequences(spark, options.output_dir)
    totals = packing_plan.selectExpr(
        "count_if(piece = 0)", "coalesce(sum(length), 0)", "count_if(offset = 0)"
    ).first()
    print("{} documents with {} tokens in {} sequences".format(*totals))


if __name__ == "__main__":
    main()
