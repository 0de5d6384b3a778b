"""Shared helpers for loading operator input and filtering documents by operator results."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflife.operators.joins import Lookup


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes and any extra columns, dropping rows with a null id."""
    return docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit(""))
        .cast("binary")
        .alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate matching documents in the given fold. Fold assignment depends only on ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all columns of the documents marked ``kept`` in ``decisions``, which has one row per input row.

    Rows that share an id are deduplicated, keeping the one whose text sorts first. Texts are shuffled only if the set
    of ids to drop is measured as too large to broadcast.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged = Lookup(decisions_by_id.filter("NOT kept OR rows > 1").drop("rows"))
    flagged_ids = F.broadcast(flagged.frame) if flagged.fits else flagged.frame
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    filtered_docs = keyed_docs.join(flagged_ids, "doc_id", "left_anti")
    if not flagged.frame.filter("kept").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        duplicates = keyed_docs.join(
            flagged_ids.filter("kept"), "doc_id", "left_semi"
        ).withColumn("place", row_number)
        filtered_docs = filtered_docs.union(
            duplicates.filter("place = 1").drop("place")
        )
    return filtered_docs.select("row.*")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)
