"""Per-document token counts for flat, unindexed files of token ids with a separator after each document.

Files are read in parallel blocks, so a few large files still parallelize well. Each block is scanned for separators
independently. A prefix scan over two summary values per block then finds where each block's first document starts.
"""

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflife.files import normalize_uri
from shelflife.llm.batches import Batches, iter_rows
from shelflife.llm.spread import get_shuffle_partitions
from shelflife.sinks.tables import written
from shelflife.sources.listing import open_uri

BLOCK_TOKENS = 1 << 22
# The prefix scan has two levels: within each group ("stretch") of this many blocks, then across groups.
BLOCKS_PER_STRETCH = 4096


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and ``length`` in bytes of the matching files in a directory."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup="true"
    )
    return reader.load(directory).select("path", "length")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or unescaped URI to an Arrow filesystem and the path within it."""
    return open_uri(f"file://{path}" if path.startswith("/") else normalize_uri(path))


def _blocks(files: DataFrame, id_bytes: int, block_tokens: int) -> DataFrame:
    """Split files into blocks, returning ``path``, ``block``, ``first`` (token offset), ``size`` and ``is_last``."""
    length_error = F.raise_error(
        F.concat("path", F.lit(f" does not hold a whole number of {id_bytes}-byte ids"))
    )
    n_tokens = F.when(
        F.col("length") % id_bytes == 0, F.expr(f"length div {id_bytes}")
    ).otherwise(length_error)
    return (
        files.filter("path IS NOT NULL AND length > 0")
        .groupBy("path")
        .agg(F.max(n_tokens).alias("tokens"))
        .selectExpr(
            "path",
            "tokens",
            f"explode(sequence(0, (tokens - 1) div {block_tokens})) AS block",
        )
        .withColumn("first", F.col("block") * block_tokens)
        .withColumn(
            "size", F.least(F.col("tokens") - F.col("first"), F.lit(block_tokens))
        )
        .selectExpr(
            "path", "block", "first", "size", "first + size = tokens AS is_last"
        )
    )


def _find_document_ends(
    blocks: DataFrame, separator: int, id_type: np.dtype
) -> DataFrame:
    """Return the exclusive end offsets, in tokens from the start of the file, of the documents ending in each block."""

    def scan_blocks(batches: Batches) -> Batches:
        for path, block, offset, size, is_last in iter_rows(
            batches, "path", "block", "first", "size", "is_last"
        ):
            fs, fs_path = resolve_filesystem(path)
            with fs.open_input_file(fs_path) as file:
                ids = np.frombuffer(
                    file.read_at(size * id_type.itemsize, offset * id_type.itemsize),
                    id_type,
                    size,
                )
            ends = offset + 1 + np.flatnonzero(ids == separator)
            is_truncated = is_last and bool(ids[-1] != separator)
            ends = np.append(ends, offset + size) if is_truncated else ends
            yield pa.record_batch(
                {
                    "path": [path],
                    "block": [block],
                    "ends": [ends],
                    "cut_off": [is_truncated],
                }
            )

    repartitioned_df = blocks.repartition(
        get_shuffle_partitions(blocks.sparkSession), "path", "block"
    )
    return repartitioned_df.mapInArrow(
        scan_blocks, "path string, block long, ends array<long>, cut_off boolean"
    )


def _prefix_scan(block_stats: DataFrame) -> DataFrame:
    """For each block, return the count (``before``) and last end offset (``carry``) of its file's earlier documents."""

    def add_prefix_aggregates(
        df: DataFrame, partition_cols: list[str], order_col: str, prefix: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                f"{prefix}_before": F.coalesce(
                    F.sum("documents").over(window), F.lit(0)
                ),
                f"{prefix}_carry": F.coalesce(F.max("last_end").over(window), F.lit(0)),
            }
        ).drop("documents", "last_end")

    group_keys = ["path", "stretch"]
    blocks = block_stats.selectExpr(
        "path",
        "block",
        f"block div {BLOCKS_PER_STRETCH} AS stretch",
        "documents",
        "last_end",
    )
    totals = blocks.groupBy(*group_keys).agg(
        F.sum("documents").alias("documents"), F.max("last_end").alias("last_end")
    )
    return (
        add_prefix_aggregates(blocks, group_keys, "block", "near")
        .join(add_prefix_aggregates(totals, ["path"], "stretch", "far"), group_keys)
        .selectExpr(
            "path",
            "block",
            "far_before + near_before AS before",
            "greatest(far_carry, near_carry) AS carry",
        )
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in the files given by ``path`` and ``length``. ``id_type`` is a NumPy dtype.

    Returns one row per document: ``path``, its zero-based ``ordinal`` in the file, its ``start`` offset in tokens,
    ``n_tokens`` excluding the separator, and whether it is ``terminated`` by one. Consecutive separators produce an
    empty document, and tokens after a file's last separator form an unterminated document. Empty files and rows with
    a null path or length are skipped, and duplicate paths are read once. A file whose length is not a multiple of
    the id size raises an error.
    """
    dtype = np.dtype(id_type)
    ends = _find_document_ends(
        _blocks(files, dtype.itemsize, block_tokens), separator, dtype
    ).filter("size(ends) > 0")
    block_stats = written(
        ends.selectExpr("*", "size(ends) AS documents", "array_max(ends) AS last_end")
    )
    spans_expr = "arrays_zip(slice(array_prepend(ends, carry), 1, documents), ends)"
    return (
        block_stats.join(_prefix_scan(block_stats), ["path", "block"])
        .selectExpr(
            "path",
            "before",
            "cut_off",
            "documents",
            f"posexplode({spans_expr}) AS (place, span)",
        )
        .withColumn("terminated", F.expr("NOT (cut_off AND place = documents - 1)"))
        .selectExpr(
            "path",
            "before + place AS ordinal",
            "span.`0` AS start",
            "span.ends - span.`0` - int(terminated) AS n_tokens",
            "terminated",
        )
    )
