"""Writers for result tables. They only create new paths and never overwrite or delete existing ones."""

import uuid

from pyspark.sql import DataFrame

from shelflife import files
from shelflife.session import new_temp_dir_uri


def write_table(frame: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a new Parquet table to ``output_dir/name`` and read it back.

    Without an ``output_dir``, the table is written to a new directory under the checkpoint directory.
    """
    spark = frame.sparkSession
    path = f"{output_dir or new_temp_dir_uri(spark, 'output')}/{name}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def written(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the checkpoint directory. Unlike a checkpoint, it has size statistics."""
    return write_table(
        frame, new_temp_dir_uri(frame.sparkSession, "intermediate"), "rows"
    )


def commit_once(
    frame: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> bool:
    """Write a Parquet table unless an earlier attempt committed it, and return whether this call wrote it.

    The table is written to a staging directory that readers ignore and then renamed, so the commit is atomic.
    """
    spark = frame.sparkSession
    if files.exists(spark, path):
        return False
    staging_path = f"{path.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    frame.write.partitionBy(*partition_by).parquet(staging_path)
    files.rename(spark, staging_path, path)
    return True


def write_once(frame: DataFrame, path: str) -> DataFrame:
    """Commit a table idempotently and read it back. After a restart, this returns the originally committed data."""
    commit_once(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
