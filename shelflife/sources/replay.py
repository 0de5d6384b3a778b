"""Replay a stored table through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelflife import files
from shelflife.session import new_temp_dir_uri


def replay_as_stream(
    df: DataFrame,
    writer_factory: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Split the rows into batches and move them one at a time into the streaming job's input directory.

    For each batch, the query resumes from its checkpoint, processes all available data and stops, as it would under
    a scheduler. Row order is not guaranteed.
    """
    spark = df.sparkSession
    temp_dir = new_temp_dir_uri(spark, "replay")
    batched_df = df.withColumn(
        "delivery", F.monotonically_increasing_id() % num_batches
    )
    batched_df.write.partitionBy("delivery").parquet(f"{temp_dir}/waiting")
    files.create_directory(spark, f"{temp_dir}/inbox")
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(f"{temp_dir}/inbox")
    )
    writer = writer_factory(stream_df).trigger(availableNow=True)
    for batch_index in range(num_batches):
        if files.exists(spark, f"{temp_dir}/waiting/delivery={batch_index}"):
            files.rename(
                spark,
                f"{temp_dir}/waiting/delivery={batch_index}",
                f"{temp_dir}/inbox/{batch_index}",
            )
            writer.start().awaitTermination()
