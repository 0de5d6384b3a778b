"""Partitioning and salting helpers that distribute rows evenly across tasks, even with skewed keys."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.session import materialize_with_metric
from shelflife.sinks.tables import written

# Keys with fewer rows than this do not benefit from salting.
MIN_ROWS_PER_SALT = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame as a table in the shared directory and return it with its row count."""
    return materialize_with_metric(df, "count(*)", written)


def repartition_by_shard(df: DataFrame, n_shards: int, *sort_cols) -> DataFrame:
    """Repartition into one sorted partition per ``shard`` value, which ranges from 0 to ``n_shards`` - 1."""
    return df.repartitionById(
        n_shards, F.col("shard").cast("int")
    ).sortWithinPartitions("shard", *sort_cols)


def add_salt_columns(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    n_rows: int,
    spread_by: str = "doc_id",
) -> tuple[DataFrame, DataFrame]:
    """Assign a ``salt`` to each row of ``df``, and replicate each lookup row for every salt of its key.

    ``n_rows`` is the row count of ``df``, and the lookup's ``copies`` column is the row count per key. A hot key,
    one that would fill more than half a partition, is split across as many salts as it needs. There are at most two
    hot keys per partition, which bounds the size of the broadcast.
    """
    rows_per_salt = max(
        MIN_ROWS_PER_SALT,
        math.ceil(n_rows / get_shuffle_partitions(df.sparkSession) / 2),
    )
    n_salts = F.ceil(F.col("copies") / rows_per_salt)
    hot_keys = (
        lookup.filter(F.col("copies") > rows_per_salt)
        .select(*join_keys, n_salts.alias("salts"))
        .distinct()
    )
    salt = F.pmod(F.xxhash64(spread_by), F.coalesce("salts", F.lit(1)))
    salted_df = (
        df.join(F.broadcast(hot_keys), join_keys, "left")
        .withColumn("salt", salt)
        .drop("salts")
    )
    return salted_df, lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    n_rows: int,
    how: str = "inner",
    spread_by: str = "doc_id",
) -> DataFrame:
    """Join ``df`` to a lookup table, salting hot keys with :func:`add_salt_columns`."""
    left, right = add_salt_columns(df, lookup, join_keys, n_rows, spread_by)
    return left.join(right, [*join_keys, "salt"], how).drop("salt")
