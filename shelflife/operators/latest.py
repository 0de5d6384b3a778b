"""Deduplicate to the latest record per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``; nulls count as earliest.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols + order_cols]
    return (
        df.groupBy(*key_cols)
        .agg(F.max(F.struct(*order_cols, *value_cols)).alias("_latest"))
        .select(
            *(name if name in key_cols else f"_latest.{name}" for name in df.columns)
        )
    )
