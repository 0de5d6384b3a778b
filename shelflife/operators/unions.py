"""Set operations on DataFrames that match columns by name."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def except_distinct(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``other``, using null-safe equality.

    ``DataFrame.subtract`` joins first, which sends all duplicates of a row to one task, and then shuffles again. This
    uses a single aggregation, so duplicates are combined before the only shuffle.
    """
    return (
        union_by_name(df, other.selectExpr(*df.columns, "true AS _held"))
        .groupBy(*df.columns)
        .agg(F.expr("max(_held) AS _held"))
        .filter("_held IS NULL")
        .drop("_held")
    )
