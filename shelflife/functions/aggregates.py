"""Aggregate expressions shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def object_totals() -> list[Column]:
    """Return the ``n_objects`` and ``n_bytes`` aggregates. Assumes one row per object in each group."""
    return [F.expr("count(*) AS n_objects"), F.expr("sum(size_bytes) AS n_bytes")]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name and defaulting to 0 when a group has no non-null values."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]
