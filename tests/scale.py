"""Helpers for exercising large-scale code paths with small inputs."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and treat any key with more than a few rows as a hot key.

    Adaptive query execution is also disabled because it would coalesce the small partitions created by salting.
    """
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        with patch("shelflife.operators.joins.ROWS_PER_SALT", 7):
            yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
