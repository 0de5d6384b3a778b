"""Spark session setup and the shared checkpoint directory that lets intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflife import files

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Object names compress about 10x, so even one megabyte of them is worth splitting across tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, this type has statistics for predicate pushdown, and other tools read it as UTC.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The jobs have many short stages. These three settings keep planning and codegen overhead from dominating.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_REQUESTS = 8


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    return (
        SparkSession.builder.appName("shelflife")
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelflife-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_dir_uri(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused directory URI under the checkpoint directory."""
    return files.qualify_path(
        spark, f"{get_checkpoint_dir(spark)}/shelflife/{prefix}-{uuid.uuid4().hex}"
    )


def checkpointed(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metric(
    frame: DataFrame, agg_expr: str, save: Callable = checkpointed
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame, by default as a checkpoint, and evaluate a SQL aggregate over it in the same pass."""
    observation = Observation()
    materialized = save(frame.observe(observation, F.expr(agg_expr).alias("value")))
    return materialized, observation.get["value"]


def _to_aware_datetime(value: Any) -> Any:
    """Convert a datetime to UTC. Collected rows hold naive local times, which Arrow would misinterpret as UTC."""
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size and whether it is empty."""
    struct_type = StructType.fromDDL(schema)
    records = [
        dict(zip(struct_type.names, map(_to_aware_datetime, row), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, calls: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions or catalog requests concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(call)) for call in calls
        ]
        return [future.result() for future in futures]
