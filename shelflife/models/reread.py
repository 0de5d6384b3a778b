"""Predict how likely each directory is to be read again soon, to rank deletion candidates.

A logistic regression is trained on the lake as of one horizon before the split time, labeled with the reads up to
the split. It then scores the lake as of the split. No data from the split onward leaks into the predictions.
"""

import logging
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.clock import days_between, timestamp_literal, resolve_run_time
from shelflife.functions.paths import dataset_root, directory_of
from shelflife.operators.joins import lookup_join
from shelflife.operators.unions import union_by_name
from shelflife.session import (
    checkpointed,
    run_concurrently,
    new_temp_dir_uri,
    create_local_df,
    materialize_with_metric,
)
from shelflife.sinks.tables import write_table, written
from shelflife.sources.notifications import OBJECT_KEY
from shelflife.sources.snapshot import Snapshot

logger = logging.getLogger(__name__)

HORIZON = timedelta(days=28)
FEATURES = {
    "log_age": "ln(1 + age_days)",
    "log_objects": "ln(n_objects)",
    "log_own_reads": "ln(1 + n_reads)",
    "log_dataset_rate": "ln((dataset_reads + 0.5) / (dataset_objects + 5))",
    "log_relative_age": "ln((1 + age_days) / (1 + (dataset_read_age + 28) / (dataset_reads + 1)))",
    "holds_data": "double(n_bytes > 0)",
}


def _snapshot_agg_sql(as_of: datetime, horizon: timedelta, training: bool) -> str:
    """Build a SQL aggregate of a directory's contents at ``as_of`` and its reads one horizon before and after."""
    window_start, cutoff, window_end = (
        timestamp_literal(as_of + offset * horizon) for offset in (-1, 0, 1)
    )
    existed_sql = f"time_created < {cutoff}"
    return f"""struct(
        {training} AS training,
        count_if({existed_sql}) AS n_objects,
        sum(CASE WHEN {existed_sql} THEN size_bytes END) AS n_bytes,
        {days_between(f"max(CASE WHEN {existed_sql} THEN time_created END)", cutoff)} AS age_days,
        count_if(read_at >= {window_start} AND read_at < {cutoff}) AS n_reads,
        count_if(read_at >= {cutoff} AND read_at < {window_end}) > 0 AS was_read)"""


def build_directory_features(
    objects_df: DataFrame,
    reads_df: DataFrame,
    split_time: datetime,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Compute ``FEATURES`` and ``was_read`` per directory, as of the split and one horizon earlier for ``training``.

    Features cover the horizon before each cutoff, and the label covers the horizon after it.
    """
    folder_expr = F.expr(f"{directory_of('object_name')} AS folder")
    existing_objects_df = (
        objects_df.filter(f"time_created < {timestamp_literal(split_time)}")
        .select(*OBJECT_KEY, "size_bytes", "time_created")
        .distinct()
    )
    distinct_reads_df = reads_df.select(
        "read_id", "bucket_name", folder_expr, "read_at"
    ).distinct()
    training_sql = _snapshot_agg_sql(split_time - horizon, horizon, training=True)
    scoring_sql = _snapshot_agg_sql(split_time, horizon, training=False)
    dataset_sql = dataset_root("concat(bucket_name, '/', folder)")
    folder_stats_df = written(
        union_by_name(
            existing_objects_df.select(
                "bucket_name", folder_expr, "size_bytes", "time_created"
            ),
            distinct_reads_df,
        )
        .groupBy("bucket_name", "folder")
        .agg(F.expr(f"{training_sql} AS earlier"), F.expr(f"{scoring_sql} AS later"))
        .selectExpr("*", f"{dataset_sql} AS dataset")
        .selectExpr("* EXCEPT (earlier, later)", "inline(array(earlier, later))")
        .filter("n_objects > 0")
    )
    # Sum ages as whole days so the result does not depend on row order.
    dataset_stats_df = folder_stats_df.groupBy("training", "dataset").agg(
        F.expr("sum(n_objects) AS dataset_objects"),
        F.expr("sum(n_reads) AS dataset_reads"),
        F.expr("sum(n_reads * bigint(age_days)) AS dataset_read_age"),
    )
    return lookup_join(
        folder_stats_df, dataset_stats_df, ["training", "dataset"]
    ).selectExpr(
        "training",
        "bucket_name",
        "folder",
        "was_read",
        "double(was_read) AS label",
        *(f"{feature_sql} AS {name}" for name, feature_sql in FEATURES.items()),
    )


def fit(training: DataFrame, n_rows: int, n_positive: int) -> PipelineModel:
    """Fit a model that adds a ``probability`` column. With only one class, predict the smoothed positive rate."""
    if not 0 < n_positive < n_rows:
        smoothed_rate = (n_positive + 1) / (n_rows + 2)
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {smoothed_rate}D AS probability FROM __THIS__"
                )
            ]
        )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    # Iteratively reweighted least squares needs a few passes over the data, whereas a gradient method needs dozens.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-3, predictionCol="probability"
    )
    examples_df = checkpointed(
        assembler.transform(training).select("features", "label")
    )
    return PipelineModel([assembler, regression.fit(examples_df)])


def _write_evaluation(
    scored_df: DataFrame, n_rows: int, n_positive: int, output_dir: str
) -> None:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(scored_df) if 0 < n_positive < n_rows else None
    logger.info(
        "%d of %d directories were read again; area under the ROC curve: %s",
        n_positive,
        n_rows,
        auc,
    )
    schema = "n_folders bigint, n_read bigint, area_under_roc double"
    write_table(
        create_local_df(scored_df.sparkSession, [(n_rows, n_positive, auc)], schema),
        output_dir,
        "evaluation",
    )


def train_and_score_reread_model(
    objects_df: DataFrame, reads_df: DataFrame, split_time: datetime, output_dir: str
) -> DataFrame:
    """Fit and save the model, write its ``evaluation`` on the horizon after the split, and return its scores."""
    features_df, counts = materialize_with_metric(
        build_directory_features(objects_df, reads_df, split_time),
        """array(count_if(training), count_if(training AND was_read),
                 count_if(NOT training), count_if(NOT training AND was_read))""",
        written,
    )
    model = fit(features_df.filter("training"), *counts[:2])
    # Round for reproducibility: digits beyond the ninth depend on task completion order.
    scored_df = model.transform(features_df.filter("NOT training")).withColumn(
        "probability", F.round("probability", 9)
    )
    run_concurrently(
        objects_df.sparkSession,
        [
            lambda: model.save(f"{output_dir}/model"),
            lambda: _write_evaluation(scored_df, *counts[2:], output_dir),
        ],
    )
    return scored_df.select("bucket_name", "folder", "probability", "was_read")


def reread_risk_model(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every directory as of four weeks before the run, and report whether it has actually been read since.

    A low ``probability`` marks a directory as safe to delete. Also saves the fitted ``model`` and its ``evaluation``.
    """
    snapshot = Snapshot(spark, data_dir)
    split_time = resolve_run_time(run_time) - HORIZON
    return train_and_score_reread_model(
        snapshot.objects,
        snapshot.served_reads,
        split_time,
        output_dir or new_temp_dir_uri(spark, "output"),
    )
