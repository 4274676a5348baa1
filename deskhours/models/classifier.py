"""Train, save and evaluate a binary classifier with MLlib."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhours.sources import folders

_MAX_ITERATIONS = 10_000


def train(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_dir: str
) -> None:
    """Fit a logistic regression to a boolean label and save it in ``model_dir``.

    If either class is missing, the saved model scores every row with the smoothed positive rate.
    The iteration count and convergence status are written to ``training.json``.
    """
    examples = examples.select(
        *feature_cols, F.col(label_col).cast("double").alias("outcome")
    )
    num_rows, num_positives = examples.agg(
        F.count("*"), F.count_if(F.col("outcome") == 1)
    ).first()
    if 0 < num_positives < num_rows:
        stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            LogisticRegression(labelCol="outcome", regParam=0.01, tol=1e-4).setMaxIter(
                _MAX_ITERATIONS
            ),
        ]
    else:
        positive_rate = (num_positives + 1) / (num_rows + 2)
        stages = [
            SQLTransformer(
                statement=f"SELECT *, DOUBLE({positive_rate}) AS score FROM __THIS__"
            )
        ]
    model = Pipeline(stages=stages).fit(examples)
    model.write().overwrite().save(f"{model_dir}/model")
    iterations = (
        model.stages[-1].summary.totalIterations if 0 < num_positives < num_rows else 0
    )
    training_summary = {"passes": iterations, "converged": iterations < _MAX_ITERATIONS}
    folders.write_note(
        examples.sparkSession, f"{model_dir}/training.json", training_summary
    )


def with_score(df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``score``, the positive-class probability from the model saved in ``model_dir``."""
    scored = PipelineModel.load(f"{model_dir}/model").transform(df)
    if "probability" in scored.columns:
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select(*df.columns, "score")


def write_evaluation_metrics(
    scored: DataFrame, label_col: str, model_dir: str
) -> dict[str, Any]:
    """Evaluate scores on rows the model has not seen, and write the result to ``quality.json``."""
    scores_and_labels = scored.select(
        "score", F.col(label_col).cast("double").alias("outcome")
    )
    error = F.col("score") - F.col("outcome")
    summary = scores_and_labels.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("outcome") == 1).alias("positives"),
        F.avg(error * error).alias("mean_squared_error"),
    )
    metrics = {**summary.first().asDict(), "area_under_roc": None}
    if 0 < metrics["positives"] < metrics["rows"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="outcome"
        )
        metrics["area_under_roc"] = evaluator.evaluate(scores_and_labels)
    folders.write_note(scored.sparkSession, f"{model_dir}/quality.json", metrics)
    return metrics
