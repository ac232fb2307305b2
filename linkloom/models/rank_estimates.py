"""Predict the published rank of unranked vertices from their local link structure."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, ln, sqrt

from linkloom.functions.values import INITIAL_RANK
from linkloom.models.features import build_feature_assembler, vertex_features
from linkloom.models.training import Trained
from linkloom.operators.rank_reports import filter_finite_ranks

# Log-rank predictions are clamped to this magnitude so that exp() gives a finite, positive double.
MAX_LOG_RANK = 700


def train_rank_model(
    edges: DataFrame, ranks: DataFrame, held_out_every: int = 5
) -> Trained:
    """Fit a regression on the log of the positive `ranks` and estimate the rank of every vertex.

    Predictions have `id`, `role` and `estimate`. Ids must be integers. Those divisible by
    `held_out_every` are held out to measure the RMSE of the log rank, both for the model and for a
    baseline that always predicts the training mean.
    """
    labels = (
        filter_finite_ranks(ranks)
        .filter("rank > 0")
        .selectExpr("id", "ln(rank) AS label", f"id % {held_out_every} = 0 AS held_out")
    )
    features = vertex_features(edges, labels)
    training = features.filter("role = 'train'")
    mean_label = training.agg(avg("label")).first()[0]
    model = None
    if mean_label is not None:
        regression = LinearRegression(solver="normal", regParam=1e-4)
        model = Pipeline(stages=[build_feature_assembler(), regression]).fit(training)
    predictions = estimate_ranks(model, features)
    label = col("label")
    metrics = predictions.filter("role = 'held_out'").agg(
        count("*").alias("held_out"),
        sqrt(avg((ln("estimate") - label) ** 2)).alias("log_error"),
        sqrt(avg(((mean_label or 0.0) - label) ** 2)).alias("baseline_log_error"),
    )
    return Trained(
        model, predictions.select("id", "role", "estimate"), metrics.first().asDict()
    )


def estimate_ranks(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add a finite, positive rank `estimate` to the output of `vertex_features`."""
    if model is None:
        return features.withColumn("estimate", lit(INITIAL_RANK))
    estimate = (
        f"exp(greatest(-{MAX_LOG_RANK}, least({MAX_LOG_RANK}, prediction))) AS estimate"
    )
    return model.transform(features).select(*features.columns, expr(estimate))
