"""Score vertices for link spam with a classifier trained on human labels."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from linkloom.models.features import build_feature_assembler, vertex_features
from linkloom.models.training import Trained, check_converged, logistic_regression

NEUTRAL_SCORE = 0.5


def train_spam_model(
    edges: DataFrame, spam_labels: DataFrame, held_out_fold: int = 0
) -> Trained:
    """Train on `spam_labels` (`id`, `is_spam`, `fold`) and give each `id` a `role` and `score`.

    Labels in `held_out_fold` are used only to measure the area under the ROC curve.
    """
    labels = spam_labels.selectExpr(
        "id", "double(is_spam) AS label", f"fold = {held_out_fold} AS held_out"
    )
    features = vertex_features(edges, labels)
    count_rows = features.groupBy("role", "label").count().collect()
    class_counts = {(role, label): count for role, label, count in count_rows}

    def has_both_classes(role: str) -> bool:
        return (role, 0.0) in class_counts and (role, 1.0) in class_counts

    model = None
    if has_both_classes("train"):
        stages = [build_feature_assembler(), logistic_regression(penalty=0.001)]
        model = Pipeline(stages=stages).fit(features.filter("role = 'train'"))
        check_converged("spam model", model.stages[-1].summary.numIterations)
    scored = score_spam(model, features)
    metrics = {
        "held_out_spam": class_counts.get(("held_out", 1.0), 0),
        "held_out_honest": class_counts.get(("held_out", 0.0), 0),
        "area_under_roc": None,
    }
    if has_both_classes("held_out"):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        metrics["area_under_roc"] = evaluator.evaluate(
            scored.filter("role = 'held_out'")
        )
    return Trained(model, scored.select("id", "role", "score"), metrics)


def score_spam(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add a `score` from 0 to 1 to the output of `vertex_features`. Higher means likelier spam."""
    if model is None:
        return features.withColumn("score", lit(NEUTRAL_SCORE))
    return model.transform(features).selectExpr(
        *features.columns, "prediction AS score"
    )
