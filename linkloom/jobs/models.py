"""Jobs that train vertex models and score other graphs with saved models.

Training writes the `scores` table, a `quality` JSON file with holdout metrics, and the `model`.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.publishing import admit, job_output
from linkloom.models.features import vertex_features
from linkloom.models.rank_estimates import estimate_ranks, train_rank_model
from linkloom.models.spam import score_spam, train_spam_model
from linkloom.models.training import Trained
from linkloom.operators.graph import screen_edges
from linkloom.sources.outputs import Output, Version


def learn_spam(table: DataFrame, verdicts: DataFrame, output: str) -> Version:
    """Train a link spam model from an edge table and manual labels."""
    with job_output(table.sparkSession, output) as version:
        _save_model(
            train_spam_model(admit(screen_edges(table), version), verdicts), version
        )
    return version


def learn_ranks(table: DataFrame, ranks: DataFrame, output: str) -> Version:
    """Train a model to predict published ranks from an edge table."""
    with job_output(table.sparkSession, output) as version:
        _save_model(
            train_rank_model(admit(screen_edges(table), version), ranks), version
        )
    return version


def apply_spam_model(table: DataFrame, trained: str, output: str) -> Version:
    """Score an edge table's vertices with a model from `learn_spam` and write `scores`."""
    model = load_model(table.sparkSession, trained)
    with job_output(table.sparkSession, output) as version:
        features = vertex_features(admit(screen_edges(table), version))
        version.write("scores", score_spam(model, features).select("id", "score"))
    return version


def apply_rank_model(table: DataFrame, trained: str, output: str) -> Version:
    """Predict an edge table's vertex ranks with a model from `learn_ranks` and write `scores`."""
    model = load_model(table.sparkSession, trained)
    with job_output(table.sparkSession, output) as version:
        features = vertex_features(admit(screen_edges(table), version))
        version.write(
            "scores", estimate_ranks(model, features).select("id", "estimate")
        )
    return version


def load_model(spark: SparkSession, trained: str) -> PipelineModel | None:
    """Load a training job's current model, or return None if it had no usable training data."""
    version = Output(spark, trained).current()
    if not version.read_json("quality")["trained"]:
        return None
    return PipelineModel.load(version.folder("model"))


def _save_model(trained: Trained, version: Version) -> None:
    version.write("scores", trained.scores)
    version.write_json(
        "quality", {"trained": trained.model is not None, **trained.quality}
    )
    if trained.model is not None:
        trained.model.save(version.folder("model"))
