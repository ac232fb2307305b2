"""Tests for the accuracy of the trained models on held-out data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from linkloom.jobs import models
from linkloom.models.roles import vertex_roles
from linkloom.models.spam import train_spam_model
from linkloom.queries.inputs import read_crawl_edges
from linkloom.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.support import to_multiset, collect_by_id, make_edges_df, frame


def test_spam_model_is_accurate_persisted_and_free_of_label_leakage(
    spark, data_dir, tmp_path
):
    edges_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("link_edges", "spam_labels")
    )
    version = models.learn_spam(edges_df, labels_df, f"{tmp_path}/model")
    scores, roles = (
        collect_by_id(version.read("scores"), name) for name in ("score", "role")
    )
    held_out_scores = defaultdict(list)
    for vertex, is_spam in collect_by_id(labels_df, "is_spam").items():
        if roles.get(vertex) == "held_out":
            held_out_scores[is_spam].append(scores[vertex])
    auc = brute_force.area_under_roc(held_out_scores[True], held_out_scores[False])
    assert auc >= 0.8
    assert version.read_json("quality")["area_under_roc"] == pytest.approx(auc)

    inference_version = models.apply_spam_model(
        edges_df, f"{tmp_path}/model", f"{tmp_path}/scores"
    )
    assert collect_by_id(inference_version.read("scores"), "score") == pytest.approx(
        scores
    )

    flipped_labels_df = labels_df.withColumn(
        "is_spam", col("is_spam") != col("fold").eqNullSafe(0)
    )
    retrained = train_spam_model(read_crawl_edges(spark, data_dir), flipped_labels_df)
    assert collect_by_id(retrained.scores, "score") == pytest.approx(scores, abs=1e-9)


def test_spam_scores_default_to_half_with_single_training_class(spark, tmp_path):
    rows = [(1, True, None), (2, False, 0), (3, None, 1), (99, False, 1)]
    edges_df = make_edges_df(spark, [(1, 2), (3, 3)])
    labels_df = frame(spark, rows, SCHEMAS["spam_labels"])
    scores_df = models.learn_spam(edges_df, labels_df, str(tmp_path)).read("scores")
    assert to_multiset(scores_df) == Counter(
        [(1, "train", 0.5), (2, "held_out", 0.5), (3, "unlabelled", 0.5)]
    )
    assert models.load_model(spark, str(tmp_path)) is None


def test_rank_model_beats_mean_baseline_and_is_persisted(spark, data_dir, tmp_path):
    edges_df, ranks_df = (
        read_table(spark, data_dir, name) for name in ("link_edges", "published_ranks")
    )
    version = models.learn_ranks(edges_df, ranks_df, f"{tmp_path}/model")
    rows = version.read("scores").join(ranks_df, "id").collect()
    mean_log_rank = np.mean([np.log(row.rank) for row in rows if row.role == "train"])
    held_out_rows = [row for row in rows if row.role == "held_out"]
    y_true, y_pred = np.log([(row.rank, row.estimate) for row in held_out_rows]).T
    rmse = np.sqrt(np.mean((y_pred - y_true) ** 2))
    assert all(row.id % 5 == 0 for row in held_out_rows)
    assert rmse <= 0.8 * np.sqrt(np.mean((mean_log_rank - y_true) ** 2))
    assert version.read_json("quality")["log_error"] == pytest.approx(rmse)

    inference_version = models.apply_rank_model(
        edges_df, f"{tmp_path}/model", f"{tmp_path}/scores"
    )
    expected = collect_by_id(version.read("scores"), "estimate")
    assert collect_by_id(inference_version.read("scores"), "estimate") == pytest.approx(
        expected
    )


def test_rank_estimates_default_to_one_without_valid_training_ranks(spark, tmp_path):
    ranks_df = frame(
        spark, [(1, -1.0), (2, float("nan")), (-5, 3.0)], SCHEMAS["published_ranks"]
    )
    version = models.learn_ranks(
        make_edges_df(spark, [(1, 2), (2, -5)]), ranks_df, str(tmp_path)
    )
    expected = [(1, "unlabelled", 1.0), (2, "unlabelled", 1.0), (-5, "held_out", 1.0)]
    assert to_multiset(version.read("scores")) == Counter(expected)


def test_vertex_roles_deduplicates_edges_and_handles_small_graphs(spark):
    roles_df = vertex_roles(make_edges_df(spark, "AB AB BA AC AA DD")).drop("cluster")
    assert to_multiset(roles_df) == Counter(
        [("A", 1, 2, 1), ("B", 1, 1, 1), ("C", 1, 0, 0)]
    )
