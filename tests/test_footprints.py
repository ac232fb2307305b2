"""Test operators' disk usage and per-task data size, and that reducing them preserves results."""

import random
import re
import time
from collections import Counter
from math import log1p
from statistics import fmean

import pytest

from linkloom.models import features, spam
from linkloom.operators import (
    audits,
    graph,
    shards,
    sites,
)
from linkloom.plans import loops, scratch
from linkloom.session import scoped_settings
from linkloom.sources.tables import stream_folder
from linkloom.streaming import links
from tests import brute_force
from tests.support import (
    timestamp_at,
    to_multiset,
    collect_by_id,
    make_edges_df,
    frame,
    physical_plan,
    write_table,
)


def spy_on(monkeypatch, target, name, capture):
    """Patch a function and return a list that records `capture(*args)` for each call."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(capture(*args))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def scoped_rows_per_task(spark, rows):
    return scoped_settings(spark, {loops.ROWS_PER_TASK_SETTING: str(rows)})


def make_cycle_edges(spark, size):
    return spark.range(size).selectExpr("id AS src", f"(id + 1) % {size} AS dst")


def make_graph_with_hub(size):
    rng = random.Random(size)
    pairs = [(rng.randrange(size), rng.randrange(size)) for _ in range(size // 2)]
    return pairs + [(0, n) for n in range(size)]


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return set(
        re.findall(r"shuffle_\w+\.data", disk_manager.getAllFiles().mkString(" "))
    )


def poll_new_shuffle_files(spark, baseline_files):
    """Return leftover new shuffle files, polling because executors delete them asynchronously."""
    deadline = time.monotonic() + 10
    while (
        remaining := list_shuffle_files(spark) - baseline_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return remaining


def test_scratch_save_cleans_up_shuffle_files(spark):
    baseline_files = list_shuffle_files(spark)
    saved_df = scratch.save(graph.vertices(make_cycle_edges(spark, 100)))
    assert not poll_new_shuffle_files(spark, baseline_files)
    assert saved_df.count() == 100


def test_loop_state_cleans_up_shuffle_files(spark):
    baseline_files = list_shuffle_files(spark)
    with loops.loop_partitions(spark, 100):
        vertices_df = graph.vertices(make_cycle_edges(spark, 100))
        state = loops.LoopState(vertices_df)
    assert not poll_new_shuffle_files(spark, baseline_files)
    assert state.frame.count() == 100


def test_only_reassigned_vertices_send_updates_and_shards_match_full_recount(
    spark, monkeypatch
):
    edges_df = make_edges_df(spark, make_graph_with_hub(90) + [(99, 99)])
    options = {"shards": 3, "min_gain": 0.05}
    sender_counts = spy_on(
        monkeypatch, loops.LinkIndex, "follow", lambda _, df: df.count()
    )
    incremental_result = to_multiset(shards.assign_shards(edges_df, **options))
    assert sender_counts[0] == 91 and 0 < max(sender_counts[1:]) < 30
    monkeypatch.setattr(shards, "MAX_TALLIES", 0)
    assert to_multiset(shards.assign_shards(edges_df, **options)) == incremental_result


def shuffle_tasks(rows):
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def test_profile_partitions_scale_with_edge_count(spark, monkeypatch):
    partition_counts = spy_on(monkeypatch, audits, "save", shuffle_tasks)
    with scoped_rows_per_task(spark, 100):
        for size in (80, 160):
            assert (
                audits.profile_edge_table(make_cycle_edges(spark, size))
                .first()
                .distinct_edges
                == size
            )
    assert partition_counts == [8, 16]


def test_degree_partitions_scale_with_edge_count(spark):
    with scoped_rows_per_task(spark, 200):
        degrees_df = graph.compute_distinct_degrees(make_cycle_edges(spark, 240))
    assert len(degrees_df.inputFiles()) == 12
    assert to_multiset(degrees_df) == Counter((n, 1, 1, 1, 1) for n in range(240))


def test_features_are_averaged_from_counts_propagated_as_integers(
    spark, as_if_large, monkeypatch
):
    pairs = make_graph_with_hub(40)
    schemas = spy_on(
        monkeypatch, loops.LinkIndex, "follow", lambda _, df: dict(df.dtypes)
    )
    actual = collect_by_id(
        features.vertex_features(make_edges_df(spark, pairs)), "sources_log_out_links"
    )
    distinct_edges = {(src, dst) for src, dst in pairs if src != dst}
    successors = brute_force.targets(distinct_edges)
    predecessors = brute_force.sources(distinct_edges)
    expected = {
        v: fmean([log1p(len(successors[u])) for u in predecessors[v]] or [0])
        for v in range(40)
    }
    assert actual == pytest.approx(expected) and set(schemas[0].values()) == {"bigint"}


def test_features_are_written_once_and_not_shuffled_for_label_join(
    spark, as_if_large, monkeypatch
):
    labels_df = frame(
        spark, [(1, True, 1), (2, False, 0)], "id BIGINT, is_spam BOOLEAN, fold INT"
    )
    plans = spy_on(
        monkeypatch, scratch, "_write_table", lambda df, *_: physical_plan(df)
    )
    roles = collect_by_id(
        spam.train_spam_model(make_cycle_edges(spark, 3), labels_df).scores, "role"
    )
    assert roles == {0: "unlabelled", 1: "train", 2: "held_out"}
    (features_plan,) = (plan for plan in plans if "log_inflow" in plan)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#.*ENSURE_REQUIREMENTS", features_plan
    )
    assert sorted(shuffle_keys) == ["dst", "id"], "the second inflows and the verdicts"


def test_site_rank_balance_does_not_materialize_per_edge_rows(
    spark, as_if_large, monkeypatch
):
    edges_df = make_edges_df(
        spark, [(1, 2)] * 20 + [(1, 3)] * 10 + [(1, 4)] * 10 + [(4, 3)]
    )
    vertex_sites_df = frame(
        spark, [(1, "a"), (2, "a"), (3, "b"), (4, None)], "id BIGINT, site STRING"
    )
    ranks_df = frame(spark, [(1, 10.0)], "id BIGINT, rank DOUBLE")
    row_counts = spy_on(monkeypatch, sites, "save", lambda df: df.count())
    balance_df = sites.site_rank_balance(edges_df, ranks_df, vertex_sites_df)
    assert to_multiset(balance_df) == Counter(
        [("a", 5.0, 5.0, 0.0), ("b", 0.0, 0.0, 3.5)]
    )
    assert max(row_counts) == 2


def test_streaming_merge_partitions_scale_with_edge_count(spark, tmp_path, monkeypatch):
    write_table(
        tmp_path / "in/0.parquet",
        "link_changes",
        [(1, 0, 80, "add", timestamp_at(0), timestamp_at(0))],
    )
    partition_counts = spy_on(monkeypatch, links, "save", shuffle_tasks)
    output_dir = f"{tmp_path}/out"
    with scoped_rows_per_task(spark, 100):
        changes_df = stream_folder(spark, f"{tmp_path}/in", "link_changes")
        links.refresh_ranks(
            changes_df, make_cycle_edges(spark, 80), output_dir, iterations=1
        ).awaitTermination()
    expected = dict.fromkeys(range(80), 1.0) | {1: 0.925, 80: 0.925}
    assert collect_by_id(
        links.read_refreshed_ranks(spark, output_dir)
    ) == pytest.approx(expected)
    assert partition_counts == [8]


def test_link_counts_partitions_scale_with_edge_count(spark):
    with scoped_rows_per_task(spark, 200):
        counts_df = features.link_counts(make_cycle_edges(spark, 240))
    assert len(counts_df.inputFiles()) == 12
    assert to_multiset(counts_df) == Counter((n, 1, 1, 0) for n in range(240))
