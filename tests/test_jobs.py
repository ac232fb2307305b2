"""Tests for the on-disk output of the batch jobs. Malformed inputs are synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from linkloom import Output, read_graph_state, read_ranking
from linkloom.jobs import conversions, restartable, tables, text_ranking, upserts
from linkloom.operators import changes
from linkloom.sources.outputs import Version
from linkloom.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    timestamp_at,
    to_multiset,
    collect_by_id,
    make_edges_df,
    frame,
    read_output_lines,
    parse_edge_pairs,
    override_rows_per_task,
    write_files,
)

GRAPH = "AB AC BC CA DC CE EF"
GRAPH_LINES = ["\t".join(pair) for pair in parse_edge_pairs(GRAPH)]


def fail(*_, **__):
    raise OSError("made-up failure")


def make_change_event(change_id, src, dst, op, minute):
    return change_id, src, dst, op, timestamp_at(minute), timestamp_at(minute)


def test_rank_edge_list_writes_snapshots_for_every_stage(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", GRAPH_LINES, ["", "A x#y"])
    version = text_ranking.rank_edge_list(
        spark, input_dir, f"{tmp_path}/out", 2, 0.85, prune_rounds=3
    )
    assert to_multiset(version.read("quarantine")) == Counter(
        [("", "blank"), ("A x#y", "unsafe_id")]
    )
    for step in (1, 2, 3):
        remaining_edges = brute_force.prune(parse_edge_pairs(GRAPH), step)
        lines = read_output_lines(version.folder(f"edges/round={step}"))
        assert sorted(lines) == sorted("\t".join(pair) for pair in remaining_edges)
    for step in (0, 1, 2):
        state_df = read_graph_state(spark, version.folder(f"state/iteration={step}"))
        assert collect_by_id(state_df) == pytest.approx(
            brute_force.ranks(remaining_edges, step, 0.85)
        )
        assert collect_by_id(state_df, "links") == {
            "A": ["B", "C"],
            "B": ["C"],
            "C": ["A"],
            "D": ["C"],
        }
    ranking = [
        line.split("\t") for line in read_output_lines(version.folder("ranking"))
    ]
    assert [vertex for _, vertex in ranking] == list("DBCA")
    assert [float(rank) for rank, _ in ranking] == pytest.approx(
        [0.15, 0.575, 1.19125, 2.08375]
    )


def test_every_snapshot_contains_full_hub_adjacency_list(spark, tmp_path, as_if_large):
    links = "#".join(map(str, range(40)))
    input_dir = write_files(tmp_path / "in", [f"hub 1.0\t{links}", "0 1.0\t1"])
    version = text_ranking.resume_ranking(spark, input_dir, f"{tmp_path}/out", 3, 5)
    for iteration in (4, 5):
        lines = read_output_lines(version.folder(f"state/iteration={iteration}"))
        assert len(lines) == 41 and f"hub 0.85\t{links}" in lines


def test_standalone_stages_can_be_chained(spark, tmp_path):
    folder = write_files(tmp_path / "in", GRAPH_LINES)
    stages = [
        (text_ranking.clean_edge_list, {}, "edges/round=10"),
        (text_ranking.build_graph_state, {}, "state"),
        (text_ranking.resume_ranking, {"iterations": 1}, "state/iteration=1"),
        (
            text_ranking.resume_ranking,
            {"saved_iteration": 1, "iterations": 3},
            "state/iteration=3",
        ),
        (text_ranking.export_ranking, {}, "ranking"),
    ]
    for index, (job, options, subfolder) in enumerate(stages):
        folder = job(spark, folder, f"{tmp_path}/stage{index}", **options).folder(
            subfolder
        )
    expected = brute_force.ranks(brute_force.prune(parse_edge_pairs(GRAPH)), 3)
    assert collect_by_id(read_ranking(spark, folder)) == pytest.approx(
        expected, abs=1e-12
    )


def test_pruning_round_without_edges_writes_empty_folder(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", ["A B", "B C"])
    version = text_ranking.clean_edge_list(
        spark, input_dir, f"{tmp_path}/out", prune_rounds=2
    )
    assert [read_output_lines(version.folder(f"edges/round={n}")) for n in (1, 2)] == [
        ["A\tB"],
        [],
    ]


def test_resume_quarantines_invalid_and_superseded_lines(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", ["A 2.0\tB", "A 2.0\tB", "A 11.0\tC"], ["cut 1."] * 2
    )
    version = text_ranking.resume_ranking(spark, input_dir, f"{tmp_path}/out", 7, 8)
    assert sorted(read_output_lines(version.folder("state/iteration=8"))) == [
        "A 0.85\tB",
        "B 1.15\t",
    ]
    assert to_multiset(version.read("quarantine")) == Counter(
        [
            ("cut 1.", 2, "invalid"),
            ("A 2.0\tB", 1, "superseded"),
            ("A 11.0\tC", 1, "superseded"),
        ]
    )
    with pytest.raises(ValueError, match="does not come after"):
        text_ranking.resume_ranking(spark, input_dir, f"{tmp_path}/out", 7, 7)


@pytest.mark.parametrize(
    ("as_text", "expected"),
    [
        (False, ["8.5E-4\tc", "2.5\ta", "2.5\ta", "11.5\tb"]),
        (True, ["11.50\tb", "2.5\ta", "2.5\ta", "8.5E-4\tc"]),
    ],
)
def test_export_ranking_sorts_numerically_or_lexicographically(
    spark, tmp_path, as_text, expected
):
    lines = ["a 2.5\tb", "b 11.50\t", "c 8.5E-4\ta#b", "a 2.5\t", "d NaN\t"]
    input_dir = write_files(tmp_path / "in", lines)
    version = text_ranking.export_ranking(spark, input_dir, f"{tmp_path}/out", as_text)
    assert read_output_lines(version.folder("ranking")) == expected
    assert to_multiset(version.read("quarantine")) == Counter([("d NaN\t", "invalid")])


def test_failed_stage_aborts_job_without_publishing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_ranking, "rank_history", fail)
    with pytest.raises(OSError, match="made-up"):
        text_ranking.rank_edge_list(
            spark, write_files(tmp_path / "in", ["A A"]), f"{tmp_path}/out"
        )
    assert not list(tmp_path.glob("out/*/ranking"))
    with pytest.raises(FileNotFoundError):
        Output(spark, f"{tmp_path}/out").current()


def test_rerun_replaces_output_and_failed_strict_load_preserves_it(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    valid_dir = write_files(tmp_path / "a", ["x y"])
    malformed_dir = write_files(tmp_path / "b", ["1 2", " 3"])
    conversions.ingest_edge_list(spark, valid_dir, output_dir, strict=True)
    for _ in range(2):
        conversions.ingest_edge_list(spark, malformed_dir, output_dir)
    with pytest.raises(Exception, match="malformed edge line"):
        conversions.ingest_edge_list(spark, malformed_dir, output_dir, strict=True)
    current_version = Output(spark, output_dir).current()
    assert current_version.number == 2
    assert to_multiset(current_version.read("edges")) == Counter([("1", "2")])
    assert to_multiset(current_version.read("quarantine")) == Counter(
        [(" 3", "empty_id")]
    )


def test_edge_export_writes_plain_integers_and_quarantines_null_endpoints(
    spark, tmp_path
):
    rows = [(-7, 2**62, 0.5), (-7, 2**62, None), (1, None, 2.0)]
    version = conversions.export_edge_list(
        frame(spark, rows, SCHEMAS["link_edges"]), str(tmp_path)
    )
    assert read_output_lines(version.folder("edges")) == ["-7\t4611686018427387904"] * 2
    assert to_multiset(version.read("quarantine")) == Counter(
        [(1, None, 2.0, "null_endpoint")]
    )


def test_validation_reports_file_name_and_line_number(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", ["a b\tc"], ["1 2", "3", ""])
    report_df = conversions.validate_edge_list(
        spark, input_dir, f"{tmp_path}/out"
    ).read("report")
    rows_by_file = {Path(row.file_name).name: row[1:] for row in report_df.collect()}
    assert rows_by_file == {
        "input-000.txt": (1, 1, 0, 0, 0, 1, None, True),
        "input-001.txt": (3, 1, 1, 1, 0, 0, 2, False),
    }


def test_saved_state_excludes_unsafe_rows_from_load_and_audit(spark, tmp_path):
    state_df = frame(
        spark, [("a", 0.5, ["c", "a"]), ("b", 1.0, ["x y"])], SCHEMAS["saved_state"]
    )
    saved = conversions.save_graph_state(state_df, f"{tmp_path}/saved")
    assert collect_by_id(saved.read("quarantine"), "links") == {"b": ["x y"]}
    loaded = conversions.load_graph_state(
        spark, saved.folder("state"), f"{tmp_path}/loaded"
    )
    assert loaded.read("state").collect() == [("a", 0.5, ["c", "a"])]
    audit = conversions.audit_graph_state(
        spark, saved.folder("state"), f"{tmp_path}/audit"
    )
    assert to_multiset(audit.read("report")) == Counter([("missing_target", "c", 1)])


def test_rank_edge_table_accepts_custom_id_columns(spark, tmp_path):
    citations_df = frame(
        spark, [(1, 2), (2, 1), (3, 1), (None, 1)], "citing INT, cited INT"
    )
    version = tables.rank_edge_table(
        citations_df, str(tmp_path), "citing", "cited", iterations=1
    )
    ranking_df = version.read("ranking")
    assert ranking_df.dtypes == [
        ("position", "bigint"),
        ("id", "int"),
        ("rank", "double"),
    ]
    assert collect_by_id(ranking_df, "position") == {3: 1, 2: 2, 1: 3}
    assert to_multiset(version.read("quarantine")) == Counter(
        [(None, 1, "null_endpoint")]
    )


def test_snapshot_partitions_can_be_read_independently(spark, tmp_path):
    edges_df = make_edges_df(spark, "AB BA BC")
    pruning_version = tables.snapshot_pruning(
        edges_df, f"{tmp_path}/pruning", prune_rounds=1
    )
    assert to_multiset(
        spark.read.parquet(pruning_version.folder("history/round=1"))
    ) == Counter(parse_edge_pairs("AB BA"))
    ranks_version = tables.snapshot_ranks(edges_df, f"{tmp_path}/ranks", iterations=1)
    first_iteration_df = spark.read.parquet(ranks_version.folder("history/iteration=1"))
    assert collect_by_id(first_iteration_df) == pytest.approx(
        {"A": 0.925, "B": 1.0, "C": 0.925}
    )


def test_backfill_runs_in_batches_and_partitions_by_week(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "WEEKS_PER_LOOP", 1)
    rows = [
        make_change_event(1, 2, 3, "add", 0),
        make_change_event(2, 1, 2, "remove", 7 * 24 * 60),
    ]
    changes_df = frame(spark, rows, SCHEMAS["link_changes"])
    version = tables.backfill_weekly_ranks(
        make_edges_df(spark, [(1, 2)]), changes_df, str(tmp_path), 2
    )
    for week, pairs in {
        date(2025, 3, 3): [(1, 2), (2, 3)],
        date(2025, 3, 10): [(2, 3)],
    }.items():
        ranks_df = spark.read.parquet(version.folder(f"series/week_start={week}"))
        assert collect_by_id(ranks_df) == pytest.approx(brute_force.ranks(pairs, 2))


def test_weekly_ranks_on_large_graph_avoid_per_edge_rows(spark, scans):
    unchanged_edges = (
        [(n, n % 4) for n in range(4, 30)] + [(0, 5)] * 300 + [(0, 6), (1, 1)]
    )
    rows = [
        make_change_event(1, 2, 50, "add", 0),
        make_change_event(2, 40, 2, "remove", 7 * 24 * 60),
    ]
    changes_df = frame(spark, rows, SCHEMAS["link_changes"])
    with override_rows_per_task(spark, 250):
        weekly_ranks_df = changes.compute_weekly_ranks(
            make_edges_df(spark, [*unchanged_edges, (40, 2)]), changes_df, 3
        )
    for week, extra_edges in {
        "2025-03-03": [(40, 2), (2, 50)],
        "2025-03-10": [(2, 50)],
    }.items():
        ranks = collect_by_id(weekly_ranks_df.filter(f"week_start = '{week}'"))
        assert ranks == pytest.approx(
            brute_force.ranks(unchanged_edges + extra_edges, 3), rel=1e-12
        )
    assert not scans


def test_merge_is_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    initial_df = frame(
        spark, [(1, 2, 0.5), (1, 2, 2.0), (3, 4, 1.0)], SCHEMAS["link_edges"]
    )
    rows = [
        make_change_event(1, 1, 2, "add", 0),
        make_change_event(2, 3, 4, "remove", 0),
        make_change_event(3, 5, 6, "add", 0),
    ]
    changes_df = frame(
        spark, [*rows, make_change_event(4, 7, 8, "touch", 0)], SCHEMAS["link_changes"]
    )
    expected = Counter([(1, 2, 0.5), (1, 2, 2.0), (5, 6, None)])
    for seed_df in (initial_df, None):
        version = upserts.merge_link_changes(changes_df, str(tmp_path), seed_df)
        assert to_multiset(version.read("edges")) == expected
        assert [row.change_id for row in version.read("quarantine").collect()] == [4]
    monkeypatch.setattr(upserts, "apply_changes", fail)
    with pytest.raises(OSError, match="made-up"):
        upserts.merge_link_changes(changes_df, str(tmp_path))
    assert to_multiset(Output(spark, str(tmp_path)).current().read("edges")) == expected


def test_repeated_upsert_preserves_ranks_and_does_not_affect_open_readers(
    spark, tmp_path
):
    edges_df = make_edges_df(spark, [(1, 1), (2, 1)])
    initial_df = frame(spark, [(1, 9.0), (7, None)], SCHEMAS["published_ranks"])
    first_df, second_df = (
        upserts.upsert_published_ranks(
            edges_df, str(tmp_path), initial_df, iterations=1
        ).read("ranking")
        for _ in range(2)
    )
    assert (
        collect_by_id(first_df)
        == collect_by_id(second_df)
        == {1: 1.15, 2: 0.85, 7: None}
    )
    assert collect_by_id(first_df, "action") == {1: "updated", 2: "inserted", 7: "kept"}


def test_graph_state_refresh_is_idempotent(spark, tmp_path):
    initial_df = frame(
        spark, [("a", 2.0, ["z"]), ("b", None, ["y", "x"])], SCHEMAS["saved_state"]
    )
    lines_df = frame(spark, [("a c",), ("a b",), ("oops",)], "line STRING")
    for _ in range(2):
        version = upserts.refresh_graph_state(lines_df, str(tmp_path), initial_df)
        state_rows = sorted(version.read("state").drop("action").collect())
        assert state_rows == [
            ("a", 2.0, ["b", "c"]),
            ("b", 1.0, ["x", "y"]),
            ("c", 1.0, []),
        ]
        assert to_multiset(version.read("quarantine")) == Counter(
            [("oops", "one_field")]
        )


def test_restart_skips_completed_stages_and_ignores_partial_snapshot(
    spark, tmp_path, monkeypatch
):
    edges_df = make_edges_df(spark, GRAPH)
    output_dir = str(tmp_path)
    original_write = Version.write
    write_calls = []

    def run_job(table=edges_df, damping=0.85):
        return restartable.rank_restartably(
            table, output_dir, iterations=4, damping=damping
        )

    def write_and_fail_once(version, name, rows):
        write_calls.append((name, version.number))
        if write_calls[-1] == ("ranks", 3) and write_calls.count(("ranks", 3)) == 1:
            original_write(version, name, rows.limit(1))
            fail()
        original_write(version, name, rows)

    monkeypatch.setattr(Version, "write", write_and_fail_once)
    with pytest.raises(OSError, match="made-up"):
        run_job()
    for overrides in ({"damping": 0.5}, {"table": make_edges_df(spark, "AA")}):
        with pytest.raises(ValueError, match="belongs to a run"):
            run_job(**overrides)
    num_prior_writes = len(write_calls)
    final_version = run_job()
    assert run_job() == final_version
    assert write_calls[num_prior_writes:] == [
        ("ranks", 3),
        ("ranks", 4),
        ("ranking", 0),
    ]
    assert final_version.read_json("run")["resumed_from"] == 2
    expected = brute_force.ranks(brute_force.prune(parse_edge_pairs(GRAPH)), 4, 0.85)
    assert collect_by_id(final_version.read("ranking")) == pytest.approx(
        expected, abs=1e-12
    )


def test_paused_run_does_not_publish_ranking(spark, tmp_path):
    edges_df = make_edges_df(spark, "AA")
    output_dir = str(tmp_path)
    assert (
        restartable.rank_restartably(edges_df, output_dir, iterations=2, stop_after=1)
        is None
    )
    assert Output(spark, output_dir).latest() is None
    assert Output(spark, f"{output_dir}/snapshots").current().number == 1
