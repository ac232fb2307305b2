"""Test publishing and verifying rankings. All malformed lines are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from linkloom.jobs import handover, text_ranking
from linkloom.sources import deliveries
from linkloom.sources.deliveries import Delivery
from linkloom.sources.folders import rename_path, write_text_file
from tests.support import (
    to_multiset,
    collect_by_id,
    read_output_lines,
    physical_plan,
    write_files,
)
from tests.test_jobs import fail


def count_file_contents(directory):
    """Count the non-hidden files under a directory by content, regardless of filename."""
    return Counter(
        file.read_bytes() for file in directory.rglob("[!.]*") if file.is_file()
    )


def commit(delivery, text, names):
    """Commit a minimal run with one file containing `text` in each named directory."""
    with delivery.draft() as draft:
        for name in names:
            write_text_file(delivery.spark, f"{draft.folder(name)}/part-0", text)
        delivery.commit(
            draft, dict(zip(names, names)), [{"name": name} for name in names]
        )


def read_published_files(delivery):
    """Return each published output's text, asserting that the manifest lists exactly those."""
    output_dir = Path(delivery.path("")).parent
    published = {
        file.parent.name[4:]: file.read_text()
        for file in output_dir.glob("run_?/part-0")
    }
    lines = Path(delivery.path(deliveries.MANIFEST)).read_text().splitlines()
    assert sorted(published) == [json.loads(line)["name"] for line in lines]
    return published


@contextmanager
def stopping_at(number, when=lambda target: True):
    """Fail the `number`-th rename whose target matches `when`, and expect the block to raise."""
    call_counter = count(1)

    def failing_rename(spark, source, target):
        (fail if when(target) and next(call_counter) == number else rename_path)(
            spark, source, target
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(deliveries, "rename_path", failing_rename)
        yield


def test_rerun_replaces_published_paths_and_retains_previous_run(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", ["A B", "B A", "B C", "D"])
    prefix = f"{tmp_path}/out/run"
    handover.publish_ranking_run(spark, input_dir, prefix, iterations=1)
    expected = [("_cleaning_1", 3, 3, None, None), ("_total", 2, None, 2.0, 1.0)]
    expected += [(f"_cleaning_{k}", 2, 2, None, None) for k in range(2, 11)]
    expected += [(f"_result_{k}", 2, 2, 2.0, 1.0) for k in (0, 1)]
    assert to_multiset(handover.read_manifest(spark, prefix)) == Counter(expected)
    assert to_multiset(spark.read.parquet(f"{prefix}_quarantine")) == Counter(
        [("D", "one_field")]
    )
    assert len(list(tmp_path.glob("out/run*"))) == len(expected) + 3
    first_run_contents = count_file_contents(tmp_path / "out")

    handover.publish_ranking_run(
        spark, write_files(tmp_path / "next", ["E E"]), prefix, 0
    )
    assert (
        read_output_lines(f"{prefix}_total") == ["1.0\tE"]
        and not Path(f"{prefix}_result_1").exists()
    )
    assert handover.read_manifest(spark, prefix).count() == len(expected) - 1
    assert first_run_contents < count_file_contents(tmp_path / "out")

    handover.restore_ranking_run(spark, prefix)
    assert to_multiset(handover.read_manifest(spark, prefix)) == Counter(expected)
    assert read_output_lines(f"{prefix}_total") == ["1.0\tA", "1.0\tB"]


@pytest.mark.parametrize("ranks_again", [False, True])
def test_retry_completes_partially_published_run(spark, tmp_path, ranks_again):
    input_dir = write_files(tmp_path / "in", ["A A"])
    prefix = f"{tmp_path}/out/run"
    with stopping_at(3, when=lambda target: target.startswith(f"{prefix}_cleaning")):
        handover.publish_ranking_run(spark, input_dir, prefix, iterations=0)
    assert not Path(f"{prefix}_manifest.jsonl").exists()
    if ranks_again:
        handover.publish_ranking_run(spark, input_dir, prefix, iterations=0)
    else:
        handover.finish_ranking_run(spark, prefix)
    manifest = handover.read_manifest(spark, prefix).collect()
    assert [len(read_output_lines(prefix + row.suffix)) for row in manifest] == [1] * 12


@pytest.mark.parametrize("failing", range(1, 8))
def test_cutover_can_resume_or_roll_back_after_any_rename_failure(
    spark, tmp_path, failing
):
    delivery = Delivery(spark, f"{tmp_path}/[a]*/run")
    commit(delivery, "old", "abc")
    delivery.finish()
    commit(delivery, "new", "ad")
    assert read_published_files(delivery) == dict.fromkeys("abc", "old")
    with stopping_at(failing):
        delivery.finish()
    assert Path(delivery.path(deliveries.MANIFEST)).exists() == (failing == 1)
    delivery.finish()
    assert read_published_files(delivery) == dict.fromkeys("ad", "new")
    (old_run, new_run), snapshot = delivery.runs(), count_file_contents(tmp_path)
    with stopping_at(failing):
        delivery.restore(old_run)
    delivery.restore(new_run)
    assert read_published_files(delivery) == dict.fromkeys(
        "ad", "new"
    ) and snapshot < count_file_contents(tmp_path)


@pytest.mark.parametrize(
    "foreign", ["run_total/notes.txt", "run_total", "run_manifest.jsonl"]
)
def test_publish_fails_fast_on_unmanaged_output_paths(spark, tmp_path, foreign):
    write_text_file(spark, f"{tmp_path}/{foreign}", "someone else's")
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        handover.publish_ranking_run(spark, "unread", f"{tmp_path}/run")
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_publish_preserves_outputs_with_longer_prefix(spark, tmp_path):
    primary = Delivery(spark, f"{tmp_path}/run")
    other = Delivery(spark, f"{tmp_path}/run_other")
    for delivery in (other, primary, primary):
        commit(delivery, "text", "a")
        delivery.finish()
    assert (
        Path(other.path("a/part-0")).exists()
        and Path(other.path(deliveries.MANIFEST)).exists()
    )


def test_restore_rejects_incomplete_or_unknown_run(spark, tmp_path):
    delivery = Delivery(spark, f"{tmp_path}/run")
    for text in ("old", "new"):
        commit(delivery, text, "ab")
        delivery.finish()
    runs = delivery.runs()
    Path(delivery.path(f"runs/{runs[0]}/b/part-0")).unlink()
    for run in (runs[0], "unknown"):
        with pytest.raises(FileNotFoundError):
            delivery.restore(run)
    assert (
        read_published_files(delivery) == dict.fromkeys("ab", "new")
        and delivery.runs() == runs
    )


def test_failed_run_leaves_no_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_ranking, "rank_history", fail)
    input_dir = write_files(tmp_path / "in", ["A A"])
    with pytest.raises(OSError, match="made-up"):
        handover.publish_ranking_run(spark, input_dir, f"{tmp_path}/out/run")
    assert not list(tmp_path.glob("out/*"))


def test_verify_ranking_detects_every_discrepancy_type(spark, tmp_path):
    state_dir = write_files(
        tmp_path / "state", ["A 7.0\tB#C", "A 1.0\tZ", "D 1.0\t", "cut"]
    )
    ranking_lines = ["0.85\tA", "0.93\tB", "0.85\tD", "0.85\tD", "1.0\tZ", "NaN\tC"]
    version = handover.verify_ranking(
        spark,
        state_dir,
        write_files(tmp_path / "ranking", ranking_lines),
        f"{tmp_path}/out",
        iterations=1,
    )
    statuses = {
        "A": "match",
        "B": "differs",
        "C": "missing",
        "D": "repeated",
        "Z": "unknown",
    }
    assert collect_by_id(version.read("findings"), "status") == statuses
    assert version.read_json("verdict") == {
        "passed": False,
        "statuses": Counter(statuses.values()),
        "largest_difference": pytest.approx(0.005),
        "invalid_lines": 2,
    }


def test_manifest_stats_are_computed_without_per_row_file_paths(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_collect = type(spark.range(0)).collect

    def collect_spy(df):
        plans.append(physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(spark.range(0)), "collect", collect_spy)
    lines_by_dir = {
        "edges/round=0": ["a\tb", "a\tb"],
        "edges/round=1": [],
        "state/iteration=0": ["a 1.0\tb#b#a", "b 2.5\t"],
        "state/iteration=1": [],
        "ranking": ["0.5\ta"],
    }
    with Delivery(spark, f"{tmp_path}/run").draft() as draft:
        for name, lines in lines_by_dir.items():
            write_files(Path(draft.folder(name)), *([line] for line in lines))
        entries = handover._build_manifest_entries(
            draft, dict(zip(lines_by_dir, "vwxyz"))
        )
    assert [tuple(entry.values()) for entry in entries] == [
        ("_v", 2, 2, None, None),
        ("_w", 0, 0, None, None),
        ("_x", 2, 3, 3.5, 2.5),
        ("_y", 0, 0, None, None),
        ("_z", 1, None, 0.5, 0.5),
    ]
    assert plans and not any("file_path" in plan for plan in plans)
