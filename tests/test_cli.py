"""Test the command-line interface."""

from collections import Counter

import pytest

from linkloom import cli
from linkloom.streaming.crawl import read_dangling
from tests.support import (
    to_multiset,
    collect_by_id,
    read_output_lines,
    write_files,
    write_table,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return run_command


def test_job_prints_current_version_directory(run, tmp_path):
    input_dir = write_files(tmp_path / "in", ["a b", "b a", "c a"])
    version_dir = run(
        "rank-edge-list",
        input_dir,
        tmp_path / "out",
        "--iterations",
        1,
        "--damping",
        0.5,
    )
    assert read_output_lines(f"{version_dir}/ranking") == ["0.5\tc", "1.0\tb", "1.5\ta"]
    assert run("current", tmp_path / "out") == version_dir


def test_job_reads_table_from_path(spark, run, tmp_path):
    write_table(tmp_path / "in/0.parquet", "link_edges", [(1, 1, 1.0), (1, 2, 1.0)])
    version_dir = run(
        "rank-edge-table", tmp_path / "in", tmp_path / "out", "--prune-rounds", "all"
    )
    assert collect_by_id(spark.read.parquet(f"{version_dir}/ranking")) == {1: 1.0}


def test_stream_processes_available_input(spark, run, tmp_path):
    write_table(tmp_path / "in/0.parquet", "link_edges", [(1, 2, 1.0)])
    run("track-dangling", tmp_path / "in", tmp_path / "out")
    assert to_multiset(read_dangling(spark, f"{tmp_path}/out")) == Counter([(2, 1)])


def test_runs_query_by_name(spark, run, data_dir, tmp_path):
    version_dir = run("query", "graph_profile", data_dir, tmp_path)
    assert spark.read.parquet(f"{version_dir}/result").count() == 1


@pytest.mark.parametrize(
    "command", [*cli.JOBS, *cli.STREAMS], ids=lambda command: command.__name__
)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert command.__doc__.split()[0] in capsys.readouterr().out
