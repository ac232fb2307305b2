"""Test reading and writing the three line-based text formats. The malformed lines are synthetic."""

import re
import sys
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

import linkloom
from linkloom.session import scoped_settings
from linkloom.sources.edge_lists import parse_edge_lines
from linkloom.sources.text import read_numbered_lines
from tests.support import (
    to_multiset,
    collect_by_id,
    make_edges_df,
    frame,
    read_output_lines,
    write_files,
)

STATE_SCHEMA = "id STRING, rank DOUBLE, links ARRAY<STRING>"
WELL_FORMED_LINES = {
    "1\t2": ("1", "2"),
    "2 3": ("2", "3"),
    "3 1 9.5": ("3", "1"),
    "007 7 ": ("007", "7"),
    "New York\tBoston": ("New York", "Boston"),
    "# From\tTo": ("# From", "To"),
    "x a#b": ("x", "a#b"),
    "a\u00a0b \U0001f600": ("a\u00a0b", "\U0001f600"),
}
MALFORMED_LINES = {
    "4  5": "empty_id",
    " 6 7": "empty_id",
    "9\t": "empty_id",
    "8": "one_field",
    "": "blank",
}


def test_edge_lines_are_split_without_normalization(spark, tmp_path):
    input_dir = write_files(tmp_path, WELL_FORMED_LINES, MALFORMED_LINES)
    edges = linkloom.read_edge_list(spark, input_dir, on_malformed="drop")
    assert to_multiset(edges) == Counter(WELL_FORMED_LINES.values())


def test_malformed_edge_lines_are_classified_by_error_type(spark):
    lines = frame(spark, [(line,) for line in MALFORMED_LINES], "line STRING")
    assert (
        dict(parse_edge_lines(lines).select("line", "problem").collect())
        == MALFORMED_LINES
    )


@pytest.mark.parametrize("read", [linkloom.read_edge_list, linkloom.read_graph_state])
def test_readers_fail_on_malformed_line_even_when_all_columns_are_pruned(
    spark, tmp_path, read
):
    input_dir = write_files(tmp_path, ["a 1.0\tb", "broken"])
    assert read(spark, input_dir, on_malformed="drop").count() == 1
    with pytest.raises(PySparkException, match="'broken'"):
        read(spark, input_dir).count()
    with pytest.raises(ValueError, match="on_malformed"):
        read(spark, input_dir, on_malformed="ignore")


def test_edge_list_round_trip(spark, tmp_path):
    edges = make_edges_df(spark, [*WELL_FORMED_LINES.values(), ("1", "2")])
    linkloom.write_edge_list(edges, f"{tmp_path}/edges")
    assert to_multiset(
        linkloom.read_edge_list(spark, f"{tmp_path}/edges")
    ) == to_multiset(edges)


@pytest.mark.parametrize("vertex", ["a\tb", "a\nb", "", None])
def test_write_edge_list_rejects_ids_that_cannot_round_trip(spark, tmp_path, vertex):
    with pytest.raises(Exception, match="cannot be written"):
        linkloom.write_edge_list(
            make_edges_df(spark, [("x", vertex)]), f"{tmp_path}/edges"
        )


def test_write_graph_state_preserves_link_order_and_trailing_tab(spark, tmp_path):
    rows = [
        ("a", 0.00085, ["c", None, "b", "", "c"]),
        ("b", None, None),
        ("c", 12.5, []),
    ]
    linkloom.write_graph_state(frame(spark, rows, STATE_SCHEMA), f"{tmp_path}/state")
    assert sorted(read_output_lines(tmp_path / "state")) == [
        "a 8.5E-4\tc#b#c",
        "b 1.0\t",
        "c 12.5\t",
    ]


@pytest.mark.parametrize(
    "row", [("a b", 1.0, []), ("a", 1.0, ["b#c"]), ("", 1.0, ["b"])], ids=str
)
def test_write_graph_state_rejects_rows_that_would_produce_malformed_lines(
    spark, tmp_path, row
):
    with pytest.raises(Exception, match="does not fit"):
        linkloom.write_graph_state(
            frame(spark, [row], STATE_SCHEMA), f"{tmp_path}/state"
        )


def test_ranks_of_any_magnitude_round_trip_exactly(spark, tmp_path):
    values = [
        0.0,
        0.1 + 0.2,
        1 / 3,
        1e7,
        1e-99,
        9.99e-100,
        9.99e99,
        1e100,
        1.2345678901234567e102,
    ]
    values += [5e-324, sys.float_info.min, sys.float_info.max]
    ranks = {str(index): value for index, value in enumerate(values)}
    state = frame(
        spark, [(vertex, rank, []) for vertex, rank in ranks.items()], STATE_SCHEMA
    )
    linkloom.write_graph_state(state, f"{tmp_path}/state")
    assert collect_by_id(linkloom.read_graph_state(spark, f"{tmp_path}/state")) == ranks
    assert not any(
        re.search(r"E-?\d{3}", line) for line in read_output_lines(tmp_path / "state")
    )


def test_ranking_is_globally_sorted_across_part_files(spark, tmp_path):
    ranks = spark.range(300).withColumn("rank", (col("id") * 7 % 23).cast("double"))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        linkloom.write_ranking(ranks, f"{tmp_path}/ranking")
    expected = sorted((float(vertex * 7 % 23), vertex) for vertex in range(300))
    assert len(list(tmp_path.glob("ranking/part-*"))) > 1
    assert read_output_lines(tmp_path / "ranking") == [
        f"{rank}\t{vertex}" for rank, vertex in expected
    ]
    expected_rows = [
        (position, rank, str(vertex))
        for position, (rank, vertex) in enumerate(expected, 1)
    ]
    assert to_multiset(linkloom.read_ranking(spark, f"{tmp_path}/ranking")) == Counter(
        expected_rows
    )


def test_line_numbers_are_contiguous_across_input_splits(spark, tmp_path):
    files = [[f"{n} of {size}" for n in range(size)] for size in (30, 200, 5)]
    input_dir = write_files(tmp_path, *files)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.files.openCostInBytes": "1",
    }
    with scoped_settings(spark, small_split_conf):
        rows = (
            read_numbered_lines(spark, input_dir)
            .select("position", "line_no", "line")
            .collect()
        )
    numbered_lines = [entry for lines in files for entry in enumerate(lines, 1)]
    assert sorted(rows) == [
        (position, *entry) for position, entry in enumerate(numbered_lines, 1)
    ]


def test_bom_prefixed_id_is_preserved_at_start_of_file(spark, tmp_path):
    rows = [("﻿a", 1.0, []), ("﻿b", 2.0, [])]
    state = frame(spark, rows, "id STRING, rank DOUBLE, links ARRAY<STRING>")
    linkloom.write_graph_state(state.repartition(1), f"{tmp_path}/state")
    assert (
        sorted(linkloom.read_graph_state(spark, f"{tmp_path}/state").collect()) == rows
    )
