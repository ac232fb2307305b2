"""Test queries on tiny graphs against hand-computed results and schemas."""

from datetime import UTC

import pytest

from linkloom.queries.catalog import all_queries
from linkloom.sources.tables import SCHEMAS
from tests.support import timestamp_at, write_table

# Vertex 1 sends two thirds of its rank to 2 and one third to 3.
FORK_EDGES = [(1, 2), (1, 2), (1, 3)]
STATE_ROWS = [("a", None, ["b", "", "B", None, "b", "a"]), ("b", 2.0, None)]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, schema, expected, edges=(), **tables):
        tables.setdefault(
            "link_edges", [(*edge, 1.0) for edge in [*edges, (None, 1), (1, None)]]
        )
        for table in SCHEMAS:
            write_table(tmp_path / f"{table}.parquet", table, tables.get(table, []))
        result_df = all_queries()[query_name](spark, str(tmp_path))
        assert ", ".join(map(" ".join, result_df.dtypes)) == schema
        rows = sorted(map(in_utc, result_df.collect()), key=lambda row: row[:3])
        assert rows == [tuple(map(nearly, row)) for row in expected]

    return assert_query_result


def in_utc(row):
    return tuple(
        value.astimezone(UTC) if hasattr(value, "astimezone") else value
        for value in row
    )


def nearly(value):
    return pytest.approx(value, abs=1e-12) if isinstance(value, float) else value


def test_exclude_vertices(check):
    blocked = [(3, "gone"), (3, "legal"), (None, "gone")]
    schema = "src bigint, dst bigint"
    edges = [*FORK_EDGES, (3, 2)]
    check("exclude_vertices", schema, [(1, 2), (1, 2)], edges, blocked_vertices=blocked)


def test_filter_adjacency(check):
    schema = "id string, rank double, links string, link_count bigint, removed bigint"
    expected = [("a", None, "B#a", 2, 2), ("b", 2.0, "", 0, 0)]
    check(
        "filter_adjacency",
        schema,
        expected,
        saved_state=STATE_ROWS,
        retired_ids=["b", "b", [None]],
    )


def test_adjacency_to_edges(check):
    expected = [("a", "B"), ("a", "a"), ("a", "b"), ("a", "b")]
    check(
        "adjacency_to_edges", "src string, dst string", expected, saved_state=STATE_ROWS
    )


@pytest.mark.parametrize("unit", [1.0, 5e307, 5e-324])
def test_rank_weighted(check, unit):
    edges = [(1, 2, 3 * unit), (1, 3, unit), (1, 4, 0.0), (1, 4, -1.0), (5, 3, None)]
    expected = [
        (1, 0.85),
        (2, 0.85 + 0.1275 * 0.75),
        (3, 0.85 + 0.1275 * 1.25),
        (5, 0.85),
    ]
    check("rank_weighted", "id bigint, rank double", expected, link_edges=edges)


def test_rank_normalized(check):
    # Each iteration updates the source's rank r to 0.5 - 0.425 * r.
    source_rank = 0.5 / 1.425 + 0.425**10 * (0.5 - 0.5 / 1.425)
    check(
        "rank_normalized",
        "id bigint, rank double",
        [(1, source_rank), (2, 1 - source_rank)],
        [(1, 2)],
    )


def test_rank_convergence(check):
    schema = (
        "iteration int, total_rank double, dangling_rank double, total_change double,"
        " max_change double"
    )
    expected = [(1, 1.15, 1.0, 0.85, 0.85), (2, 0.4275, 0.2775, 0.7225, 0.7225)]
    expected += [(iteration, 0.4275, 0.2775, 0.0, 0.0) for iteration in range(3, 11)]
    check("rank_convergence", schema, expected, [(1, 2)])


def test_hubs_and_authorities(check):
    expected = [(1, 1.0, 0.0), (2, 0.0, 2 / 3), (3, 0.0, 1 / 3)]
    check(
        "hubs_and_authorities",
        "id bigint, hub double, authority double",
        expected,
        FORK_EDGES,
    )


def test_topic_rank(check):
    members = [("t", 1), ("t", 1), ("t", 99), ("u", 2), ("u", 3), ("v", 99), (None, 1)]
    expected = [
        ("t", 1, 0.15),
        ("t", 2, 0.085),
        ("t", 3, 0.0425),
        ("u", 2, 0.075),
        ("u", 3, 0.075),
    ]
    schema = "topic string, id bigint, rank double"
    check("topic_rank", schema, expected, FORK_EDGES, topic_members=members)


def test_trusted_rank_share(check):
    schema = "id bigint, rank double, trusted_rank double, trusted_share double"
    expected = [
        (1, 0.15, 0.15, 1.0),
        (2, 0.15, 0.0, 0.0),
        (3, 0.405, 0.1275, 0.1275 / 0.405),
    ]
    labels = [(1, False, 0), (2, None, 1), (3, True, 2)]
    check("trusted_rank_share", schema, expected, [(1, 3), (2, 3)], spam_labels=labels)


def test_rank_pruned_backfill(check):
    expected = [(1, 1.0, False), (2, 0.925, True), (3, 0.85 + 0.15 * 0.925, True)]
    schema = "id bigint, rank double, backfilled boolean"
    check("rank_pruned_backfill", schema, expected, [(1, 1), (1, 2), (2, 3)])


def test_blocking_impact(check):
    schema = "id bigint, rank_before double, rank_after double, status string"
    expected = [
        (1, 1.0, None, "blocked"),
        (2, 1.0, None, "dropped"),
        (3, 1.0, 1.0, "ranked"),
    ]
    edges = [(1, 2), (2, 1), (3, 3), (3, 4)]
    check("blocking_impact", schema, expected, edges, blocked_vertices=[(1, "abuse")])


def test_link_lifetimes(check):
    events = [
        ("remove", 0),
        ("add", 1),
        ("add", 2),
        ("add", 3),
        ("remove", 3),
        ("add", 5),
    ]
    changes = [
        (n, 1, 2, op, timestamp_at(minute), timestamp_at(0))
        for n, (op, minute) in enumerate(events)
    ]
    schema = "src bigint, dst bigint, valid_from timestamp, valid_to timestamp"
    expected = [(1, 2, timestamp_at(1), timestamp_at(3)), (1, 2, timestamp_at(5), None)]
    check("link_lifetimes", schema, expected, link_changes=changes * 2)


def test_site_rank(check):
    sites = [
        (1, "a", None),
        (2, "a", None),
        (3, "b", None),
        (4, "c", None),
        (5, None, None),
    ]
    a = b = c = 1.0
    for _ in range(10):
        a, b, c = 0.85 + 0.15 * (b + c), 0.85 + 0.15 * a, 0.85
    expected = [("a", a), ("b", b), ("c", c)]
    edges = [*FORK_EDGES, (3, 2), (4, 1), (1, 5)]
    check("site_rank", "site string, rank double", expected, edges, vertex_info=sites)


def test_prune_summary(check):
    schema = "round int, dead_ends bigint, dropped_edges bigint, remaining_edges bigint"
    check(
        "prune_summary",
        schema,
        [(1, 2, 3, 2), (2, 1, 1, 1)],
        [*FORK_EDGES, (0, 1), (0, 0)],
    )


def test_stale_ranks(check):
    ranks = [(1, 0.9), (2, 0.95), (3, 2.0)]
    schema = "id bigint, rank double, expected_rank double"
    check("stale_ranks", schema, [(3, 2.0, 0.895)], FORK_EDGES, published_ranks=ranks)


def test_crawl_frontier(check):
    tables = {"published_ranks": [(1, 3.0)], "blocked_vertices": [(3, "gone")]}
    schema = "id bigint, in_degree bigint, inbound double"
    check("crawl_frontier", schema, [(2, 2, 2.0)], FORK_EDGES, **tables)


def test_site_rank_balance(check):
    sites = [(1, "a", None), (2, "a", None), (3, "b", None)]
    tables = {"published_ranks": [(1, 3.0)], "vertex_info": sites}
    schema = "site string, kept double, exported double, imported double"
    expected = [("a", 2.0, 1.0, 0.0), ("b", 0.0, 0.0, 1.0)]
    check("site_rank_balance", schema, expected, FORK_EDGES, **tables)
