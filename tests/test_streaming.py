"""Tests for streaming queries with out-of-order micro-batches, restarts and batch replay."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from linkloom.operators.graph import count_parallel_edges
from linkloom.queries import streams
from linkloom.sources.tables import read_table, stream_folder
from linkloom.streaming import crawl, links, monitors, running, sinks
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    to_multiset,
    frame,
    write_files,
    write_table,
)

NUM_BATCHES = 3


def alert_blocked_links(changes, folder, data_dir):
    blocked_df = read_table(changes.sparkSession, data_dir, "blocked_vertices")
    return monitors.alert_blocked_links(changes, blocked_df, folder)


def refresh_ranks(changes, folder, data_dir):
    edges_df = read_table(changes.sparkSession, data_dir, "link_edges")
    return links.refresh_ranks(changes, edges_df, folder)


def wrap_single_input_query(start_query):
    return lambda stream_df, folder, _: start_query(stream_df, folder)


def read_copies(spark, folder):
    return count_parallel_edges(crawl.read_ingested_edges(spark, folder))


CASES = {
    "edge_ingest": (
        "edge_lines",
        wrap_single_input_query(crawl.ingest_edges),
        read_copies,
    ),
    "dangling_vertices": (
        "link_edges",
        wrap_single_input_query(crawl.track_dangling),
        crawl.read_dangling,
    ),
    "current_links": (
        "link_changes",
        wrap_single_input_query(links.track_links),
        links.read_links,
    ),
    "rank_refresh": ("link_changes", refresh_ranks, links.read_refreshed_ranks),
    "hourly_churn": (
        "link_changes",
        wrap_single_input_query(monitors.track_churn),
        monitors.read_churn,
    ),
    "link_bursts": (
        "link_changes",
        wrap_single_input_query(monitors.track_bursts),
        monitors.read_bursts,
    ),
    "blocked_link_alerts": (
        "link_changes",
        alert_blocked_links,
        monitors.read_blocked_link_alerts,
    ),
    "short_lived_links": (
        "link_changes",
        wrap_single_input_query(monitors.track_short_lived_links),
        monitors.read_short_lived_links,
    ),
}


@pytest.fixture
def handled_batches(monkeypatch):
    """Record batch IDs and fail once after batch 1 is written but before Spark commits it."""
    batch_ids = []

    def start_and_fail_once(rows, folder, write_batch, every):
        def write_and_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise OSError("made-up failure")

        return running.start_stream(rows, folder, write_and_fail_once, every)

    for module in (crawl, links, monitors):
        monkeypatch.setattr(module, "start_stream", start_and_fail_once)
    return batch_ids


@pytest.mark.parametrize("name", CASES)
def test_stream_matches_batch_result_after_restart(
    spark, awkward_dir, tmp_path, handled_batches, name
):
    table_name, start_query, read_result = CASES[name]
    table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
    (tmp_path / "in").mkdir()
    for batch_id in range(NUM_BATCHES):
        pq.write_table(
            table.take(shuffled_indices[batch_id::NUM_BATCHES]),
            tmp_path / f"in/{batch_id}.parquet",
        )
    stream_df = stream_folder(spark, f"{tmp_path}/in", table_name, 1)
    folder = f"{tmp_path}/out"
    with pytest.raises(Exception, match="made-up failure"):
        start_query(stream_df, folder, awkward_dir).awaitTermination()
    start_query(stream_df, folder, awkward_dir).awaitTermination()
    assert handled_batches == [0, 1, 1, 2]
    sql = getattr(streams, f"STREAM_{name.upper()}_SQL")
    assert_matches_sql(read_result(spark, folder), sql, awkward_dir)


def test_new_text_files_are_ingested_exactly_once(spark, tmp_path):
    folder = f"{tmp_path}/out"
    for expected_count in (1, 2):
        input_dir = write_files(tmp_path / "in", ["a b", "made-up-broken-line"])
        crawl.ingest_edges(
            crawl.stream_lines(spark, input_dir), folder
        ).awaitTermination()
        assert to_multiset(crawl.read_ingested_edges(spark, folder)) == {
            ("a", "b"): expected_count
        }
    quarantine_df = sinks.read_quarantine(spark, folder).select("file_name", "problem")
    assert to_multiset(quarantine_df) == Counter(
        (f"input-00{n}.txt", "one_field") for n in (0, 1)
    )


def test_track_links_ignores_stale_changes_and_quarantines_invalid_ones(
    spark, tmp_path
):
    folder = f"{tmp_path}/out"
    for change_id, (op, minute) in enumerate([("remove", 5), ("add", 1), ("touch", 9)]):
        row = (change_id, 1, 2, op, timestamp_at(minute), timestamp_at(10 + change_id))
        write_table(tmp_path / f"in/{change_id}.parquet", "link_changes", [row])
        changes_df = stream_folder(spark, f"{tmp_path}/in", "link_changes")
        links.track_links(changes_df, folder).awaitTermination()
    assert to_multiset(links.read_links(spark, folder).drop("changed_at")) == Counter(
        [(1, 2, False, 0)]
    )
    assert [row.op for row in sinks.read_quarantine(spark, folder).collect()] == [
        "touch"
    ]


def test_changes_match_across_period_wraparound_without_false_matches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(monitors, "MAX_PERIODS", 2)
    folder = f"{tmp_path}/out"
    midnights = [1440 * day for day in (-40_000, 0, 1, 2, 3)]
    add_events = [
        (n, n, 9, "add", timestamp_at(t - 5), timestamp_at(0))
        for n, t in enumerate([*midnights, 0])
    ]
    remove_events = [
        (9 + n, n, 9, "remove", timestamp_at(t + 5), timestamp_at(0))
        for n, t in enumerate([*midnights, 2880])
    ]
    for batch_id, rows in enumerate([remove_events, add_events]):
        write_table(tmp_path / f"in/{batch_id}.parquet", "link_changes", rows)
        changes_df = stream_folder(spark, f"{tmp_path}/in", "link_changes")
        monitors.track_short_lived_links(changes_df, folder).awaitTermination()
    matched_rows = monitors.read_short_lived_links(spark, folder).collect()
    assert sorted(row.change_id for row in matched_rows) == list(range(len(midnights)))
    assert {path.name for path in tmp_path.rglob("period=*")} == {
        "period=0",
        "period=1",
    }


def test_watermark_evicts_state_but_preserves_written_hourly_windows(spark, tmp_path):
    folder = f"{tmp_path}/out"
    for change_id, minute in enumerate([0, 600, 1]):
        row = (change_id, 1, 2, "add", timestamp_at(minute), timestamp_at(minute))
        write_table(tmp_path / f"in/{change_id}.parquet", "link_changes", [row, row])
        changes_df = stream_folder(spark, f"{tmp_path}/in", "link_changes")
        query = monitors.track_churn(changes_df, folder, max_lateness="2 hours")
        query.awaitTermination()
    assert [row.adds for row in monitors.read_churn(spark, folder).collect()] == [1, 1]
    assert [
        state["numRowsTotal"] for state in query.lastProgress["stateOperators"]
    ] == [1, 1]


def test_file_count_per_period_stays_bounded_across_batches(spark, tmp_path):
    log = sinks.PeriodPartitionedLog(spark, str(tmp_path))
    expected = Counter()
    for batch_id in range(40):
        rows = [(batch_id, -1), (batch_id, batch_id // 10)] * (batch_id != 5)
        log.write(frame(spark, rows, "value INT, period BIGINT"), batch_id)
        if batch_id == 20:
            log = sinks.PeriodPartitionedLog(spark, str(tmp_path))
            log.write(frame(spark, rows, "value INT, period BIGINT"), batch_id)
        expected.update(rows)
        assert len(log.read([-1]).inputFiles()) <= sinks.PARTS_PER_PERIOD
    assert to_multiset(log.read(range(-2, 6))) == expected and log.read([]).isEmpty()


def test_upsert_table_compacts_and_deletes_only_its_own_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    expected = {}
    for batch_ids in ([0], [1, 2, 3, 4, 5]):
        table = sinks.UpsertTable(spark, str(tmp_path), ["key"])
        for batch_id in batch_ids:
            updates = {"always": -batch_id, f"only {batch_id}": batch_id}
            table.write(
                frame(spark, updates.items(), "key STRING, value INT"), batch_id
            )
            expected |= updates
            assert to_multiset(table.read()) == Counter(expected.items())
    assert sorted(int(path.name[1:9]) for path in tmp_path.glob("v*")) == [
        0,
        2,
        3,
        4,
        5,
    ]
