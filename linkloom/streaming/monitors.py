"""Streaming queries that monitor a link change log for churn and manipulation.

By default, arbitrarily late changes are accepted, so state is never evicted. If the delay is known
to be bounded, `max_lateness` (such as "7 days") sets a watermark that also bounds the state size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.values import period_number
from linkloom.operators.changes import LINK, is_valid_change, short_lived_links
from linkloom.plans.loops import cached
from linkloom.plans.ordering import collect_distinct_values
from linkloom.plans.scratch import save
from linkloom.plans.skew import lookup, lookup_endpoints
from linkloom.streaming.running import start_stream
from linkloom.streaming.sinks import (
    MAX_PERIODS,
    PERIOD,
    AppendTable,
    PeriodPartitionedLog,
    UpsertTable,
)

LATE_AFTER = "10 minutes"
BURST_WINDOW = "1 hour"
BURST_WINDOW_STEP = "15 minutes"
# The change log is partitioned into periods of this many matching intervals.
INTERVALS_PER_PERIOD = 24


def track_churn(
    changes: DataFrame,
    folder: str,
    max_lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Count deduplicated additions, removals and late arrivals per UTC hour."""
    hourly_counts = (
        _deduplicate_changes(_filter_valid_changes(changes, max_lateness))
        .groupBy(window("changed_at", "1 hour"))
        .agg(
            expr("count_if(op = 'add') AS adds"),
            expr("count_if(op = 'remove') AS removes"),
            expr(f"count_if(received_at > changed_at + INTERVAL {LATE_AFTER}) AS late"),
        )
        .selectExpr("window.start AS hour_start", "adds", "removes", "late")
    )
    return start_stream(
        hourly_counts, folder, _churn_table(changes.sparkSession, folder).write, every
    )


def read_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Return `hour_start`, `adds`, `removes` and `late` for each hour with a change."""
    return _churn_table(spark, folder).read()


def track_bursts(
    changes: DataFrame,
    folder: str,
    min_sources: int = 20,
    max_lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Flag vertices that gain links from many distinct sources in a one-hour sliding window.

    The deduplication key includes the source, so high-degree vertices do not skew the state.
    """
    bursts = (
        _filter_valid_changes(changes, max_lateness)
        .filter("op = 'add' AND src != dst")
        .select(window("changed_at", BURST_WINDOW, BURST_WINDOW_STEP), *LINK)
        .dropDuplicates()
        .groupBy("window", "dst")
        .agg(count("*").alias("source_count"))
        .filter(col("source_count") >= min_sources)
        .selectExpr("window.start AS window_start", "dst", "source_count")
    )
    return start_stream(
        bursts, folder, _burst_table(changes.sparkSession, folder).write, every
    )


def read_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return `window_start`, `dst` and `source_count` for each burst."""
    return _burst_table(spark, folder).read()


def alert_blocked_links(
    changes: DataFrame,
    blocked: DataFrame,
    folder: str,
    max_lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert for every added link with an endpoint among the `blocked` ids."""
    blocked_flags = blocked.select("id", lit(True).alias("blocked")).dropna().distinct()
    additions = _filter_valid_changes(changes, max_lateness).filter("op = 'add'")
    blocked_end_expr = "if(src_blocked, if(dst_blocked, 'both', 'src'), 'dst')"
    alerts = (
        lookup_endpoints(additions, blocked_flags, "left")
        .filter("src_blocked OR dst_blocked")
        .selectExpr(
            "change_id", *LINK, "changed_at", f"{blocked_end_expr} AS blocked_end"
        )
    )
    table = AppendTable(changes.sparkSession, f"{folder}/alerts")
    return start_stream(_deduplicate_changes(alerts), folder, table.write, every)


def read_blocked_link_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all alerts, with `blocked_end` set to `src`, `dst` or `both`."""
    return AppendTable(spark, f"{folder}/alerts").read()


def track_short_lived_links(
    changes: DataFrame, folder: str, seconds: int = 3600, every: str | None = None
) -> StreamingQuery:
    """Track additions followed by a removal within `seconds`, regardless of arrival order.

    A stream-stream join would pair every addition of a hot link with every removal. Each batch is
    instead matched against the logged changes to the same links in the same or adjacent intervals.
    """
    spark = changes.sparkSession
    change_log = PeriodPartitionedLog(spark, f"{folder}/changes")
    matches = _match_table(spark, folder)
    period = _interval_to_period(period_number(col("changed_at"), seconds))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            change_log.write(batch.withColumn(PERIOD, period), batch_id)
            if not matches.has(batch_id):
                candidates = (
                    _read_adjacent_changes(change_log, batch, seconds)
                    if batch_id
                    else batch
                )
                matches.write(short_lived_links(candidates, seconds), batch_id)

    return start_stream(changes.filter(is_valid_change()), folder, write_batch, every)


def read_short_lived_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return `change_id`, `src`, `dst`, `added_at` and `removed_at` per short-lived addition."""
    return _match_table(spark, folder).read()


def _filter_valid_changes(changes: DataFrame, max_lateness: str | None) -> DataFrame:
    valid_changes = changes.filter(is_valid_change())
    return (
        valid_changes
        if max_lateness is None
        else valid_changes.withWatermark("changed_at", max_lateness)
    )


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    # Duplicates share the same event time. Including it in the key lets a watermark evict state.
    return changes.dropDuplicates(["change_id", "changed_at"])


def _interval_to_period(interval: Column) -> Column:
    """Return the period modulo `MAX_PERIODS`, bounding the partition count despite outliers."""
    return pmod(floor(interval / INTERVALS_PER_PERIOD), lit(MAX_PERIODS))


def _read_adjacent_changes(
    change_log: PeriodPartitionedLog, batch: DataFrame, seconds: int
) -> DataFrame:
    """Read logged changes to the batch's links in the same or adjacent `seconds`-long intervals."""
    interval = period_number(col("changed_at"), seconds)
    adjacent_intervals = explode(sequence(interval - 1, interval + 1)).alias("interval")
    lookup_keys = save(batch.select(*LINK, adjacent_intervals).distinct())
    periods = lookup_keys.select(_interval_to_period(col("interval")).alias(PERIOD))
    changes = change_log.read(
        collect_distinct_values(periods, PERIOD, MAX_PERIODS)
    ).withColumn("interval", interval)
    return save(lookup(changes, lookup_keys, [*LINK, "interval"], "left_semi"))


def _churn_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/hours", ["hour_start"])


def _burst_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/bursts", ["window_start", "dst"])


def _match_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/matches", ["change_id"])
