"""Idempotent sinks that write each micro-batch exactly once.

Each batch is published with its batch id as the version number. Partial writes are never visible,
and batches that Spark replays after a restart are detected by id and skipped.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, regexp_extract, struct

from linkloom.plans.ordering import collect_distinct_values, union_all
from linkloom.sources.outputs import Output

ROWS = "rows"
BATCH = "_batch"
BATCHES_PER_SNAPSHOT = 16
PERIOD = "period"
MANIFEST = "manifest"
PARTS_PER_PERIOD = 8
MAX_PERIODS = 2**15


class OverwriteTable:
    """A table that is overwritten by each batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self._output = Output(spark, folder)
        latest = self._output.latest()
        self._last_batch = latest.number if latest else -1

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id <= self._last_batch

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, skipping replays. Intended as a `foreachBatch` callback."""
        if self.has(batch_id):
            # A stateful query commits its state only if the batch is fully consumed.
            rows.write.format("noop").mode("append").save()
            return
        with self._output.publish(batch_id) as version:
            version.write(ROWS, self._rows_to_store(rows, batch_id))
        self._last_batch = batch_id
        self._output.discard_own_versions(before=self._oldest_batch_in_use(batch_id))

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        return self._output.current().read(ROWS)

    def _rows_to_store(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return rows

    def _oldest_batch_in_use(self, batch_id: int) -> int:
        """Return the oldest batch id to retain, as readers may still use the previous version."""
        return batch_id - 1


class AppendTable(OverwriteTable):
    """A table to which each batch appends its rows."""

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        reader = self._output.spark.read.schema(self._output.current().schema(ROWS))
        return reader.parquet(
            *(version.folder(ROWS) for version in self._output.versions())
        )

    def _oldest_batch_in_use(self, batch_id: int) -> int:
        return 0


class UpsertTable(OverwriteTable):
    """A table that keeps the latest row per `key`, ordered by `newest` (batch id by default).

    Each batch writes only its own rows, which are merged on read. Periodically, a batch writes a
    compacted snapshot instead, which bounds the read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        newest: Sequence[str] = (BATCH,),
    ):
        super().__init__(spark, folder)
        self._key = list(key)
        self._newest = list(newest)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(self._since_snapshot(self._output.current().number))

    def _rows_to_store(self, rows: DataFrame, batch_id: int) -> DataFrame:
        if batch_id % BATCHES_PER_SNAPSHOT:
            return rows
        return self._merged({batch_id: rows, **self._since_snapshot(batch_id - 1)})

    def _oldest_batch_in_use(self, batch_id: int) -> int:
        return _latest_snapshot_batch_id(batch_id) - BATCHES_PER_SNAPSHOT

    def _since_snapshot(self, batch_id: int) -> dict[int, DataFrame]:
        return {
            version.number: version.read(ROWS)
            for version in self._output.versions()
            if _latest_snapshot_batch_id(batch_id) <= version.number <= batch_id
        }

    def _merged(self, batches: dict[int, DataFrame]) -> DataFrame:
        first_batch, *other_batches = batches.values()
        if not other_batches:
            return first_batch
        rows = union_all(
            batch.withColumn(BATCH, lit(batch_id))
            for batch_id, batch in batches.items()
        )
        latest_row = max_by(struct(first_batch.columns), struct(self._newest)).alias(
            "winner"
        )
        return rows.groupBy(self._key).agg(latest_row).select("winner.*")


class PeriodPartitionedLog:
    """A log partitioned by an integer `period` column, with a fixed cost to read each partition.

    Each batch publishes a manifest that maps periods to the versions containing them. A batch that
    appends to a period with `PARTS_PER_PERIOD` parts compacts them into its own version. A batch
    that spans more than `MAX_PERIODS` periods is rejected.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._output = Output(spark, folder)
        self._latest = self._output.latest()
        self._parts = self._latest.read_json(MANIFEST) if self._latest else {}

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping replays."""
        if self._latest and batch_id <= self._latest.number:
            return
        batch_periods = [
            str(period) for period in collect_distinct_values(rows, PERIOD, MAX_PERIODS)
        ]
        periods_to_compact = [
            p for p in batch_periods if len(self._parts.get(p, ())) >= PARTS_PER_PERIOD
        ]
        manifest = self._parts | dict.fromkeys(periods_to_compact, [])
        with self._output.publish(batch_id) as version:
            merged = (
                rows.unionByName(self.read(periods_to_compact))
                if periods_to_compact
                else rows
            )
            version.write(ROWS, merged.hint("rebalance", PERIOD), PERIOD)
            manifest |= {
                period: [*manifest.get(period, ()), version.name]
                for period in batch_periods
            }
            version.write_json(MANIFEST, manifest)
        self._latest, self._parts = version, manifest
        self._output.discard_own_versions(
            before=batch_id, keep=set().union(*manifest.values())
        )

    def read(self, periods: Iterable[int | str]) -> DataFrame:
        """Read the rows of the given periods. At least one batch must have been written."""
        partition_paths = [
            f"{self._output.root}/{version_name}/{ROWS}/{PERIOD}={period}"
            for period in periods
            for version_name in self._parts.get(str(period), ())
        ]
        rows = self._output.spark.read.schema(self._latest.schema(ROWS)).parquet(
            *partition_paths
        )
        period = regexp_extract("_metadata.file_path", rf"{PERIOD}=(-?\d+)/[^/]+$", 1)
        return rows.withColumn(PERIOD, period.cast("long"))


def quarantine_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the quarantine table for the stream that writes to `folder`."""
    return AppendTable(spark, f"{folder}/quarantine")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read a stream's quarantined rows, with the rejection reason in `problem`."""
    return quarantine_table(spark, folder).read()


def _latest_snapshot_batch_id(batch_id: int) -> int:
    return batch_id - batch_id % BATCHES_PER_SNAPSHOT
