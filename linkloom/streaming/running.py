"""Shared setup for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linkloom.plans.scratch import scratch_scope
from linkloom.session import scoped_settings

# Streaming state grows with the graph, so store it on disk in RocksDB rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its id to `write_batch`."""

    def write_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch, batch_id)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    spark = stream_df.sparkSession
    settings = {
        name: spark.conf.get(name, value)
        for name, value in STATE_STORE_DEFAULTS.items()
    }
    with scoped_settings(spark, settings):
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .foreachBatch(write_batch_with_cleanup)
            .trigger(**trigger)
            .start()
        )
