"""Helpers for starting streaming queries and awaiting their termination."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chartcue.sources.scratch import scratch_scope
from chartcue.sources.tables import stream_table

# Without a watermark, state grows unbounded, so keep it on executor disk instead of the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    Attributes:
        every: A processing-time interval such as "1 minute". If set, the query runs until stopped.
            By default it processes the available files and then terminates.
        batch_bytes: Approximate input size of one micro-batch, in bytes.
    """

    every: str | None = None
    batch_bytes: int = 64 * 2**30


AVAILABLE_NOW = Pace()


def read_change_stream(
    spark: SparkSession, source: str, trigger_config: Pace
) -> DataFrame:
    """Read the change log as a stream, validated against its declared schema."""
    return stream_table(spark, source, "note_history", trigger_config.batch_bytes)


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query, setting state store defaults only while it copies the session config."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def apply_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    destination: str,
    trigger_config: Pace,
) -> None:
    """Call `process_batch` with each micro-batch's new or updated rows and its batch id.

    After a restart, the last batch may be replayed with the same id. A batch's scratch tables are
    released when it ends.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_in_scratch_scope)
        .trigger(**trigger)
    )
    writer = writer.option("checkpointLocation", f"{destination}/checkpoint")
    query = _start_query(stream_df.sparkSession, writer)
    try:
        query.awaitTermination()
    finally:
        query.stop()
