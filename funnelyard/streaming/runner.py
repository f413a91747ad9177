"""Helpers for running streaming queries, and the stateful deduplication they share."""

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from funnelyard.sizes import get_total_cores
from funnelyard.workspace import cached, configured

logger = logging.getLogger(__name__)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# RocksDB keeps large state off-heap. Checkpoint only the changelog, and skip the key lookups needed for row counts.
OFF_HEAP_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
# A loaded state partition buffers recent writes in memory. A backfill has many, so flush and unload each on commit.
BACKFILL_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "false",
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}

# A query copies the session config on start, so queries must be started one at a time.
_QUERY_START_LOCK = threading.Lock()

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Schedule:
    """Trigger and state store settings for a streaming job.

    With a trigger interval in `every`, such as "1 minute", the job keeps running; otherwise it processes the
    available data and stops. The first run fixes the state layout: `state_partitions` partitions (by default the
    session's shuffle partitions), stored in RocksDB unless the session configures another provider.
    """

    every: str | None = None
    state_partitions: int | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
    ) -> StreamingQuery:
        """Start a streaming query, resuming from its checkpoint if there is one."""
        conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        is_backfill = not self.every and (self.state_partitions or 0) > get_total_cores(
            spark
        )
        state_conf = (
            OFF_HEAP_STATE_CONF | BACKFILL_STATE_CONF
            if is_backfill
            else OFF_HEAP_STATE_CONF
        )
        conf |= {key: spark.conf.get(key, value) for key, value in state_conf.items()}
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _QUERY_START_LOCK, configured(spark, conf):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, checkpoint_dir: str
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its id to `handler`, which must be idempotent."""
        return self.start(
            stream.sparkSession,
            stream.writeStream.outputMode("update").foreachBatch(handler),
            checkpoint_dir,
        )


UNTIL_CAUGHT_UP = Schedule()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, logging their progress. If one fails, stop the others and raise its error."""
    last_logged_batch = dict.fromkeys(queries, -1)
    try:
        all_terminated = False
        while not all_terminated:
            all_terminated = all([query.awaitTermination(1) for query in queries])
            last_logged_batch = {
                query: _log_batches(query, after=batch_id)
                for query, batch_id in last_logged_batch.items()
            }
    finally:
        for query in queries:
            query.stop()


def _log_batches(query: StreamingQuery, after: int) -> int:
    """Log the non-empty batches with an id greater than `after`, and return the last logged batch id."""
    new_progress = [
        progress
        for progress in query.recentProgress
        if progress.batchId > after and progress.numInputRows
    ]
    for progress in new_progress:
        logger.info(
            "batch %d took %.1f seconds",
            progress.batchId,
            progress.batchDuration / 1000,
        )
    return max((progress.batchId for progress in new_progress), default=after)


def with_materialized_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap the handler of a stateful stream so that each batch is cached and fully materialized first.

    State is committed only by a full pass over the batch, and a handler may read its batch twice or not at all.
    """

    def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                handler(batch_df, batch_id)

    return materialize_and_handle


def repartition_within_scan_tasks(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spread each scan task's keys over as many tasks as there are state partitions, to limit aggregation memory.

    The source partition id acts as a salt: only duplicates read by the same scan task stay together, so a hot key
    is not shuffled to a single task.
    """
    return stream.repartition(*keys, spark_partition_id())


def flag_new_keys(
    stream: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key per batch, with running `extra_aggs` and `is_new` set if no earlier batch had the key.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas an aggregation combines them
    map-side. In a stream `current_timestamp` is the batch timestamp, so a key is new if its min and max are equal.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("is_new"), *extra_aggs)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears."""
    return (
        flag_new_keys(
            repartition_within_scan_tasks(stream, stream.columns), stream.columns
        )
        .filter("is_new")
        .drop("is_new")
    )
