"""Replay of a stored log into a streaming job in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from funnelyard.errors import FunnelyardError
from funnelyard.filesystem import make_folder, glob_paths, move_folder
from funnelyard.functions.labels import first_matching_label
from funnelyard.operators.grouping import estimate_task_count
from funnelyard.operators.joins import skew_join
from funnelyard.sizes import get_total_cores
from funnelyard.sources.arrivals import ARRIVAL_BATCHES, split_by_arrival_time
from funnelyard.sources.batch_log import BatchLog
from funnelyard.streaming.runner import Schedule

# Target size of one replay batch, measured as input size on disk.
DELIVERY_SIZE_BYTES = 64 * 2**30

_FILE_VERSION_COLUMNS = ["file_path", "file_size", "file_modification_time"]


def build_backfill_schedule(history: DataFrame) -> Schedule:
    """Return a run-until-caught-up schedule with enough state partitions for `history`.

    Adaptive query execution cannot resize state later. Sizing uses the row count, since a row that takes
    a few bytes in Parquet takes a hundred or more in the state store.
    """
    num_partitions = max(
        get_total_cores(history.sparkSession), estimate_task_count(history.count())
    )
    return Schedule(state_partitions=num_partitions)


def replay_in_arrival_order(
    read_log: Callable[[], DataFrame],
    start_query: Callable[[DataFrame, Schedule], StreamingQuery],
    base_dir: str,
    poll_interval: str | None = None,
) -> None:
    """Replay the unprocessed files of a table into a streaming job, in `received_at` order.

    Source files are unordered, so one pass partitions the new ones by arrival time into `<base_dir>/waiting`. Each
    time the query catches up, the next partition is moved to `<base_dir>/delivered`. With a `poll_interval`, such
    as "1 minute", the table is then polled for new files indefinitely.
    """
    log_df = read_log()
    spark = log_df.sparkSession
    delivered_dir = f"{base_dir}/delivered"
    make_folder(spark, delivered_dir)
    query = start_query(
        spark.readStream.schema(log_df.schema).parquet(f"{delivered_dir}/*"),
        Schedule("0 seconds"),
    )
    try:
        while True:
            _sort_new_files(log_df, base_dir)
            query.processAllAvailable()
            for partition_dir in glob_paths(spark, f"{base_dir}/waiting/*/delivery=*"):
                move_folder(
                    spark,
                    partition_dir,
                    f"{delivered_dir}/{partition_dir.rpartition('=')[2]}",
                )
                query.processAllAvailable()
            if not query.isActive:
                raise FunnelyardError(
                    f"the job in {base_dir} was stopped; run it again to go on"
                )
            if not poll_interval:
                return
            poll_seconds = unix_seconds(
                timestamp_seconds(lit(0)) + lit(poll_interval).cast("interval")
            )
            query.awaitTermination(
                max(spark.range(1).select(poll_seconds).first()[0], 1)
            )
            log_df = read_log()
    finally:
        query.stop()


def _sort_new_files(log_df: DataFrame, base_dir: str) -> None:
    """Stage the rows of unprocessed files, partitioned by arrival time. A rewritten file counts as new.

    Files are marked as processed only after the write, so an interrupted pass is repeated.
    """
    rows_with_metadata = log_df.select(
        *(f"_metadata.{name}" for name in _FILE_VERSION_COLUMNS), "*"
    )
    processed_files = BatchLog(
        log_df.sparkSession,
        f"{base_dir}/sorted",
        rows_with_metadata.select(*_FILE_VERSION_COLUMNS).schema,
    )
    last_run_id = processed_files.last_batch()
    run_id, new_rows = (
        (0, rows_with_metadata)
        if last_run_id is None
        else (
            last_run_id + 1,
            skew_join(
                rows_with_metadata,
                processed_files.read(),
                _FILE_VERSION_COLUMNS,
                "left_anti",
            ),
        )
    )
    file_versions = new_rows.select(*_FILE_VERSION_COLUMNS).distinct()
    if total_bytes := file_versions.agg(F.sum("file_size")).first()[0]:
        arrival_filters = split_by_arrival_time(
            new_rows, max(ARRIVAL_BATCHES, total_bytes // DELIVERY_SIZE_BYTES)
        )
        delivery_id = first_matching_label(
            {
                f"{run_id:09d}-{index:06d}": condition
                for index, condition in enumerate(arrival_filters)
            }
        )
        deliveries = new_rows.select(*log_df.columns, delivery_id.alias("delivery"))
        deliveries.write.parquet(
            f"{base_dir}/waiting/{run_id:09d}", mode="overwrite", partitionBy="delivery"
        )
        processed_files.write(file_versions, run_id)
