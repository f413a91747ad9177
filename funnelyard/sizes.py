"""Size checks that guard broadcasts and single-task sorts."""

from pyspark.sql import DataFrame, SparkSession


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on file sizes. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Whether a frame's estimated size, taken so many `times`, is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) * times <= threshold


def fits_single_task(df: DataFrame) -> bool:
    """Check whether a DataFrame has few enough rows to sort in a single task.

    Only the first column is measured. This prunes joins that only add columns, whose size the optimizer overestimates.
    """
    return fits_broadcast(df.select(df.columns[0]))
