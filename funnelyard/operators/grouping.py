"""High-cardinality aggregation with bounded task sizes.

A plain `groupBy` first holds all distinct keys of a scan task in memory. IDs and flags compress so well that such
a task reads tens of millions of rows, and a shuffle partition that is sized in bytes holds millions of keys.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from funnelyard.operators.skew import KEY_SAMPLE_FRACTION, sample_keys
from funnelyard.sizes import fits_broadcast, get_total_cores

ROWS_PER_TASK = 500_000
# A key is hot if it exceeds this fraction of a task's rows. Hot keys beyond MAX_HOT_KEYS are partitioned normally.
FREQUENT_SHARE = 0.02
MAX_HOT_KEYS = 1024


def estimate_task_count(rows: float) -> int:
    """Return the number of tasks needed for the given row count."""
    return math.ceil(rows / ROWS_PER_TASK)


def _choose_partition_count(rows: DataFrame, required_partitions: int) -> int:
    """Return `required_partitions`, or fewer if that reduces the rows the largest task holds in memory.

    Up to `spark.shuffle.sort.bypassMergeThreshold` partitions, a map task writes its rows directly to disk. Above
    that, it buffers them all, which only pays off if no input partition is larger than a shuffle partition would
    be at the threshold.
    """
    bypass_threshold = int(
        rows.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if required_partitions <= bypass_threshold:
        return required_partitions
    max_rows, total_rows = (
        rows.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    return (
        bypass_threshold
        if max_rows * bypass_threshold > total_rows
        else required_partitions
    )


def plan_partitions(rows: DataFrame, keys: Sequence[str]) -> tuple[int, list[int]]:
    """Return the partition count for hash partitioning by `keys`, and the hashes of the hot keys to exclude.

    An input that fits in one task needs no repartitioning and yields one partition and no hot keys.
    """
    if rows.isStreaming or fits_broadcast(rows):
        return 1, []
    sample_size, key_counts = sample_keys(rows, keys, MAX_HOT_KEYS)
    samples_per_task = ROWS_PER_TASK * KEY_SAMPLE_FRACTION
    hot_counts = {
        key: count
        for key, count in key_counts.items()
        if count > samples_per_task * FREQUENT_SHARE
    }
    required_partitions = estimate_task_count(
        (sample_size - sum(hot_counts.values())) / KEY_SAMPLE_FRACTION
    )
    if required_partitions <= 1:
        return 1, []
    return max(
        _choose_partition_count(rows, required_partitions),
        get_total_cores(rows.sparkSession),
    ), list(hot_counts)


def aggregate_partitioned(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `groupBy(*keys).agg(*aggregates)`, or the distinct keys if no aggregates are given.

    A large input is hash partitioned by key, at about `ROWS_PER_TASK` rows per partition, before aggregation. Hot
    keys would skew their partition, so only they use map-side partial aggregation. The input size and hot keys are
    estimated eagerly from a sample, which affects only the physical plan, never the result. Partitions are larger
    when the map tasks would otherwise have to buffer even more rows.
    """

    def aggregate(df: DataFrame, *group_cols: str) -> DataFrame:
        return (
            df.groupBy(*group_cols).agg(*aggregates)
            if aggregates
            else df.select(*group_cols).distinct()
        )

    num_partitions, hot_hashes = plan_partitions(rows, keys)
    if num_partitions == 1:
        return aggregate(rows, *keys)

    # Partition on a dedicated column so that a downstream join on the keys does not inherit the partition count.
    is_hot = xxhash64(*keys).isin(hot_hashes)
    cold_df = rows.filter(~is_hot).withColumn(
        "_part", pmod(xxhash64(*keys), lit(num_partitions)).cast("int")
    )
    cold_agg_df = aggregate(
        cold_df.repartitionById(num_partitions, "_part"), "_part", *keys
    ).drop("_part")
    return (
        cold_agg_df.union(aggregate(rows.filter(is_hot), *keys))
        if hot_hashes
        else cold_agg_df
    )
