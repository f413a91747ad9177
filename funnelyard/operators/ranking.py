"""Row numbering, ranking, top-k and exact quantiles without sorting a large table or group in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    floor,
    lit,
    log1p,
    shiftright,
    signum,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from funnelyard.functions import ColumnOrName
from funnelyard.functions.labels import format_id
from funnelyard.operators.joins import skew_join
from funnelyard.sizes import fits_single_task

# A 64-bit value is split into 16, 24 and 24 bits, so no window partition exceeds 2**24 rows.
BLOCK_BITS = (16, 24)
TOP_K_SALTS = 256
BUCKET_BITS = 12
RANK_STEPS = 2**24


def running_total(
    df: DataFrame,
    weight: Column,
    order: Column,
    by: Sequence[str] = (),
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add the cumulative sum of `weight` within each `by` group as `running_total`, and its total as `group_total`.

    `order` must be a non-null integer that is unique within its group. Values that differ only in their lowest
    `block_bits[0]` bits form a block that is summed by one task. Block totals are accumulated recursively
    using the remaining `block_bits`, then added back as offsets.
    """
    # Wrapping the group columns in a struct makes the join key null-safe.
    group_key = struct(lit(0).alias("_all"), *by)
    # With a nullable sort key, the planner would infer different filters per level and aggregate the blocks twice.
    sort_key = coalesce(order.cast("long"), lit(0))
    df = df.withColumns({"_group": group_key, "_at": sort_key, "_weight": weight})
    return _with_running_total(df, block_bits).drop("_group", "_at", "_weight")


def _with_running_total(df: DataFrame, block_bits: Sequence[int]) -> DataFrame:
    def cumulative_sum(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("_at")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_weight").over(window)

    if not block_bits:
        group_total = F.sum("_weight").over(Window.partitionBy("_group"))
        return df.withColumns(
            {"running_total": cumulative_sum("_group"), "group_total": group_total}
        )
    df = df.withColumn("_block", shiftright("_at", block_bits[0]))
    block_totals = df.groupBy("_group", col("_block").alias("_at")).agg(
        F.sum("_weight").alias("_weight")
    )
    offset = col("running_total") - col("_weight")
    offsets = _with_running_total(block_totals, block_bits[1:]).select(
        "_group", col("_at").alias("_block"), offset.alias("_offset"), "group_total"
    )
    return (
        df.withColumn("running_total", cumulative_sum("_group", "_block"))
        .join(offsets, ["_group", "_block"])
        .withColumn("running_total", col("running_total") + col("_offset"))
        .drop("_block", "_offset")
    )


def with_sequence_ids(
    df: DataFrame, output_col: str, order_by: str, prefix: str, width: int
) -> DataFrame:
    """Add consecutive IDs starting at 1, such as TRX-000001, ordered by the unique integer column `order_by`."""
    numbered_df = running_total(df, lit(1), col(order_by))
    return numbered_df.select(
        *df.columns, format_id(prefix, "running_total", width).alias(output_col)
    )


def with_rank(df: DataFrame, output_col: str, value_col: str) -> DataFrame:
    """Add the descending rank of `value_col`: 1 plus the number of rows with a greater value, or null for nulls.

    Small inputs are ranked with a single window. Otherwise rows are counted per distinct value, and the values are
    assigned to narrow log-scale buckets and ranked within each, offset by the running total of the higher buckets.
    """
    if fits_single_task(df):
        rank = F.rank().over(Window.orderBy(desc_nulls_last(value_col)))
        return df.withColumn(output_col, when(col(value_col).isNotNull(), rank))
    bucket = floor(-signum(value_col) * log1p(F.abs(value_col)) * RANK_STEPS)
    counts = (
        df.dropna(subset=value_col)
        .groupBy(value_col)
        .count()
        .withColumn("step", bucket)
    )
    buckets = running_total(
        counts.groupBy("step").agg(F.sum("count").alias("size")),
        col("size"),
        col("step"),
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("step").orderBy(value_col)
    )
    ranks = counts.join(buckets, "step").select(
        value_col,
        (col("running_total") - cumulative_count + 1).cast("int").alias(output_col),
    )
    return skew_join(df, ranks, [value_col])


def grand_total(df: DataFrame, value: Column) -> Column:
    """Return a column expression for the sum of `value` over all rows of `df`."""
    return (
        F.sum(value).over(Window.partitionBy())
        if fits_single_task(df)
        else df.agg(F.sum(value)).scalar()
    )


def with_group_row_number(
    df: DataFrame, output_col: str, by: str, key: str
) -> DataFrame:
    """Add consecutive row numbers from 1 within each non-null group, in an order determined by the unique `key`.

    Each group is split into hash buckets. A bucket is numbered by one task and offset by the total size
    of the preceding buckets.
    """
    bucketed_df = _with_hash_bucket(df, key)
    offset = F.sum("count").over(Window.partitionBy(by).orderBy("_shelf")) - col(
        "count"
    )
    offsets = (
        bucketed_df.groupBy(by, "_shelf")
        .count()
        .select(by, "_shelf", offset.alias("_offset"))
    )
    return (
        bucketed_df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(by, "_shelf").orderBy(key)),
        )
        .join(offsets, [by, "_shelf"])
        .select(*df.columns, (col(output_col) + col("_offset")).alias(output_col))
    )


def count_group_rows(df: DataFrame, output_col: str, by: str, key: str) -> DataFrame:
    """Count the rows per group, reusing the bucket counts of `with_group_row_number` when both are in one plan."""
    return (
        _with_hash_bucket(df, key)
        .groupBy(by, "_shelf")
        .count()
        .groupBy(by)
        .agg(F.sum("count").alias(output_col))
    )


def _with_hash_bucket(df: DataFrame, key: str) -> DataFrame:
    # Unlike modulo, a bitmask is non-nullable, so no plan branch gets its own null filter and all share one scan.
    return df.withColumn("_shelf", xxhash64(key).bitwiseAND(2**BUCKET_BITS - 1))


def top_k_per_group(
    df: DataFrame,
    output_col: str,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
) -> DataFrame:
    """Return the first `k` rows of each group by `order`, numbered from 1 in `output_col`.

    For a small `k`, Spark applies a window group limit to each input partition before the shuffle. At or above
    the threshold for that optimization, groups are salted and limited per salt first.
    """

    def keep_top_k(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(output_col, row_number).filter(col(output_col) <= k)

    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_df = df.withColumn("_slice", spark_partition_id() % TOP_K_SALTS)
        df = keep_top_k(salted_df, *by, "_slice").drop("_slice")
    return keep_top_k(df, *by)


def exact_quantiles(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    also: Sequence[Column] = (),
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Compute exact quantiles per group: for each q, the smallest value whose cumulative frequency is at least q.

    `histogram` has one row per group and integer value in `value_col`, with its `count`. `also` holds
    additional aggregates over those rows.
    """

    def reaches_quantile(q: Fraction) -> Column:
        return col("running_total") * q.denominator >= col("group_total") * q.numerator

    quantile_aggs = [
        F.min(when(reaches_quantile(q), col(value_col))).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        running_total(histogram, col("count"), col(value_col), by, block_bits)
        .groupBy(*by)
        .agg(*also, *quantile_aggs)
    )
