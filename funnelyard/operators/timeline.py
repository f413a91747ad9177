"""Skew-tolerant window functions over time-ordered rows, for keys too large to sort in a single task."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from funnelyard.functions import alias_columns
from funnelyard.functions.numbers import zero_fill
from funnelyard.operators.skew import HotKeys, find_hot_keys
from funnelyard.sizes import fits_single_task
from funnelyard.workspace import materialize


@dataclass(frozen=True)
class TimelineScan(ABC):
    """A window function over `value` in preceding or following rows that can be computed per range partition."""

    value: Column

    @abstractmethod
    def summarize(self, value: Column, sort_key: Column) -> Column:
        """Aggregate a key's rows in one range partition into a single summary value."""

    @abstractmethod
    def look(
        self, value: Column, preceding: WindowSpec, following: WindowSpec
    ) -> Column:
        """Evaluate over the preceding or following rows or summaries. Both frames end adjacent to the current row."""

    @abstractmethod
    def combine(self, local: Column, cross_partition: Column) -> Column:
        """Merge the result from a row's own partition with the result from all other partitions."""


class PreviousValue(TimelineScan):
    """The last non-null `value` before the current row."""

    def summarize(self, value: Column, sort_key: Column) -> Column:
        return max_by(value, when(value.isNotNull(), sort_key))

    def look(
        self, value: Column, preceding: WindowSpec, following: WindowSpec
    ) -> Column:
        return last(value, ignorenulls=True).over(preceding)

    def combine(self, local: Column, cross_partition: Column) -> Column:
        return coalesce(local, cross_partition)


class NextValue(PreviousValue):
    """The first non-null `value` after the current row."""

    def summarize(self, value: Column, sort_key: Column) -> Column:
        return min_by(value, when(value.isNotNull(), sort_key))

    def look(
        self, value: Column, preceding: WindowSpec, following: WindowSpec
    ) -> Column:
        return last(value, ignorenulls=True).over(following)


class PrecedingSum(TimelineScan):
    """The sum of `value` over all preceding rows, or 0 if there are none."""

    def summarize(self, value: Column, sort_key: Column) -> Column:
        return F.sum(value)

    def look(
        self, value: Column, preceding: WindowSpec, following: WindowSpec
    ) -> Column:
        return zero_fill(F.sum(value).over(preceding))

    def combine(self, local: Column, cross_partition: Column) -> Column:
        return local + zero_fill(cross_partition)


def find_timeline_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Find the hot keys for `scan_timeline`, skipping detection if a single task can sort the whole input."""
    return None if fits_single_task(rows.select(*keys)) else find_hot_keys(rows, keys)


def scan_timeline(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_keys: HotKeys | None,
    **scans: TimelineScan
) -> DataFrame:
    """Add a column for each of `scans`, computed over the rows that share the same non-null `keys`.

    `order` lists the sort columns, usually a timestamp and its tie-breakers. Nulls sort first.

    The result is equivalent to a window partitioned by `keys`. However, rows with `hot_keys` are split into range
    partitions of similar size, however they cluster in time, so each task sorts only one. Each partition is also
    aggregated to one summary row per key, and a second window over the summaries carries values across partitions.
    """

    def build_window_exprs(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        preceding = window.orderBy(*order_cols)
        following = window.orderBy(*map(desc, order_cols))
        return {
            name: scan.look(col(name), preceding, following)
            for name, scan in scans.items()
        }

    rows = rows.withColumns({name: scan.value for name, scan in scans.items()})
    if hot_keys is None:
        return rows.withColumns(build_window_exprs(keys, order))

    # Range boundaries come from a sample, so partition IDs are only stable once the rows are materialized.
    hot_df = rows.filter(hot_keys.include(keys)).repartitionByRange(*keys, *order)
    partitioned_df = materialize(
        hot_df.withColumn("_stretch", spark_partition_id()), "stretches"
    )
    summaries = {
        name: scan.summarize(col(name), struct(*order)) for name, scan in scans.items()
    }
    cross_partition_df = (
        partitioned_df.groupBy(*keys, "_stretch")
        .agg(*alias_columns(summaries))
        .select(
            *keys,
            "_stretch",
            struct(*alias_columns(build_window_exprs(keys, ["_stretch"]))).alias("_far")
        )
    )
    return (
        partitioned_df.withColumns(build_window_exprs([*keys, "_stretch"], order))
        .join(cross_partition_df, [*keys, "_stretch"])
        .withColumns(
            {
                name: scan.combine(col(name), col("_far")[name])
                for name, scan in scans.items()
            }
        )
        .select(*rows.columns)
        .union(
            rows.filter(~hot_keys.include(keys)).withColumns(
                build_window_exprs(keys, order)
            )
        )
    )
