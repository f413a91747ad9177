"""Deduplication and key checks. All are aggregations, so hot keys are partially aggregated before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct

from funnelyard.errors import DuplicateKeyError
from funnelyard.functions.labels import any_of
from funnelyard.operators.frames import union_all
from funnelyard.operators.grouping import aggregate_partitioned


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with its row count in `copies` and a `conflict` flag set if its rows differ.

    Rows with a null in any key column are dropped. Without a conflict, the output row matches the input rows.
    Each column is aggregated independently, which avoids a sort for tables of boolean and numeric columns.
    """

    def has_conflict(name: str) -> Column:
        has_nulls = count(name) < count("*")
        return (count(name) > 0) & (has_nulls | (F.min(name) < F.max(name)))

    value_cols = [name for name in rows.columns if name not in keys]
    stats = [
        count("*").alias("copies"),
        any_of(map(has_conflict, value_cols)).alias("conflict"),
    ]
    deduped_df = (
        rows.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*stats, *(F.min(name).alias(name) for name in value_cols))
    )
    return deduped_df.select(*rows.columns, "copies", "conflict")


def deduplicate_and_drop_conflicts(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key, dropping keys that have conflicting rows."""
    return (
        deduplicate_by_key(rows, [key]).filter(~col("conflict")).select(*rows.columns)
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by the `version` columns. A null version counts as the oldest."""
    value_cols = [
        name for name in rows.columns if name not in keys and name not in version
    ]
    return (
        rows.groupBy(*keys)
        .agg(F.max(struct(*version, *value_cols)).alias("_latest"))
        .select(*(name if name in keys else f"_latest.{name}" for name in rows.columns))
    )


def count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def count_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their `row_count`. Null is treated as a regular key value."""
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def profile_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Like `count_duplicate_keys`, but also return `distinct_rows`, where 1 means the rows are exact duplicates.

    `extra_aggs` are additional aggregates over each key's distinct rows and their `copies`.
    """
    return (
        count_row_occurrences(rows)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            *extra_aggs,
        )
        .filter(col("row_count") > 1)
    )


def missing_keys(
    children: Mapping[str, DataFrame], parent: DataFrame, key: str
) -> DataFrame:
    """Return each named child's distinct keys that are missing from `parent`, as a null-safe set difference."""
    child_keys = [
        child.select(key, lit(True).alias(name)) for name, child in children.items()
    ]
    all_keys = union_all([parent.select(key, lit(True).alias("_parent")), *child_keys])
    key_flags = aggregate_partitioned(
        all_keys, [key], *(bool_or(name).alias(name) for name in ("_parent", *children))
    )
    missing_by_child = key_flags.filter(col("_parent").isNull()).unpivot(
        key, list(children), "child", "uses_it"
    )
    return missing_by_child.filter("uses_it").select("child", key)


def check_many_to_one(dimension: DataFrame, key: str) -> None:
    """Raise `DuplicateKeyError` if the dimension has any duplicate key, even one that no fact row references."""
    examples = [
        row[key] for row in count_duplicate_keys(dimension, [key]).orderBy(key).take(5)
    ]
    if examples:
        raise DuplicateKeyError(
            f"{key} is not unique; among the repeated values: {examples}"
        )
