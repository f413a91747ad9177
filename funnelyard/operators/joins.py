"""Joins between large fact tables and their dimensions that avoid row fan-out and hot-key skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from funnelyard.functions import alias_columns
from funnelyard.functions.numbers import zero_fill
from funnelyard.operators.grouping import aggregate_partitioned, estimate_task_count
from funnelyard.operators.keys import check_many_to_one
from funnelyard.operators.skew import find_hot_keys
from funnelyard.sizes import fits_broadcast
from funnelyard.workspace import materialize

# Use more salts than strictly needed, so that two salts hashing to the same partition do not cause skew.
SALTS_PER_PARTITION = 8


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    also: Column | None = None,
    like: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Equi-join `rows`, whose join keys may be skewed, to a `lookup` with few rows per key.

    A lookup within the broadcast threshold is broadcast. Otherwise hot keys are salted by source partition ID,
    which is stable across task retries, and only their lookup rows are replicated, in proportion to each key's
    frequency. Adaptive query execution cannot split a skewed join whose other side is an aggregate.

    `how` is inner, left, left_semi or left_anti, and `also` is an additional join condition. Hot keys are
    detected in `rows`, or in `like`, a DataFrame with the same keys that is cheaper to scan. If
    `may_broadcast` is false, the lookup is shuffled regardless of its estimated size.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    lookup = lookup.withColumnsRenamed(key_aliases)
    conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if also is not None:
        conditions.append(also)

    if may_broadcast and fits_broadcast(lookup):
        lookup = broadcast(lookup)
    elif hot_keys := find_hot_keys(rows if like is None else like, keys):
        salt = zero_fill(
            spark_partition_id() % (SALTS_PER_PARTITION * hot_keys.fill(keys))
        )
        max_salt = zero_fill(
            SALTS_PER_PARTITION * hot_keys.fill(list(key_aliases.values())) - 1
        )
        rows = rows.withColumn("_salt", salt)
        lookup = lookup.withColumn("_slice", explode(sequence(lit(0), max_salt)))
        conditions.append(col("_salt") == col("_slice"))
    if not may_broadcast:
        lookup = lookup.hint("merge")
    return rows.join(lookup, conditions, how).drop(
        "_salt", "_slice", *key_aliases.values()
    )


def materialize_if_large(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup estimated to be too large to broadcast, so that its actual size decides the join strategy.

    The planner estimates a filter or aggregate to be about as large as its input, however few rows remain.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup, "lookup")


def lookup_join(
    fact: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Left-join dimension columns onto a fact table, after validating that the join is many-to-one."""
    check_many_to_one(dimension, key)
    return skew_join(fact, dimension.select(key, *columns), [key])


def flag_unmatched(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    flag_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `flag_col`, true where the key is null or missing from `parent`. `parent` may contain duplicate keys.

    Millions of IDs can compress to below the broadcast threshold, so the row count is also checked before broadcasting.
    """
    parent_keys = aggregate_partitioned(parent.select(key), [key]).withColumn(
        flag_col, lit(False)
    )
    is_size_underestimated = (
        fits_broadcast(parent_keys) and estimate_task_count(parent.count()) > 1
    )
    joined_df = skew_join(
        child, parent_keys, [key], like=like, may_broadcast=not is_size_underestimated
    )
    return joined_df.withColumn(flag_col, col(flag_col).isNull())


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the rows of `child` whose key is null or missing from `parent`."""
    return skew_join(child, parent.select(key).distinct(), [key], "left_anti")


def join_fact_aggregates(
    dimension: DataFrame,
    key: str,
    facts: Sequence[tuple[DataFrame, Mapping[str, Column]]],
) -> DataFrame:
    """Left-join measures from several fact tables onto a dimension, filling missing numeric measures with 0.

    Each fact table is aggregated to the dimension's grain separately, which prevents fan-out between
    facts and partially aggregates hot keys before any shuffle.
    """
    for fact, measures in facts:
        aggregated_df = fact.groupBy(key).agg(*alias_columns(measures))
        dimension = dimension.join(aggregated_df, key, "left")
    return dimension.fillna(
        0, subset=[name for _, measures in facts for name in measures]
    )
