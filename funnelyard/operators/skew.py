"""Detection of hot keys, which have too many rows for a single task."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit, map_from_arrays, when, xxhash64

logger = logging.getLogger(__name__)

KEY_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class HotKeys:
    """Maps each hot key's hash to the number of shuffle partitions its rows would fill."""

    partitions_filled: dict[int, int]

    def include(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows whose `keys` columns match a hot key."""
        return xxhash64(*keys).isin(list(self.partitions_filled))

    def fill(self, keys: Sequence[str]) -> Column:
        """Return the number of partitions a row's key would fill, or null if the key is not hot."""
        hashes, counts = (
            lit(list(values)) for values in zip(*self.partitions_filled.items())
        )
        return when(
            self.include(keys),
            map_from_arrays(hashes.cast("array<long>"), counts)[xxhash64(*keys)],
        )


def sample_keys(
    df: DataFrame, keys: Sequence[str], top_n: int
) -> tuple[int, dict[int, int]]:
    """Sample `df` and return the sample size and the counts of its `top_n` most frequent keys, by key hash."""
    sample_df = df.select(xxhash64(*keys).alias("key")).sample(
        KEY_SAMPLE_FRACTION, seed=0
    )
    key_counts = dict(
        sample_df.rollup("key").count().orderBy(desc("count"), "key").take(top_n + 1)
    )
    return key_counts.pop(None, 0), key_counts


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys, including null, that each exceed the average shuffle partition size, or None if none do.

    There are always fewer hot keys than partitions. They are detected eagerly from a sample, which affects
    only the physical plan, never the result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size, key_counts = sample_keys(df, keys, num_partitions)
    samples_per_partition = sample_size / num_partitions
    hot_counts = {
        key: count for key, count in key_counts.items() if count > samples_per_partition
    }
    if not hot_counts:
        return None
    logger.info("splitting %d hot values of %s", len(hot_counts), ", ".join(keys))
    return HotKeys(
        {
            key: math.ceil(count / samples_per_partition)
            for key, count in hot_counts.items()
        }
    )
