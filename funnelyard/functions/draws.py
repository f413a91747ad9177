"""Deterministic pseudo-random values derived only from a seed and a row's keys.

`rand(seed)` depends on partitioning, so a task retry or a different cluster size can change its output.
Hashing avoids this. The `salt` keeps values for different use cases independent under the same seed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from funnelyard.functions import ColumnOrName

DEFAULT_SEED = 42


def seeded_hash(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a deterministic pseudo-random 64-bit integer."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def seeded_uniform(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a deterministic pseudo-random number, uniformly distributed in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(2**53)
