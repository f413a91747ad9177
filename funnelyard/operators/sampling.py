"""Deterministic sampling and splits. Results depend on row keys and the seed, never on the partitioning."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from funnelyard.functions import ColumnOrName
from funnelyard.functions.draws import DEFAULT_SEED, seeded_hash, seeded_uniform
from funnelyard.functions.labels import first_matching_label, is_true, map_lookup
from funnelyard.operators.ranking import top_k_per_group


def sample_per_group(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    max_samples: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to `max_samples` rows from each group without replacement, numbered from 1 in `draw_no`."""
    hashed_df = df.withColumn("_lot", seeded_hash(seed, "sample", *by, key))
    return top_k_per_group(hashed_df, "draw_no", by, ["_lot", key], max_samples).drop(
        "_lot"
    )


def sample_positions(
    size: Column, max_samples: int, seed: int, drawer: Column
) -> Column:
    """Return an array of min(`max_samples`, `size`) distinct random positions from 1 to `size`, keyed by `drawer`.

    The cost scales with `max_samples`, not `size`. A small population is permuted in full. A larger one is
    oversampled with replacement and deduplicated; each draw is then new with probability at least 3/4,
    so the probability of getting too few distinct positions is below 1e-30.
    """

    def hash_index(index: Column) -> Column:
        return seeded_hash(seed, "positions", drawer, index)

    hashes = transform(
        sequence(lit(1), size),
        lambda i: struct(hash_index(i).alias("lot"), i.alias("at")),
    )
    draws = transform(
        sequence(lit(1), lit(3 * max_samples + 64)),
        lambda n: pmod(hash_index(n), size) + 1,
    )
    positions = when(size <= 4 * max_samples, sort_array(hashes)["at"]).otherwise(
        array_distinct(draws)
    )
    return F.slice(positions, 1, max_samples)


def assign_by_weight(
    df: DataFrame,
    output_col: str,
    key: str,
    weights: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each key a random label from `weights` in `output_col`, with probability proportional to its weight."""
    if not weights or min(weights.values()) < 0 or max(weights.values()) == 0:
        raise ValueError("weights must not be negative, and one must be positive")
    bounds = list(accumulate(weights.values()))
    random_value = seeded_uniform(seed, "assign", key)
    conditions = {
        label: random_value < bound / bounds[-1]
        for label, bound in zip(weights, bounds, strict=True)
    }
    return df.withColumn(output_col, first_matching_label(conditions))


def flag_stratified_sample(
    df: DataFrame,
    stratum_col: str,
    key: ColumnOrName,
    rates: Mapping[str, float],
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Add the stratum's `sample_rate` and a `sampled` flag that is true with that probability.

    A stratum without a rate is never sampled, or fails the job if `strict` is set.
    """
    if not all(0 <= rate <= 1 for rate in rates.values()):
        raise ValueError("rates must lie between 0 and 1")
    with_rate_df = df.withColumn(
        "sample_rate", map_lookup(stratum_col, rates, strict).cast("double")
    )
    return with_rate_df.withColumn(
        "sampled", is_true(seeded_uniform(seed, "stratify", key) < col("sample_rate"))
    )
