"""Bootstrap confidence intervals for each campaign's return on ad spend (ROAS).

A resample draws n of a campaign's n amounts with replacement. Only the number of draws per distinct amount
matters, so transactions are first aggregated into a histogram, which is then sharded. Each shard uses the
campaign's seed to derive the same multinomial allocation of the n draws across shards, then samples its
own allocation. The resampling is exact, and no task has to hold an entire campaign in memory.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    count,
    get,
    pmod,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from funnelyard.functions.draws import DEFAULT_SEED, seeded_hash
from funnelyard.functions.numbers import from_cents, to_cents
from funnelyard.operators.joins import skew_join
from funnelyard.sizes import get_total_cores
from funnelyard.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_RESAMPLES = 1_000
AMOUNTS_PER_SHARD = 1_024
# Up to this mean count per distinct amount, sampling individual values is faster than multinomial sampling.
LOW_COUNT_THRESHOLD = 4


def bootstrap_roas_interval(
    transactions: DataFrame,
    campaigns: DataFrame,
    confidence: float = 0.95,
    resamples: int = NUM_RESAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return `roas`, `roas_low` and `roas_high` for each campaign with a positive budget and a non-null amount."""
    budgets = campaigns.select("campaign_id", "budget").filter(col("budget") > 0)
    amounts = transactions.select(
        "campaign_id", to_cents("net_amount").alias("cents")
    ).dropna()
    histogram = materialize(amounts.groupBy("campaign_id", "cents").count(), "amounts")
    totals = histogram.groupBy("campaign_id").agg(
        F.sum("count").alias("amount_count"),
        F.sum(col("cents") * col("count")).alias("roas"),
        ceil(count("*") / AMOUNTS_PER_SHARD).alias("shard_count"),
    )
    shards = (
        skew_join(
            histogram, totals.select("campaign_id", "shard_count"), ["campaign_id"]
        )
        .groupBy("campaign_id", pmod(F.hash("cents"), "shard_count").alias("shard"))
        .agg(
            sort_array(collect_list(struct("cents", "count"))).alias("amounts"),
            F.sum("count").alias("size"),
        )
    )
    shard_sizes = shards.groupBy("campaign_id").agg(
        sort_array(collect_list(struct("shard", "size"))).alias("all")
    )
    tail_count = int(resamples * (1 - confidence) / 2)
    bounds = (
        shards.join(shard_sizes, "campaign_id")
        # Shards are small but CPU-intensive, so repartition explicitly to stop AQE from coalescing partitions.
        .repartition(
            get_total_cores(transactions.sparkSession), xxhash64("campaign_id", "shard")
        )
        .select(
            "campaign_id",
            shiftrightunsigned(seeded_hash(seed, "resample", "campaign_id"), 1).alias(
                "seed"
            ),
            (array_position("all.shard", col("shard")) - 1).alias("position"),
            col("all.size").alias("sizes"),
            col("amounts.cents").alias("cents"),
            col("amounts.count").alias("counts"),
        )
        .mapInArrow(
            partial(_resample_shards, resamples=resamples),
            "campaign_id string, sums array<bigint>",
        )
        .select("campaign_id", posexplode("sums").alias("resample", "cents"))
        .groupBy("campaign_id", "resample")
        .agg(F.sum("cents").alias("cents"))
        .groupBy("campaign_id")
        .agg(sort_array(collect_list("cents")).alias("sums"))
        .withColumns(
            {
                "roas_low": get("sums", tail_count),
                "roas_high": get("sums", resamples - 1 - tail_count),
            }
        )
    )
    roas_columns = [
        (from_cents(name) / col("budget")).alias(name)
        for name in ("roas", "roas_low", "roas_high")
    ]
    totals_with_bounds = totals.join(bounds, "campaign_id").join(budgets, "campaign_id")
    return totals_with_bounds.select("campaign_id", "amount_count", *roas_columns)


def _resample_shards(
    batches: Iterator[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inputs = [
            batch[name] for name in ("seed", "position", "sizes", "cents", "counts")
        ]
        sums = [
            _compute_shard_sums(
                seed.as_py(),
                shard_index.as_py(),
                *(array.values.to_numpy() for array in arrays),
                resamples,
            )
            for seed, shard_index, *arrays in zip(*inputs, strict=True)
        ]
        yield pa.record_batch(
            [batch["campaign_id"], pa.array(sums, pa.list_(pa.int64()))],
            ["campaign_id", "sums"],
        )


def _compute_shard_sums(
    seed: int,
    shard_index: int,
    shard_sizes: np.ndarray,
    cents: np.ndarray,
    counts: np.ndarray,
    resamples: int,
) -> np.ndarray:
    """Return one shard's contribution to the revenue of each resample, in cents."""
    draw_counts = np.random.default_rng([0, seed]).multinomial(
        shard_sizes.sum(), shard_sizes / shard_sizes.sum(), resamples
    )[:, shard_index]
    rng = np.random.default_rng([shard_index + 1, seed])
    if counts.mean() > LOW_COUNT_THRESHOLD:
        return rng.multinomial(draw_counts, counts / counts.sum()) @ cents
    sampled_cents = np.concatenate(
        [[0], rng.choice(np.repeat(cents, counts), draw_counts.sum())]
    )
    return np.diff(sampled_cents.cumsum()[draw_counts.cumsum()], prepend=0)
