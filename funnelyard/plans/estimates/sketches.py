"""Distinct counts, quantiles, overlaps and frequent items computed with Spark's built-in sketches.

Each task aggregates its own partition, so only the sketches are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    month,
    percentile_approx,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    year,
)

from funnelyard.functions.dates import month_start
from funnelyard.functions.numbers import zero_fill
from funnelyard.plans.measures import cube_by_filters, filter_dated_purchases
from funnelyard.schemas import CONTACT_KEY
from funnelyard.sizes import get_total_cores
from funnelyard.workspace import materialize

# Log2 of the sketch sizes. The standard error is 0.8% for distinct counts and at most 0.006 for Jaccard similarity.
COUNT_SKETCH_BITS = 14
OVERLAP_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
ORDER_VALUE_QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
CAMPAIGNS_PER_BAND = 32


def _customer_hash(condition: Column | None = None) -> Column:
    """Hash the customer ID, since sketches skip empty strings. Null if the ID is null or `condition` is not met."""
    has_customer_id = col("customer_id").isNotNull()
    return when(
        has_customer_id if condition is None else has_customer_id & condition,
        xxhash64("customer_id"),
    )


def build_reach_sketches(events: DataFrame) -> DataFrame:
    """Return each campaign's exact `contacts` count and HLL sketches of its `reached` and `converted` customers."""
    return events.groupBy("campaign_id").agg(
        count("*").alias("contacts"),
        hll_sketch_agg(_customer_hash(), COUNT_SKETCH_BITS).alias("reached"),
        hll_sketch_agg(_customer_hash(col("converted")), COUNT_SKETCH_BITS).alias(
            "converted"
        ),
    )


def _reach_aggregates() -> list[Column]:
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_customers")
        for name in ("reached", "converted")
    ]
    return [zero_fill(F.sum("contacts")).alias("contacts"), *estimates]


def estimate_combined_reach(
    sketches: DataFrame, campaign_ids: Sequence[str]
) -> DataFrame:
    """Return one row with the combined reach of the given campaigns, using the output of `build_reach_sketches`."""
    return sketches.filter(col("campaign_id").isin(list(campaign_ids))).agg(
        *_reach_aggregates()
    )


def estimate_reach_by_filters(sketches: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Estimate combined reach for every dashboard filter combination, using the output of `build_reach_sketches`."""
    return cube_by_filters(sketches.join(campaigns, "campaign_id"), _reach_aggregates())


def estimate_monthly_buyers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, over the trailing three months and to date.

    The unpartitioned windows only process one row per month.
    """
    monthly_sketches = (
        filter_dated_purchases(transactions)
        .groupBy(month_start("transaction_date").alias("purchase_month"))
        .agg(
            count("*").alias("transaction_rows"),
            hll_sketch_agg(_customer_hash(), COUNT_SKETCH_BITS).alias("ids"),
        )
    )
    month_window = Window.orderBy(year("purchase_month") * 12 + month("purchase_month"))
    return monthly_sketches.select(
        "purchase_month",
        "transaction_rows",
        hll_sketch_estimate("ids").alias("buyers"),
        hll_sketch_estimate(
            hll_union_agg("ids").over(month_window.rangeBetween(-2, 0))
        ).alias("buyers_3m"),
        hll_sketch_estimate(hll_union_agg("ids").over(month_window)).alias(
            "buyers_to_date"
        ),
    )


def estimate_order_value_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate net amount quantiles per campaign. Each estimate is an observed amount, not an interpolation."""
    estimates = percentile_approx(
        "net_amount", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        transactions.filter(col("net_amount").isNotNull())
        .groupBy("campaign_id")
        .agg(
            count("*").alias("amount_count"),
            *(estimates[i].alias(name) for i, name in enumerate(ORDER_VALUE_QUANTILES)),
        )
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of campaign audiences. The result is exact if they fit in their sketches.

    Returns one row per campaign pair. Campaigns are hashed into bands, and the sketches are self-joined
    using the pair of bands as the join key. Each sketch is therefore shuffled once per band pair instead
    of once per campaign pair, and no broadcast is needed.
    """
    sketches = (
        events.dropna(subset=CONTACT_KEY)
        .groupBy("campaign_id")
        .agg(theta_sketch_agg(_customer_hash(), OVERLAP_SKETCH_BITS).alias("sketch"))
    )
    sketches = materialize(sketches, "audiences")
    num_bands = sketches.count() // CAMPAIGNS_PER_BAND + 1
    band = pmod(F.hash("campaign_id"), lit(num_bands))

    def build_join_side(side: str, other_side: str, other_bands: Column) -> DataFrame:
        replicated = sketches.select(
            col("campaign_id").alias(side),
            col("sketch").alias(f"{side}_sketch"),
            theta_sketch_estimate("sketch").alias(f"{side}_size"),
            band.alias(f"{side}_band"),
            explode(other_bands).alias(f"{other_side}_band"),
        )
        return replicated.repartition(
            get_total_cores(events.sparkSession), "row_band", "column_band"
        )

    row_side = build_join_side("row", "column", sequence(band, lit(num_bands - 1)))
    column_side = build_join_side("column", "row", sequence(lit(0), band))
    union_size = col("row_size") + col("column_size") - col("shared")
    return (
        row_side.join(column_side.hint("shuffle_hash"), ["row_band", "column_band"])
        .filter((col("row_band") < col("column_band")) | (col("row") < col("column")))
        .withColumn(
            "shared",
            theta_sketch_estimate(theta_intersection("row_sketch", "column_sketch")),
        )
        .select(
            least("row", "column").alias("campaign_a"),
            greatest("row", "column").alias("campaign_b"),
            least(col("shared") / union_size, lit(1.0)).alias("jaccard"),
        )
    )


def find_frequent_buyers(
    transactions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the customers who account for at least `min_share` of the transaction rows with a non-null customer ID.

    The first pass keeps 2 / `min_share` counters per task and yields candidates with no false negatives.
    The second pass counts the candidates exactly. Neither pass shuffles the other customers.
    """
    buyers = transactions.select("customer_id").dropna()
    candidates = buyers.freqItems(["customer_id"], min_share / 2).select(
        explode("customer_id_freqItems").alias("id")
    )
    return (
        buyers.join(broadcast(candidates), col("customer_id") == col("id"), "left")
        .groupBy(col("id").alias("customer_id"))
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .filter(
            col("customer_id").isNotNull()
            & (col("estimated_rows") / col("total_rows") >= min_share)
        )
    )
