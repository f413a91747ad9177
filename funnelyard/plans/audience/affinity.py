"""Lookalike scores and adjusted conversion rates from the bipartite customer-campaign graph.

Both problems couple one unknown per customer with one per campaign. The customer unknowns can be
eliminated exactly, leaving a linear system over campaigns with a weighted co-occurrence matrix. The
events are therefore shuffled once, and the iterations run over a table with one row per campaign.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_if, explode, when

from funnelyard.functions.numbers import safe_ratio, sum_where
from funnelyard.operators.baskets import make_cooccurrence_matvec, build_baskets
from funnelyard.operators.joins import skew_join
from funnelyard.operators.matrix import solve_conjugate_gradient
from funnelyard.schemas import CONTACT_KEY
from funnelyard.workspace import materialize


def compute_lookalike_scores(
    events: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score customers who clicked but never converted, using personalized PageRank seeded on converters.

    Converters start with a score of 1. In each step, customers distribute their score evenly over the
    campaigns they clicked, and campaigns distribute it evenly back. A customer's new score is `damping`
    times the amount received plus `1 - damping` times their initial score.
    """
    engaged_events = events.filter(col("clicked") | col("converted"))
    clicked_campaign = when(col("clicked"), col("campaign_id"))
    clickers = (
        build_baskets(
            engaged_events, col("customer_id"), clicked_campaign, mark=col("converted")
        )
        .filter(col("degree") > 0)
        .select(
            "owner",
            "items",
            "degree",
            (1 / col("degree")).alias("weight"),
            col("has_mark").alias("converter"),
        )
    )
    clickers = materialize(clickers, "clickers")
    edges = clickers.withColumn("item", explode("items"))
    campaign_aggs = count("*").alias("audience"), sum_where(
        col("converter"), "weight"
    ).alias("from_converters")
    audience_size = col("audience")
    seed_score = col("from_converters")
    # `factor` is the score a campaign propagates to each of its customers.
    campaigns = materialize(
        edges.groupBy("item")
        .agg(*campaign_aggs)
        .withColumn("factor", seed_score / audience_size),
        "step",
    )
    matvec = make_cooccurrence_matvec(clickers)
    campaign_score = damping * col("product") + (1 - damping) * seed_score
    for _ in range(steps - 1):
        campaigns = materialize(
            matvec(campaigns)
            .withColumn("factor", campaign_score / audience_size)
            .drop("product"),
            "step",
        )

    contributions = campaigns.select("item", (damping * col("factor")).alias("payout"))
    return (
        skew_join(edges.filter(~col("converter")), contributions, ["item"])
        .groupBy(col("owner").alias("customer_id"))
        .agg(count("*").alias("clicked_campaigns"), F.sum("payout").alias("score"))
    )


def compute_adjusted_conversion(events: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Compute each campaign's conversion rate, adjusted for its customers' overall propensity to convert.

    Ridge regression models conversion as the overall rate plus a campaign effect plus a customer effect.
    `adjusted_rate` excludes the customer effect. The estimate is descriptive, not causal.
    """
    contact_events = events.dropna(subset=CONTACT_KEY)
    customers = build_baskets(
        contact_events, col("customer_id"), col("campaign_id"), mark=col("converted")
    )
    customers = materialize(
        customers.withColumn("weight", 1 / (col("degree") + penalty)), "contacted"
    )
    totals = (
        customers.withColumn("item", explode("items"))
        .groupBy("item")
        .agg(
            count("*").alias("contacts"),
            count_if(array_contains("marked", col("item"))).alias("conversions"),
            F.sum(col("degree") * col("weight")).alias("audience_contacts"),
            F.sum(col("marks") * col("weight")).alias("audience_conversions"),
        )
    )
    totals = materialize(totals, "totals")
    overall_rate = (
        totals.agg(safe_ratio(F.sum("conversions"), F.sum("contacts"))).first()[0]
        or 0.0
    )
    contacts = col("contacts")
    conversions = col("conversions")
    excess_conversions = (
        conversions
        - col("audience_conversions")
        - overall_rate * (contacts - col("audience_contacts"))
    )
    linear_system = totals.withColumns(
        {"diagonal": contacts + penalty, "target": excess_conversions}
    )
    return solve_conjugate_gradient(
        make_cooccurrence_matvec(customers), linear_system
    ).select(
        col("item").alias("campaign_id"),
        "contacts",
        (conversions / contacts).alias("conversion_rate"),
        (overall_rate + col("solution")).alias("adjusted_rate"),
    )
