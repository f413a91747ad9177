"""Recommend campaigns to each customer based on the responses of their peer group.

Peers share a segment, loyalty membership and last-clicked channel. Campaigns are ranked once per peer group,
which avoids pairwise customer comparisons and a customer-campaign cross join. If no peer has received a
campaign, its score falls back to the segment level, then to the global level.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    last,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from funnelyard.models.propensity import enrich_contacts
from funnelyard.operators.frames import add_up, union_all
from funnelyard.operators.joins import skew_join
from funnelyard.schemas import CUSTOMER_ATTRIBUTES
from funnelyard.sources.files import write_parquet
from funnelyard.workspace import materialize

NUM_OFFERS = 3
# Pseudo-count used to smooth a click rate towards the rate of the next coarser grouping.
PRIOR_CONTACTS = 100

_CAMPAIGN_ORDER = ["start_date", "campaign_id"]
_PEER_GROUP_SCHEMA = (
    "struct<customer_segment: string, loyalty_member: boolean, last_channel: string>"
)


def fit_peer_rankings(
    events: DataFrame, campaigns: DataFrame, customers: DataFrame, path: str
) -> DataFrame:
    """Write a `score` per customer group (`circle`) and campaign received. The global group covers all campaigns.

    The score is a smoothed click rate. Each contact is assigned to the customer's peer group as it was before
    that campaign, to avoid target leakage.
    """
    history_window = (
        Window.partitionBy("customer_id")
        .orderBy(*_CAMPAIGN_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    responses = (
        enrich_contacts(events, campaigns, customers)
        .withColumn(
            "last_channel",
            last(when(col("clicked"), col("channel")), ignorenulls=True).over(
                history_window
            ),
        )
        .groupBy(_peer_group(), "campaign_id", "channel")
        .agg(count("*").alias("contacts"), count_if("clicked").alias("clicks"))
    )

    def smoothed_rate(prior: Column, *partition_keys: str) -> Column:
        clicks, contacts = (
            F.sum(name).over(Window.partitionBy(*partition_keys))
            for name in ("clicks", "contacts")
        )
        return (clicks + PRIOR_CONTACTS * prior) / (contacts + PRIOR_CONTACTS)

    responses_by_level = responses.withColumn(
        "circle", explode(_peer_group_levels(col("peers")))
    ).drop("peers")
    all_campaigns = campaigns.select(
        "campaign_id",
        "channel",
        _peer_group_levels(lit(None).cast(_PEER_GROUP_SCHEMA))[2].alias("circle"),
    )
    counts = add_up(
        union_all([responses_by_level, all_campaigns]),
        ["circle", "campaign_id", "channel"],
    ).fillna(0)
    channel_rate = smoothed_rate(smoothed_rate(lit(0), "circle"), "circle", "channel")
    score = smoothed_rate(channel_rate, "circle", "channel", "campaign_id")
    return write_parquet(
        counts.select("circle", "campaign_id", score.alias("score")), path
    )


def recommend_campaigns(
    rankings: DataFrame,
    events: DataFrame,
    campaigns: DataFrame,
    customers: DataFrame,
    num_offers: int = NUM_OFFERS,
    as_of: date | str | None = None,
) -> DataFrame:
    """Return each customer's top `num_offers` campaigns, excluding those already received or ended before `as_of`.

    `as_of` defaults to the latest start date among sent campaigns.
    """
    if as_of is None:
        sent_campaigns = campaigns.join(
            events.select("campaign_id").distinct(), "campaign_id"
        ).filter("start_date <= end_date")
        as_of = sent_campaigns.agg(F.max("start_date").cast("string")).first()[
            0
        ] or str(date.min)
    open_campaigns = campaigns.filter(col("end_date") >= lit(as_of).cast("date"))
    click_order = when(
        col("clicked") & col("channel").isNotNull(), struct(*_CAMPAIGN_ORDER)
    )
    histories = (
        skew_join(
            events,
            campaigns.select("campaign_id", "channel", "start_date"),
            ["campaign_id"],
            "inner",
        )
        .groupBy("customer_id")
        .agg(
            collect_set("campaign_id").alias("received"),
            max_by("channel", click_order).alias("last_channel"),
        )
    )
    customer_profiles = customers.join(histories, "customer_id", "left").select(
        "customer_id", _peer_group(), coalesce("received", array()).alias("received")
    )
    customer_profiles = materialize(customer_profiles, "placed")
    rankings = (
        customer_profiles.select("peers")
        .distinct()
        .withColumn("circle", explode(_peer_group_levels(col("peers"))))
        .join(rankings.join(open_campaigns, "campaign_id", "left_semi"), "circle")
        .groupBy("peers", "campaign_id")
        .agg(min_by("score", "circle.width").alias("score"))
        .groupBy("peers")
        .agg(
            sort_array(
                collect_list(struct(-col("score"), "campaign_id", "score"))
            ).alias("all")
        )
        .select(
            "peers",
            col("all.campaign_id").alias("campaigns"),
            col("all.score").alias("scores"),
        )
    )
    candidates = F.slice("campaigns", 1, size("received") + num_offers)
    top_campaigns = F.slice(array_except(candidates, "received"), 1, num_offers)
    return (
        skew_join(
            customer_profiles, materialize(rankings, "rankings"), ["peers"], "inner"
        )
        .select("*", posexplode(top_campaigns).alias("position", "campaign_id"))
        .select(
            "customer_id",
            (col("position") + 1).alias("offer_rank"),
            "campaign_id",
            element_at(
                "scores", array_position("campaigns", col("campaign_id")).cast("int")
            ).alias("score"),
        )
    )


def _peer_group() -> Column:
    return struct(*CUSTOMER_ATTRIBUTES, "last_channel").alias("peers")


def _peer_group_levels(peer_key: Column) -> Column:
    """Return the grouping keys from finest to coarsest: peer group, segment and global."""
    global_key = lit(None).cast(_PEER_GROUP_SCHEMA)
    segment_key = (
        peer_key.withField("loyalty_member", lit(None))
        .withField("last_channel", lit(None))
        .cast(_PEER_GROUP_SCHEMA)
    )
    levels = enumerate([peer_key, segment_key, global_key])
    return array(
        *(
            struct(lit(level).alias("width"), key.alias("shared"))
            for level, key in levels
        )
    )
