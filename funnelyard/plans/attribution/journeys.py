"""Customer journey analysis: the sequences of channels clicked before a conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from funnelyard.functions.dates import hour_start
from funnelyard.functions.numbers import safe_ratio, sum_where, zero_fill
from funnelyard.operators.frames import add_up
from funnelyard.operators.joins import skew_join
from funnelyard.operators.matrix import compute_expected_visits
from funnelyard.operators.timeline import (
    NextValue,
    PreviousValue,
    find_timeline_hot_keys,
    scan_timeline,
)
from funnelyard.workspace import materialize

PATH_SEPARATOR = " > "
_TOUCH_ORDER = ["occurred_at", "touch_id"]


def _build_journey_steps(touches: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return one row per click with a known `channel` and per conversion, whose `channel` is null.

    `previous` is the channel of the preceding step, or null at the start of a journey. `journey` is the
    touch ID of the conversion that a click leads to, or null if there is none.
    """
    is_conversion = col("stage") == "converted"
    journey_touches = touches.filter(col("stage").isin("clicked", "converted")).dropna(
        subset=["customer_id", "occurred_at"]
    )
    steps = (
        skew_join(
            journey_touches, campaigns.select("campaign_id", "channel"), ["campaign_id"]
        )
        .filter(is_conversion | col("channel").isNotNull())
        .select(
            "customer_id",
            *_TOUCH_ORDER,
            when(~is_conversion, col("channel")).alias("channel")
        )
        .distinct()
    )
    sequenced_steps = scan_timeline(
        steps,
        ["customer_id"],
        _TOUCH_ORDER,
        find_timeline_hot_keys(journey_touches, ["customer_id"]),
        previous=PreviousValue(struct("channel")),
        journey=NextValue(when(col("channel").isNull(), col("touch_id"))),
    )
    return sequenced_steps.withColumn("previous", col("previous.channel"))


def conversion_paths(touches: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count converted journeys by channel path, collapsing consecutive repeats of a channel.

    Only clicks that change channel are collected, and they are pre-aggregated by hour, so the memory a
    task needs for a journey is bounded by the length of its collapsed path.
    """
    channel_change = when(
        ~col("channel").eqNullSafe(col("previous")),
        struct(*_TOUCH_ORDER, col("channel").alias("text")),
    )
    hourly_path = when(
        size("turns") > 0,
        struct("hour", array_join("turns", PATH_SEPARATOR).alias("text")),
    )
    return (
        _build_journey_steps(touches, campaigns)
        .dropna(subset=["channel", "journey"])
        .groupBy("customer_id", "journey", hour_start("occurred_at").alias("hour"))
        .agg(
            count("*").alias("clicks"),
            sort_array(collect_list(channel_change))["text"].alias("turns"),
        )
        .groupBy("customer_id", "journey")
        .agg(
            F.sum("clicks").alias("clicks"),
            sort_array(collect_list(hourly_path))["text"].alias("stretches"),
        )
        .groupBy(array_join("stretches", PATH_SEPARATOR).alias("channel_path"))
        .agg(
            count("*").alias("conversions"),
            count_distinct("customer_id").alias("customer_count"),
            avg("clicks").alias("mean_clicks"),
        )
    )


def compute_markov_attribution(touches: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attribute conversions to channels in proportion to their Markov chain removal effect.

    The probability of converting via a channel is the probability of ever reaching it times the probability of
    converting from it. Both derive from the chain's expected visits, so one such matrix serves all channels.
    """
    transition_cols = ["previous", "channel"]
    transitions = materialize(
        _build_journey_steps(touches, campaigns)
        .dropna("all", subset=transition_cols)
        .groupBy(*transition_cols)
        .count(),
        "moves",
    )
    inbound_aggs = F.sum("count").alias("step_count"), sum_where(
        col("previous").isNull(), "count"
    ).alias("starts")
    conversions = (
        transitions.filter(col("channel").isNull())
        .select("previous", "count")
        .toDF("channel", "wins")
    )
    channels = (
        transitions.dropna(subset="channel")
        .groupBy("channel")
        .agg(*inbound_aggs)
        .join(conversions, "channel", "left")
    )
    channels = materialize(channels.withColumn("wins", zero_fill("wins")), "channels")
    origins, targets = (
        channels.withColumnRenamed("channel", col_name)
        for col_name in ("origin", "target")
    )

    transition_probs = (
        transitions.dropna().toDF("origin", "target", "count").join(origins, "origin")
    )
    transition_probs = transition_probs.select(
        "origin", "target", safe_ratio("count", "step_count").alias("chance")
    )
    zero_diagonal = channels.select("channel", "channel", lit(0))
    visits = compute_expected_visits(
        add_up(transition_probs.union(zero_diagonal), ["origin", "target"])
    )
    expected_reach = F.sum(col("starts") * col("visits")) / sum_where(
        col("origin") == col("target"), "visits"
    )
    conversion_prob = F.sum(col("visits") * safe_ratio("wins", "step_count"))
    channel_reach = (
        visits.join(origins, "origin")
        .groupBy(col("target").alias("channel"))
        .agg(expected_reach.alias("entries"))
    )
    conversion_probs = (
        visits.join(targets, "target")
        .groupBy(col("origin").alias("channel"))
        .agg(conversion_prob.alias("winning"))
    )
    channels = materialize(
        channels.join(channel_reach, "channel").join(conversion_probs, "channel"),
        "channels",
    )

    # Summed over all journey starts, the chain's expected conversions equal the observed conversions.
    conversions_via_channel = col("entries") * col("winning")
    total_conversions, total_via_channels = map(
        lit, channels.agg(F.sum("wins"), F.sum(conversions_via_channel)).first()
    )
    return channels.select(
        "channel",
        "step_count",
        safe_ratio(conversions_via_channel, total_conversions).alias("removal_effect"),
        safe_ratio(
            conversions_via_channel * total_conversions, total_via_channels
        ).alias("attributed_conversions"),
    )
