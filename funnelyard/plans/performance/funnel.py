"""Funnel analysis: stage order enforcement, customer segment breakdowns and comparison to planning rates."""

from collections.abc import Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from funnelyard.functions import alias_columns
from funnelyard.functions.labels import any_of, is_true
from funnelyard.operators.frames import inline_table, assert_rows
from funnelyard.operators.joins import skew_join
from funnelyard.plans.measures import (
    FUNNEL_COUNTS,
    FUNNEL_RATES,
    funnel_counts,
    with_ratios,
)
from funnelyard.schemas import CUSTOMER_ATTRIBUTES, RESPONSES, STAGES

ChannelRates = Sequence[tuple[str, float, float, float]]

# Planning rates per channel: opens per send, clicks per open, conversions per click.
PLANNING_RATES: ChannelRates = (
    ("Email", 0.60, 0.35, 0.45),
    ("Paid Social", 0.75, 0.18, 0.18),
    ("SMS", 0.80, 0.30, 0.35),
    ("Push", 0.70, 0.28, 0.38),
    ("Paid Search", 0.70, 0.25, 0.24),
)


def gate_funnel(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Clear each stage flag unless all earlier stages are true. `out_of_order` marks rows with a cleared flag."""
    raw_flags = [is_true(stage) for stage in stages]
    gated_flags = list(accumulate(raw_flags, and_))
    is_out_of_order = any_of(
        raw & ~gated for raw, gated in zip(raw_flags, gated_flags, strict=True)
    )
    return events.withColumns(
        dict(zip(stages, gated_flags, strict=True)) | {"out_of_order": is_out_of_order}
    )


def compute_funnel_by_segment(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate each campaign's funnel by customer segment and membership, which are null when unknown."""
    enriched_events = skew_join(
        events, customers.select("customer_id", *CUSTOMER_ATTRIBUTES), ["customer_id"]
    )
    counts = enriched_events.groupBy("campaign_id", *CUSTOMER_ATTRIBUTES).agg(
        *alias_columns(funnel_counts())
    )
    return with_ratios(counts, *FUNNEL_RATES)


def build_channel_rates_table(spark: SparkSession, rates: ChannelRates) -> DataFrame:
    """Build a lookup table of planning rates with one row per channel."""
    if len({channel for channel, *_ in rates}) < len(rates):
        raise ValueError("a channel has more than one row of rates")
    rate_columns_ddl = ", ".join(f"planned_{stage}_rate double" for stage in RESPONSES)
    return inline_table(spark, rates, f"channel string, {rate_columns_ddl}")


def compare_funnel_to_channel_rates(
    performance: DataFrame, rates: ChannelRates, strict: bool = False
) -> DataFrame:
    """Compare each campaign's funnel counts to those expected from its sends and channel planning rates.

    Expected counts are null for a channel without rates. If `strict` is set, such a channel fails the job.
    """
    joined = performance.join(
        build_channel_rates_table(performance.sparkSession, rates), "channel", "left"
    )
    if strict:
        message = format_string("no planning rates for channel '%s'", "channel")
        joined = assert_rows(joined, col("planned_opened_rate").isNotNull(), message)
    expected_counts = {}
    stage_count = col("customers_sent")
    for stage in RESPONSES:
        expected_counts[f"expected_{stage}"] = stage_count = stage_count * col(
            f"planned_{stage}_rate"
        )
    return joined.select(
        "campaign_id", "channel", *FUNNEL_COUNTS, *alias_columns(expected_counts)
    )
