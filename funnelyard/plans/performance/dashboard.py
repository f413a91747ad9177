"""Datasets for the campaign dashboard.

Functions expect unrounded campaign performance data, or the subset of its columns that they use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from funnelyard.functions import alias_columns
from funnelyard.functions.labels import first_matching_label
from funnelyard.functions.numbers import (
    from_cents,
    safe_ratio,
    sum_cents,
    sum_money,
    to_cents,
    zero_fill,
)
from funnelyard.operators.frames import union_all
from funnelyard.operators.joins import join_fact_aggregates, skew_join
from funnelyard.operators.ranking import grand_total, with_rank
from funnelyard.plans.measures import (
    FUNNEL_COUNTS,
    cube_by_filters,
    funnel_counts,
    revenue_measures,
    with_ratios,
)
from funnelyard.plans.performance.campaigns import join_funnel
from funnelyard.schemas import STAGES


def filter_campaigns(
    campaigns: DataFrame,
    channels: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
) -> DataFrame:
    """Apply the dashboard's channel and target-segment filters. None disables a filter."""
    for column, allowed_values in (("channel", channels), ("target_segment", segments)):
        if allowed_values is not None:
            campaigns = campaigns.filter(col(column).isin(list(allowed_values)))
    return campaigns


def compute_filtered_totals(
    campaigns: DataFrame,
    events: DataFrame,
    transactions: DataFrame,
    channels: Sequence[str] | None,
    segments: Sequence[str] | None,
) -> DataFrame:
    """Run `compute_dashboard_totals` on the campaigns that match the filters.

    The distinct count shuffles every transaction, so transactions are pre-filtered with a semi join.
    Events need no pre-filtering because map-side aggregation reduces them to one row per campaign.
    """
    filtered_campaigns = filter_campaigns(campaigns, channels, segments)
    if filtered_campaigns is not campaigns:
        transactions = skew_join(
            transactions,
            filtered_campaigns.select("campaign_id"),
            ["campaign_id"],
            "left_semi",
        )
    return compute_dashboard_totals(filtered_campaigns, events, transactions)


def compute_dashboard_totals(
    campaigns: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Join each campaign to the additive measures from which the dashboard datasets are derived.

    Distinct buyers are non-additive, since a customer may buy from several campaigns; see `kpi_by_filter_choice`.
    """
    sales_measures = revenue_measures("transactions", "net_revenue") | {
        "amount_count": F.count("net_amount")
    }
    return join_fact_aggregates(
        campaigns,
        "campaign_id",
        [(events, funnel_counts()), (transactions, sales_measures)],
    )


def kpi_summary(totals: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_dashboard_totals` into one row of KPI totals and their ratios."""
    revenue = sum_money("net_revenue")
    summary = totals.agg(
        F.count("*").alias("campaign_count"),
        sum_money("budget").alias("budget"),
        *_sum_columns(*FUNNEL_COUNTS, "transactions"),
        revenue.alias("net_revenue"),
        zero_fill(safe_ratio(revenue, F.sum("amount_count"))).alias(
            "average_order_value"
        ),
    )
    return with_ratios(summary)


def with_revenue_rank_and_share(performance: DataFrame) -> DataFrame:
    """Add `revenue_rank` (equal for ties) and `revenue_share`, both relative to the input rows."""
    share = safe_ratio(
        "net_revenue", from_cents(grand_total(performance, to_cents("net_revenue")))
    )
    return with_rank(performance, "revenue_rank", "net_revenue").withColumn(
        "revenue_share", share
    )


def revenue_ranking(performance: DataFrame, top: int | None = None) -> DataFrame:
    """Rank campaigns by net revenue. If `top` is set, keep only ranks up to and including it."""
    columns = [
        "campaign_id",
        "campaign_name",
        "channel",
        "target_segment",
        "net_revenue",
    ]
    ranked = with_revenue_rank_and_share(performance.select(*columns))
    return ranked if top is None else ranked.filter(col("revenue_rank") <= top)


def roas_vs_target(performance: DataFrame) -> DataFrame:
    """Compare return on ad spend (ROAS) to its target, adding the gap, attainment and ROAS rank."""
    comparison = with_ratios(performance, "roas").select(
        "campaign_id",
        "campaign_name",
        "budget",
        "net_revenue",
        *_target_gap_columns("roas", "roas"),
        safe_ratio("roas", "roas_target").alias("attainment"),
    )
    return with_rank(comparison, "roas_rank", "roas")


def compute_target_variance(performance: DataFrame) -> DataFrame:
    """Return conversion rate and ROAS, each with its target and the signed gap (actual minus target)."""
    return with_ratios(performance, "conversion_rate", "roas").select(
        "campaign_id",
        "campaign_name",
        *_target_gap_columns("conversion_rate", "conversion"),
        *_target_gap_columns("roas", "roas"),
    )


def target_performance(performance: DataFrame) -> DataFrame:
    """Label each campaign with the targets it meets. A null metric or target counts as not met."""
    meets_conversion = col("conversion_gap") >= 0
    meets_roas = col("roas_gap") >= 0
    status_rules = {
        "both": meets_conversion & meets_roas,
        "conversion_only": meets_conversion,
        "roas_only": meets_roas,
    }
    return compute_target_variance(performance).withColumn(
        "target_status", first_matching_label(status_rules, "neither")
    )


def funnel_progression(
    performance: DataFrame, group_col: str = "campaign_id"
) -> DataFrame:
    """Compute funnel drop-off with one row per group and stage. Grand total rows have a null `group_col`."""
    counts = [col(name) for name in FUNNEL_COUNTS]
    prev_counts = [lit(None).cast("long"), *counts[:-1]]
    stage_structs = [
        struct(
            lit(stage).alias("stage"),
            lit(order).alias("stage_order"),
            count.alias("stage_count"),
            safe_ratio(count, counts[0]).alias("share_of_sent"),
            safe_ratio(count, prev_count).alias("step_rate"),
            (prev_count - count).alias("drop_off"),
        )
        for order, (stage, count, prev_count) in enumerate(
            zip(STAGES, counts, prev_counts, strict=True), start=1
        )
    ]
    sums = _sum_columns(*FUNNEL_COUNTS)
    funnels = union_all(
        [performance.groupBy(group_col).agg(*sums), performance.agg(*sums)]
    )
    return funnels.select(group_col, inline(array(*stage_structs)))


def slice_performance(
    performance: DataFrame,
    channels: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
) -> DataFrame:
    """Filter campaigns, then compute revenue rank and share within the filtered set."""
    filtered_campaigns = with_ratios(
        filter_campaigns(performance, channels, segments), "conversion_rate", "roas"
    )
    return with_revenue_rank_and_share(filtered_campaigns).select(
        "campaign_id",
        "channel",
        "target_segment",
        "customers_sent",
        "customers_converted",
        "net_revenue",
        "conversion_rate",
        "roas",
        "revenue_share",
        "revenue_rank",
    )


def kpi_by_filter_choice(
    campaigns: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute KPIs for every filter combination, counting distinct buyers across its campaigns.

    Transactions are pre-aggregated to one row per channel, segment and buyer before the cube expands them.
    """
    dimensions = ["channel", "target_segment"]
    funnel = join_funnel(campaigns.select("campaign_id", *dimensions, "budget"), events)
    purchases = (
        skew_join(
            transactions,
            campaigns.select("campaign_id", *dimensions),
            ["campaign_id"],
            "inner",
        )
        .groupBy(*dimensions, "customer_id")
        .agg(sum_cents("net_amount").alias("cents"))
    )
    measures = [
        sum_money("budget").alias("budget"),
        *_sum_columns("customers_sent", "customers_converted"),
        *alias_columns(revenue_measures("purchasing_customers")),
        from_cents(zero_fill(F.sum("cents"))).alias("net_revenue"),
    ]
    return with_ratios(
        cube_by_filters(union_all([funnel, purchases]), measures),
        "conversion_rate",
        "roas",
    )


def _sum_columns(*names: str) -> list[Column]:
    return [zero_fill(F.sum(name)).alias(name) for name in names]


def _target_gap_columns(actual_col: str, prefix: str) -> list[Column]:
    target = col(f"{prefix}_target")
    return [col(actual_col), target, (col(actual_col) - target).alias(f"{prefix}_gap")]
