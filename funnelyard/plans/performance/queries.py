"""Entry points that run the campaign performance reports on a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelyard.plans.performance import (
    campaigns,
    confidence,
    dashboard,
    funnel,
    revenue,
)
from funnelyard.plans.performance.campaigns import join_funnel, join_revenue
from funnelyard.sources.catalog import create_view, register_temp_views
from funnelyard.sources.dataset import Dataset
from funnelyard.workspace import resolve_output_path


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read the view that joins each campaign's plan to its funnel, revenue and ratios."""
    data = Dataset(spark, data_dir)
    register_temp_views(
        {
            "campaigns": data.campaigns,
            "campaign_events": data.events,
            "transactions": data.transactions,
        }
    )
    return create_view(
        spark, campaigns.VIEW_NAME, campaigns.build_performance_view_sql()
    )


def curated_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign performance formatted for reporting: rounded and sorted by revenue descending."""
    data = Dataset(spark, data_dir)
    return campaigns.format_performance_report(
        campaigns.campaign_performance(data.campaigns, data.events, data.transactions)
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: totals across all campaigns and the ratios of those totals."""
    data = Dataset(spark, data_dir)
    return dashboard.kpi_summary(
        dashboard.compute_dashboard_totals(
            data.valid_campaigns, data.events, data.transactions
        )
    )


def revenue_ranking(
    spark: SparkSession, data_dir: str, top: int | None = None
) -> DataFrame:
    """Rank campaigns by net revenue and add their revenue share, optionally keeping only the `top` ranks."""
    data = Dataset(spark, data_dir)
    return dashboard.revenue_ranking(
        join_revenue(data.valid_campaigns, data.transactions), top
    )


def roas_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's return on ad spend (ROAS) to its target."""
    data = Dataset(spark, data_dir)
    return dashboard.roas_vs_target(
        join_revenue(data.valid_campaigns, data.transactions)
    )


def funnel_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel drop-off by stage, per campaign and overall."""
    data = Dataset(spark, data_dir)
    return dashboard.funnel_progression(join_funnel(data.valid_campaigns, data.events))


def target_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each campaign meets its conversion and ROAS targets, and the gap to each."""
    data = Dataset(spark, data_dir)
    totals = dashboard.compute_dashboard_totals(
        data.valid_campaigns, data.events, data.transactions
    )
    return dashboard.target_performance(totals)


def conversion_target_confidence(
    spark: SparkSession, data_dir: str, level: float = confidence.CONFIDENCE_LEVEL
) -> DataFrame:
    """Report whether each campaign's conversion rate is statistically significantly above or below target."""
    data = Dataset(spark, data_dir)
    return confidence.compare_conversion_to_target(
        join_funnel(data.valid_campaigns, data.events), level
    )


def slice_performance(
    spark: SparkSession,
    data_dir: str,
    channels: Sequence[str] | None = ("Email", "SMS"),
    segments: Sequence[str] | None = ("Active", "High Value"),
) -> DataFrame:
    """Filter campaigns by channel and target segment, then rank them within the filtered set."""
    data = Dataset(spark, data_dir)
    totals = dashboard.compute_dashboard_totals(
        data.valid_campaigns, data.events, data.transactions
    )
    return dashboard.slice_performance(totals, channels, segments)


def kpi_by_filter_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs, including exact distinct buyers, for every channel and target-segment combination."""
    data = Dataset(spark, data_dir)
    return dashboard.kpi_by_filter_choice(
        data.valid_campaigns, data.events, data.transactions
    )


def gate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with stage order enforced on their flags."""
    return funnel.gate_funnel(Dataset(spark, data_dir).events)


def funnel_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's funnel by the segment and membership of the contacted customers."""
    data = Dataset(spark, data_dir)
    return funnel.compute_funnel_by_segment(data.events, data.valid_customers)


def funnel_vs_channel_rates(
    spark: SparkSession,
    data_dir: str,
    rates: funnel.ChannelRates = funnel.PLANNING_RATES,
    strict: bool = False,
) -> DataFrame:
    """Compare each campaign's funnel counts to those expected from its channel's planning rates."""
    data = Dataset(spark, data_dir)
    return funnel.compare_funnel_to_channel_rates(
        join_funnel(data.valid_campaigns, data.events), rates, strict
    )


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross, discounts, refunds and net revenue per campaign id, including unplanned campaigns."""
    data = Dataset(spark, data_dir)
    return revenue.revenue_breakdown(data.transactions, data.campaigns)


def daily_revenue_and_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's daily revenue and budget payback date."""
    data = Dataset(spark, data_dir)
    return revenue.daily_revenue_and_payback(data.transactions, data.valid_campaigns)


def top_customers_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top ten customers by net revenue."""
    return revenue.top_customers_per_campaign(Dataset(spark, data_dir).transactions)


def transaction_drill_through(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return all transactions, enriched with campaign, customer and funnel attributes."""
    data = Dataset(spark, data_dir)
    detail = revenue.build_transaction_detail(
        data.transactions, data.valid_campaigns, data.valid_customers, data.events
    )
    return revenue.write_transaction_detail(
        detail, resolve_output_path(spark, out_dir, "detail")
    )
