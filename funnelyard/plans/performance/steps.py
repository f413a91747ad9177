"""Intermediate campaign performance steps, each runnable on a data directory to trace how a metric is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from funnelyard.functions import alias_columns
from funnelyard.functions.numbers import round_half_even, safe_ratio, zero_fill
from funnelyard.operators.joins import join_fact_aggregates
from funnelyard.plans.measures import RATIOS, funnel_counts, is_refund, revenue_measures
from funnelyard.plans.performance import campaigns, dashboard, funnel
from funnelyard.sources.catalog import register_temp_views, run_sql
from funnelyard.sources.dataset import Dataset


def _aggregate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .events.groupBy("campaign_id")
        .agg(*alias_columns(funnel_counts()))
    )


def _aggregate_sales(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .transactions.groupBy("campaign_id")
        .agg(*alias_columns(revenue_measures(*measures)))
    )


def _performance(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return campaigns.campaign_performance(
        data.valid_campaigns, data.events, data.transactions
    )


def _select_ratio_with_terms(
    spark: SparkSession, data_dir: str, ratio: str
) -> DataFrame:
    return _performance(spark, data_dir).select("campaign_id", *RATIOS[ratio], ratio)


def revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the transaction columns used to compute campaign revenue."""
    transactions = Dataset(spark, data_dir).transactions
    return transactions.select(
        "campaign_id",
        "transaction_id",
        "customer_id",
        col("net_amount").alias("revenue"),
    )


def campaign_planning_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each campaign's send count to its channel's planning rates."""
    rates = funnel.build_channel_rates_table(spark, funnel.PLANNING_RATES)
    sends = _performance(spark, data_dir).select(
        "campaign_id", "channel", "customers_sent"
    )
    return sends.join(rates, "channel", "left")


def converted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that resulted in a conversion."""
    return Dataset(spark, data_dir).events.filter("converted")


def sends_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event rows per campaign id, regardless of the `sent` flag."""
    return _aggregate_funnel(spark, data_dir).select("campaign_id", "customers_sent")


def responses_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opens, clicks and conversions independently for each campaign id."""
    return _aggregate_funnel(spark, data_dir).drop("customers_sent")


def buyers_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of transactions and buyers per campaign id, including refunds."""
    return _aggregate_sales(spark, data_dir, "transactions", "purchasing_customers")


def revenue_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact signed sum of net amounts per campaign id."""
    return _aggregate_sales(spark, data_dir, "net_revenue")


def order_value_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean net amount per campaign id, including refunds."""
    return _aggregate_sales(spark, data_dir, "average_order_value")


def rounded_order_value_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean net amount per customer id, rounded to cents using half-even rounding."""
    customer_metrics = (
        Dataset(spark, data_dir)
        .transactions.groupBy("customer_id")
        .agg(*alias_columns(revenue_measures()))
    )
    return customer_metrics.select(
        "customer_id",
        round_half_even("average_order_value", 2).alias("average_order_value"),
    )


def plan_with_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join campaigns to their funnel counts, keeping campaigns that were never sent."""
    data = Dataset(spark, data_dir)
    return campaigns.join_funnel(data.campaigns, data.events)


def plan_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join campaigns to their revenue measures, keeping campaigns without sales and dropping unmatched sales."""
    data = Dataset(spark, data_dir)
    return campaigns.join_revenue(data.campaigns, data.transactions)


def conversions_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's conversion counts across events, checkouts and transactions."""
    data = Dataset(spark, data_dir)
    facts = [
        (data.events, {"converted_events": count_if("converted")}),
        (data.checkouts, {"paid_checkouts": count_if("converted")}),
        (data.transactions, revenue_measures("transactions")),
    ]
    return join_fact_aggregates(
        data.valid_campaigns.select("campaign_id"), "campaign_id", facts
    )


def refunds_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count refund rows per campaign, returning 0 for campaigns without refunds."""
    data = Dataset(spark, data_dir)
    refund_counts = data.transactions.filter(is_refund()).groupBy("campaign_id").count()
    joined = data.valid_campaigns.join(refund_counts, "campaign_id", "left")
    return joined.select("campaign_id", zero_fill("count").alias("refund_rows"))


def discount_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's discount as a share of its gross amount, or null if gross is 0 or null."""
    share = safe_ratio("discount_amount", "gross_amount")
    return Dataset(spark, data_dir).transactions.select(
        "transaction_id", share.alias("discount_share")
    )


def open_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's opens per send."""
    return _select_ratio_with_terms(spark, data_dir, "open_rate")


def click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's clicks per open."""
    return _select_ratio_with_terms(spark, data_dir, "click_rate")


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's conversions per send."""
    return _select_ratio_with_terms(spark, data_dir, "conversion_rate")


def click_to_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's conversions per click."""
    return _select_ratio_with_terms(spark, data_dir, "click_to_conversion_rate")


def roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's return on ad spend (net revenue divided by budget)."""
    return _select_ratio_with_terms(spark, data_dir, "roas")


def cost_per_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's budget per conversion."""
    return _select_ratio_with_terms(spark, data_dir, "cost_per_conversion")


def campaigns_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all campaigns sorted by unrounded net revenue descending."""
    return campaigns.sort_by_revenue(
        _performance(spark, data_dir).select("campaign_id", "net_revenue")
    )


def target_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's signed gaps to its conversion rate and ROAS targets."""
    return dashboard.compute_target_variance(_performance(spark, data_dir))


def vetted_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the packaged performance SQL using only campaigns and transactions with unambiguous ids."""
    data = Dataset(spark, data_dir)
    inputs = (data.valid_campaigns, data.events, data.valid_transactions)
    register_temp_views(
        {
            f"vetted_{name}": table
            for name, table in zip(campaigns.VIEW_TABLES, inputs, strict=True)
        }
    )
    return run_sql(
        spark,
        campaigns.build_performance_view_sql(
            lambda name: f"vetted_{name}", unique_ids=True
        ),
    )
