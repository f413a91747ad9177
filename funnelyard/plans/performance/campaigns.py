"""The core campaign performance table: campaign plans joined with funnel counts, revenue and derived ratios."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from funnelyard.functions.numbers import round_half_even
from funnelyard.operators.joins import join_fact_aggregates
from funnelyard.plans.measures import (
    FUNNEL_RATES,
    funnel_counts,
    revenue_measures,
    with_ratios,
)

VIEW_NAME = "campaign_performance"
VIEW_TABLES = ("campaigns", "campaign_events", "transactions")

PLAN_COLUMNS = [
    "campaign_id",
    "campaign_name",
    "channel",
    "target_segment",
    "start_date",
    "end_date",
    "budget",
    "conversion_target",
    "roas_target",
]

# Decimal places in the curated export: two for monetary amounts, four for ratios.
CURATED_DECIMAL_PLACES = {
    **dict.fromkeys(("net_revenue", "average_order_value", "cost_per_conversion"), 2),
    **dict.fromkeys((*FUNNEL_RATES, "roas"), 4),
}


def join_funnel(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Add funnel counts to each campaign. Counts are 0 for campaigns with no events."""
    return join_fact_aggregates(campaigns, "campaign_id", [(events, funnel_counts())])


def join_revenue(campaigns: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add revenue measures to each campaign. Transactions with no matching campaign are dropped."""
    return join_fact_aggregates(
        campaigns, "campaign_id", [(transactions, revenue_measures())]
    )


def campaign_performance(
    campaigns: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return unrounded performance metrics for each row of `campaigns`, which may contain duplicate IDs.

    Transactions are attributed by `campaign_id` regardless of date, because most revenue is booked
    after a campaign has ended.
    """
    return with_ratios(
        join_revenue(join_funnel(campaigns.select(*PLAN_COLUMNS), events), transactions)
    )


def build_performance_view_sql(
    resolve_table_name: Callable[[str], str] = str, unique_ids: bool = False
) -> str:
    """The Spark SQL of `campaign_performance`; `table_name` says how SQL addresses each input.

    With `unique_ids`, transaction ids have passed their key check and are counted without being shuffled.
    """
    template = (
        resources.files(__package__)
        .joinpath("campaign_performance_view.sql")
        .read_text("utf-8")
    )
    tables = {name: resolve_table_name(name) for name in VIEW_TABLES}
    return template.format(quantifier="ALL" if unique_ids else "DISTINCT", **tables)


def sort_by_revenue(performance: DataFrame) -> DataFrame:
    """Sort by net revenue descending, breaking ties by campaign ID."""
    return performance.orderBy(desc("net_revenue"), "campaign_id")


def format_performance_report(performance: DataFrame) -> DataFrame:
    """Sort by revenue, then round the metrics for reporting."""
    rounded_columns = {
        name: round_half_even(name, places)
        for name, places in CURATED_DECIMAL_PLACES.items()
    }
    return sort_by_revenue(performance).withColumns(rounded_columns)
