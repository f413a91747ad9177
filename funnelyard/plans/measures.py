"""Metric definitions shared by all reports: funnel counts, revenue measures and derived ratios."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
)

from funnelyard.functions.labels import is_true
from funnelyard.functions.numbers import mean_money, safe_ratio, sum_money
from funnelyard.operators.grouping import aggregate_partitioned
from funnelyard.schemas import CONTACT_KEY, REFUNDED, RESPONSES, STAGES

FUNNEL_COUNTS = [f"customers_{stage}" for stage in STAGES]

# Maps each ratio to (numerator, denominator). Click rate is per open, while conversion rate is per send.
RATIOS = {
    "open_rate": ("customers_opened", "customers_sent"),
    "click_rate": ("customers_clicked", "customers_opened"),
    "conversion_rate": ("customers_converted", "customers_sent"),
    "click_to_conversion_rate": ("customers_converted", "customers_clicked"),
    "roas": ("net_revenue", "budget"),
    "cost_per_conversion": ("budget", "customers_converted"),
}
FUNNEL_RATES = (
    "open_rate",
    "click_rate",
    "conversion_rate",
    "click_to_conversion_rate",
)


def funnel_counts() -> dict[str, Column]:
    """Return funnel aggregates over events. Every row is a send, and each later stage is counted independently."""
    return {"customers_sent": count("*")} | {
        f"customers_{stage}": count_if(stage) for stage in RESPONSES
    }


def response_counts() -> dict[str, Column]:
    """Return the funnel aggregates keyed by their customer-level column names."""
    return dict(zip(("contacts", *RESPONSES), funnel_counts().values(), strict=True))


def revenue_measures(*names: str) -> dict[str, Column]:
    """Return the named transaction aggregates (default: all). Refunds count as transactions with negative amounts."""
    measures = {
        "transactions": lambda: count_distinct("transaction_id"),
        "purchasing_customers": lambda: count_distinct("customer_id"),
        "net_revenue": lambda: sum_money("net_amount"),
        "average_order_value": lambda: mean_money("net_amount"),
    }
    return {name: measures[name]() for name in names or measures}


def with_ratios(totals: DataFrame, *names: str) -> DataFrame:
    """Add the named ratio columns (default: all). Ratios are always computed from totals, never averaged."""
    return totals.withColumns(
        {name: safe_ratio(*RATIOS[name]) for name in names or RATIOS}
    )


def is_refund() -> Column:
    return col("status") == REFUNDED


def contacts(events: DataFrame, stages: Sequence[str] = RESPONSES) -> DataFrame:
    """Deduplicate events by campaign and customer, dropping null keys. A stage flag is true if any row has it set."""
    stage_flags = [bool_or(is_true(stage)).alias(stage) for stage in stages]
    return aggregate_partitioned(
        events.dropna(subset=CONTACT_KEY), CONTACT_KEY, *stage_flags
    )


def filter_dated_purchases(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a non-null customer ID and transaction date."""
    return transactions.filter(
        col("customer_id").isNotNull() & col("transaction_date").isNotNull()
    )


def cube_by_filters(df: DataFrame, measures: Sequence[Column]) -> DataFrame:
    """Aggregate over a cube of channel and target segment, flagging subtotals with `all_channels` and `all_segments`."""
    grouped = df.cube("channel", "target_segment").agg(
        (grouping("channel") == 1).alias("all_channels"),
        (grouping("target_segment") == 1).alias("all_segments"),
        *measures,
    )
    filter_columns = ["all_channels", "channel", "all_segments", "target_segment"]
    return grouped.select(
        *filter_columns,
        *(name for name in grouped.columns if name not in filter_columns),
    )
