"""Consistency audits across the fact tables and the campaign plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, least, lit, when

from funnelyard.functions import alias_columns
from funnelyard.functions.labels import first_matching_label
from funnelyard.functions.numbers import from_cents, safe_ratio, sum_cents, sum_where
from funnelyard.operators.frames import union_all
from funnelyard.plans.measures import contacts
from funnelyard.plans.performance.funnel import compute_funnel_by_segment
from funnelyard.schemas import CONTACT_KEY
from funnelyard.workspace import materialize

EXPECTED_LAG_DAYS = 7
P_VALUE_THRESHOLD = 1e-6


def reconcile_conversions(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Reconcile funnel conversions with transactions, counting matched and mismatched customers per campaign."""
    activity = union_all(
        [
            events.select(*CONTACT_KEY, lit(True).alias("contacted"), "converted"),
            transactions.select(*CONTACT_KEY, lit(True).alias("bought")),
        ]
    )
    flag_columns = ["contacted", "converted", "bought"]
    contact_flags = contacts(activity, flag_columns)
    contacted, converted, bought = map(col, flag_columns)
    return contact_flags.groupBy("campaign_id").agg(
        count_if(converted & bought).alias("matched"),
        count_if(converted & ~bought).alias("converted_without_purchase"),
        count_if(bought & contacted & ~converted).alias("purchase_without_conversion"),
        count_if(bought & ~contacted).alias("purchase_without_contact"),
    )


def transaction_lag_audit(
    transactions: DataFrame,
    campaigns: DataFrame,
    expected_lag_days: int = EXPECTED_LAG_DAYS,
) -> DataFrame:
    """Aggregate each campaign's revenue by timing: early, during, within the expected lag, late or undated."""
    daily_totals = (
        transactions.groupBy("campaign_id", "transaction_date")
        .agg(count("*").alias("rows"), sum_cents("net_amount").alias("cents"))
        .join(campaigns.select("campaign_id", "start_date", "end_date"), "campaign_id")
    )
    lag_days = when(
        col("start_date").isNotNull(), datediff("transaction_date", "end_date")
    )
    timing_rules = {
        "undated": lag_days.isNull(),
        "late": lag_days > expected_lag_days,
        "expected": lag_days >= 0,
        "during": col("transaction_date") >= col("start_date"),
    }
    return daily_totals.groupBy(
        "campaign_id",
        first_matching_label(timing_rules, otherwise="early").alias("timing"),
    ).agg(
        F.sum("rows").alias("transaction_rows"),
        from_cents(F.sum("cents")).alias("net_revenue"),
        safe_ratio(F.sum(lag_days * col("rows")), F.sum("rows")).alias("mean_lag_days"),
    )


def audience_targeting_audit(
    events: DataFrame, campaigns: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count each campaign's contacts inside and outside its target segment, with each group's conversion rate."""
    in_segment = col("customer_segment") == col("target_segment")
    conditions = {"on_target": in_segment, "off_target": ~in_segment}
    sent_counts = {
        name: sum_where(condition, "customers_sent")
        for name, condition in conditions.items()
    }
    rates = [
        safe_ratio(
            sum_where(condition, "customers_converted"), sent_counts[name]
        ).alias(f"{name}_conversion_rate")
        for name, condition in conditions.items()
    ]
    return (
        campaigns.select("campaign_id", "target_segment")
        .join(compute_funnel_by_segment(events, customers), "campaign_id", "left")
        .groupBy("campaign_id")
        .agg(
            *alias_columns(sent_counts),
            sum_where(in_segment.isNull(), "customers_sent").alias("unclassified"),
            *rates,
        )
    )


def detect_automated_accounts(
    touches: DataFrame, p_value_threshold: float = P_VALUE_THRESHOLD
) -> DataFrame:
    """Return likely bot accounts, such as link scanners, that have many clicks and no conversions.

    `chance` is the probability of zero conversions given the account's clicks and the overall conversions per
    click; it must be below `p_value_threshold`. `click_share` shows how much the account inflates click counts.
    """
    is_click = col("stage") == "clicked"
    accounts = (
        touches.filter(
            col("stage").isin("clicked", "converted") & col("customer_id").isNotNull()
        )
        .select("touch_id", "customer_id", "stage")
        .distinct()
        .groupBy("customer_id")
        .agg(
            count_if(is_click).alias("clicks"), count_if(~is_click).alias("conversions")
        )
    )
    accounts = materialize(accounts, "accounts")
    total_clicks, converted_clicks = accounts.agg(
        F.sum("clicks"), F.sum(least("clicks", "conversions"))
    ).first()
    p_value = F.pow(1 - safe_ratio(lit(converted_clicks), lit(total_clicks)), "clicks")
    metrics = {
        "click_share": safe_ratio("clicks", lit(total_clicks)),
        "chance": p_value,
    }
    is_automated = (col("conversions") == 0) & (p_value < p_value_threshold)
    return accounts.filter(is_automated).select(
        "customer_id", "clicks", *alias_columns(metrics)
    )
