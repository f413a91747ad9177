"""Preview the impact of pending corrections on published results before merging them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from funnelyard.functions import alias_columns
from funnelyard.functions.labels import first_matching_label, is_true
from funnelyard.functions.numbers import safe_ratio, sum_money
from funnelyard.operators.frames import union_all
from funnelyard.operators.joins import join_fact_aggregates
from funnelyard.operators.keys import latest_per_key
from funnelyard.schemas import DELETE


def correction_impact(
    transactions: DataFrame, corrections: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compare each campaign's revenue, return on ad spend (ROAS) and target status before and after corrections.

    `transactions` must have one row per ID. The latest correction for each ID is applied as an upsert or a
    delete. `target_change` is `gained`, `lost` or `none`.
    """
    transaction_columns = ["transaction_id", "campaign_id", "net_amount"]
    version_columns = ["changed_at", "correction_id"]
    latest_corrections = latest_per_key(
        corrections.select(*transaction_columns, *version_columns, "change_type"),
        ["transaction_id"],
        version_columns,
    )
    originals = transactions.join(
        latest_corrections.select("transaction_id", "change_type"),
        "transaction_id",
        "left",
    ).select(
        "campaign_id",
        col("net_amount").alias("recorded"),
        when(col("change_type").isNull(), col("net_amount")).alias("corrected"),
    )
    upserts = latest_corrections.filter(col("change_type") != DELETE).withColumnRenamed(
        "net_amount", "corrected"
    )

    states = ("recorded", "corrected")
    revenue_aggs = {f"{state}_revenue": sum_money(state) for state in states}
    roas_columns = {
        f"{state}_roas": safe_ratio(f"{state}_revenue", "budget") for state in states
    }
    met_before, met_after = (
        is_true(roas >= col("roas_target")) for roas in roas_columns.values()
    )
    target_change = first_matching_label(
        {"gained": met_after & ~met_before, "lost": met_before & ~met_after},
        otherwise="none",
    )
    totals = join_fact_aggregates(
        campaigns, "campaign_id", [(union_all([originals, upserts]), revenue_aggs)]
    )
    return totals.select(
        "campaign_id",
        *revenue_aggs,
        *alias_columns(roas_columns),
        "roas_target",
        target_change.alias("target_change"),
    )
