"""Customer value metrics and a comparison of loyalty members with non-members."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_date

from funnelyard.functions import alias_columns
from funnelyard.functions.numbers import safe_ratio, sum_money, to_cents
from funnelyard.operators.joins import join_fact_aggregates
from funnelyard.operators.ranking import exact_quantiles
from funnelyard.plans.measures import (
    filter_dated_purchases,
    is_refund,
    response_counts,
    revenue_measures,
)
from funnelyard.schemas import CUSTOMER_ATTRIBUTES
from funnelyard.workspace import materialize

RFM_BINS = 5


def build_customer_profile(
    customers: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one row per customer with contact, response, purchase and revenue metrics across all campaigns."""
    purchase_aggs = {
        **revenue_measures("transactions"),
        "refund_rows": count_if(is_refund()),
        "discount_total": sum_money("discount_amount"),
        **revenue_measures("net_revenue"),
        "first_purchase": F.min("transaction_date"),
        "last_purchase": F.max("transaction_date"),
    }
    return join_fact_aggregates(
        customers,
        "customer_id",
        [(events, response_counts()), (transactions, purchase_aggs)],
    )


def loyalty_comparison(
    customers: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate conversion rate, repeat buyers, discount cost and revenue by segment and loyalty membership."""
    purchase_aggs = {
        "purchase_rows": count("*"),
        "discount_total": sum_money("discount_amount"),
        **revenue_measures("transactions", "net_revenue"),
    }
    return (
        join_fact_aggregates(
            customers,
            "customer_id",
            [(events, response_counts()), (transactions, purchase_aggs)],
        )
        .groupBy(*CUSTOMER_ATTRIBUTES)
        .agg(
            count("*").alias("customer_count"),
            count_if(col("purchase_rows") > 0).alias("buyers"),
            count_if(col("transactions") > 1).alias("repeat_buyers"),
            safe_ratio(F.sum("converted"), F.sum("contacts")).alias("conversion_rate"),
            sum_money("discount_total").alias("discount_total"),
            sum_money("net_revenue").alias("net_revenue"),
        )
        .withColumn("revenue_per_customer", safe_ratio("net_revenue", "customer_count"))
    )


def compute_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM). Ties get the same score.

    A score is 1 + floor(5 * fraction of buyers with a smaller value). This equals 1 plus the number of
    exact quintile boundaries below the value, so collecting twelve boundaries avoids three global sorts.
    """
    measures = {
        "last_purchase": F.max("transaction_date"),
        **revenue_measures("transactions", "net_revenue"),
    }
    buyers = materialize(
        filter_dated_purchases(transactions)
        .groupBy("customer_id")
        .agg(*alias_columns(measures)),
        "buyers",
    )
    score_inputs = {
        "recency_score": unix_date("last_purchase").cast("long"),
        "frequency_score": col("transactions"),
        "money_score": to_cents("net_revenue"),
    }
    histogram = (
        buyers.select(*alias_columns(score_inputs))
        .unpivot([], None, "score", "value")
        .groupBy("score", "value")
        .count()
    )
    quintiles = {f"q{i}": Fraction(i, RFM_BINS) for i in range(1, RFM_BINS)}
    bounds = {
        score: cutoffs
        for score, *cutoffs in exact_quantiles(
            histogram, ["score"], "value", quintiles
        ).collect()
    }
    return buyers.withColumns(
        {
            score: sum(
                ((value > bound).cast("int") for bound in bounds.get(score, ())), lit(1)
            )
            for score, value in score_inputs.items()
        }
    )
