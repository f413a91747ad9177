"""Customer retention and repeat purchase analyses.

Purchases are reduced to one row per customer and day or month before any window function. This bounds
each window partition by the number of dates, even for a skewed key such as a guest account.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    first,
    lag,
    lead,
    lit,
    product,
    row_number,
    struct,
)

from funnelyard.functions.dates import month_start, calendar_months_between
from funnelyard.functions.numbers import from_cents, safe_ratio, sum_cents
from funnelyard.operators.joins import join_fact_aggregates
from funnelyard.operators.ranking import exact_quantiles
from funnelyard.plans.measures import filter_dated_purchases
from funnelyard.schemas import CUSTOMER_ATTRIBUTES


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase cohort."""
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        filter_dated_purchases(transactions)
        .groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(sum_cents("net_amount").alias("cents"))
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            from_cents(F.sum("cents")).alias("net_revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_ratio("active_customers", "cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "net_revenue",
        )
    )


def repeat_purchase_gaps(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize the days between each customer's consecutive purchase dates, by segment and loyalty membership."""
    customer_window = Window.partitionBy("customer_id").orderBy("transaction_date")
    histogram = (
        filter_dated_purchases(transactions)
        .select("customer_id", "transaction_date")
        .distinct()
        .select(
            "customer_id",
            datediff(
                "transaction_date", lag("transaction_date").over(customer_window)
            ).alias("gap"),
            (row_number().over(customer_window) == 2).alias("is_first_gap"),
        )
        .filter(col("gap").isNotNull())
        .join(customers, "customer_id")
        .groupBy(*CUSTOMER_ATTRIBUTES, "gap")
        .agg(count("*").alias("count"), count_if("is_first_gap").alias("first_gaps"))
    )
    summary_aggs = [
        F.sum("first_gaps").alias("repeat_buyers"),
        F.sum("count").alias("gap_count"),
        safe_ratio(F.sum(col("gap") * col("count")), F.sum("count")).alias("mean_days"),
    ]
    quantiles = {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)}
    return exact_quantiles(
        histogram,
        CUSTOMER_ATTRIBUTES,
        "gap",
        quantiles,
        also=summary_aggs,
        block_bits=(),
    )


def compute_second_purchase_curve(
    transactions: DataFrame, customers: DataFrame, as_of: date | str | None = None
) -> DataFrame:
    """Estimate the share of buyers who purchase again within `days` of their first purchase, by loyalty membership.

    Purchase gaps only describe repeat buyers. This Kaplan-Meier estimate also keeps one-time buyers in the
    risk set (`waiting`) until they are censored at `as_of`, and ignores later purchases. `as_of` defaults to
    the latest date with at least two distinct buyers, so a single mistyped date cannot move the cutoff.
    The result has one row per membership status and `days` value with at least one second purchase.
    """
    purchase_dates = filter_dated_purchases(transactions).select(
        "customer_id", "transaction_date"
    )
    if as_of is None:
        has_multiple_buyers = F.min("customer_id") < F.max("customer_id")
        daily_activity = purchase_dates.groupBy("transaction_date").agg(
            has_multiple_buyers.alias("busy")
        )
        as_of = daily_activity.agg(
            F.max(struct("busy", "transaction_date"))["transaction_date"].cast("string")
        ).first()[0]
    cutoff_date = lit(as_of).cast("date")
    customer_window = Window.partitionBy("customer_id").orderBy("transaction_date")
    duration_counts = (
        purchase_dates.filter(col("transaction_date") <= cutoff_date)
        .distinct()
        .withColumns(
            {
                "second": lead("transaction_date").over(customer_window),
                "number": row_number().over(customer_window),
            }
        )
        .filter(col("number") == 1)
        .join(customers, "customer_id")
        .withColumn(
            "days", datediff(coalesce("second", cutoff_date), "transaction_date")
        )
        .groupBy("loyalty_member", "days")
        .agg(count("*").alias("waiting"), count("second").alias("returned"))
    )
    membership_window = Window.partitionBy("loyalty_member")
    survival_probability = product(1 - safe_ratio("returned", "waiting")).over(
        membership_window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "waiting", F.sum("waiting").over(membership_window.orderBy(desc("days")))
        )
        .filter(col("returned") > 0)
        .withColumn("returned_share", 1 - survival_probability)
    )


def compute_acquisition_value(
    transactions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute each campaign's new buyers, cost per new buyer and lifetime revenue from those buyers.

    Return on ad spend (ROAS) only credits a campaign with its own sales, which undervalues campaigns that
    acquire new customers. Here each buyer is attributed to the campaign of their first purchase. Same-day
    ties are broken by campaign ID, with organic purchases (null campaign ID) first.
    """
    buyers = (
        filter_dated_purchases(transactions)
        .groupBy("customer_id")
        .agg(
            F.min(struct("transaction_date", "campaign_id"))["campaign_id"].alias(
                "campaign_id"
            ),
            (F.min("transaction_date") < F.max("transaction_date")).alias("returned"),
            sum_cents("net_amount").alias("cents"),
        )
    )
    measures = {
        "new_buyers": count("*"),
        "returning_buyers": count_if("returned"),
        "lifetime_revenue": from_cents(F.sum("cents")),
    }
    return join_fact_aggregates(
        campaigns.select("campaign_id", "budget"), "campaign_id", [(buyers, measures)]
    ).withColumns(
        {
            "cost_per_new_buyer": safe_ratio("budget", "new_buyers"),
            "lifetime_roas": safe_ratio("lifetime_revenue", "budget"),
        }
    )
