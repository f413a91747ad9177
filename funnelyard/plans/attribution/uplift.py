"""Campaign uplift, measured against a randomized holdout group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_and,
    col,
    collect_list,
    count_if,
    date_add,
    lit,
    size,
    sqrt,
    struct,
    var_samp,
    when,
)

from funnelyard.functions.labels import is_true
from funnelyard.functions.numbers import (
    from_cents,
    safe_ratio,
    sum_cents,
    sum_where,
    zero_fill,
)
from funnelyard.operators.joins import skew_join
from funnelyard.schemas import CONTACT_KEY

# Purchases are booked for up to this many days after a campaign's end.
BOOKING_LAG_DAYS = 7


def with_attribution_end(campaigns: DataFrame) -> DataFrame:
    """Keep campaigns with a valid date range and add `last_day`, the inclusive end of the attribution window."""
    return campaigns.filter("start_date <= end_date").withColumn(
        "last_day", date_add("end_date", BOOKING_LAG_DAYS)
    )


def build_trial_members(
    campaigns: DataFrame,
    events: DataFrame,
    holdouts: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Return one row per campaign and treated or control customer, with `treated`, `bought` and spend in `cents`.

    A holdout customer is a control even if contacted. Every purchase in the attribution window counts, regardless
    of the campaign it was attributed to. Purchases are pre-aggregated by day, so even a high-volume guest account
    collects at most one array element per date.
    """
    contacted = events.select(*CONTACT_KEY, lit(True).alias("treated"))
    assignments = contacted.union(holdouts.select(*CONTACT_KEY, lit(False)))
    members = (
        assignments.dropna()
        .groupBy(*CONTACT_KEY)
        .agg(bool_and("treated").alias("treated"))
    )
    attribution_windows = with_attribution_end(campaigns).select(
        "campaign_id", "start_date", "last_day"
    )
    daily_spend = (
        transactions.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id", "transaction_date")
        .agg(sum_cents("net_amount").alias("cents"))
        .groupBy("customer_id")
        .agg(collect_list(struct("transaction_date", "cents")).alias("days"))
    )
    days_in_window = F.filter(
        "days",
        lambda day: day["transaction_date"].between(col("start_date"), col("last_day")),
    )
    total_cents = aggregate(
        "days", lit(0).cast("long"), lambda acc, day: acc + day["cents"]
    )
    return (
        skew_join(members, attribution_windows, ["campaign_id"], "inner", like=events)
        .join(daily_spend, "customer_id", "left")
        .withColumn("days", days_in_window)
        .withColumns(
            {"bought": is_true(size("days") > 0), "cents": zero_fill(total_cents)}
        )
        .drop("days")
    )


def compute_campaign_uplift(campaigns: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each campaign's purchase rate uplift, spend uplift and incremental ROAS from `build_trial_members` output."""
    is_treated = col("treated")
    is_control = ~col("treated")

    def difference_in_means(value: Column) -> Column:
        means = [
            safe_ratio(sum_where(in_group, value), count_if(in_group))
            for in_group in (is_treated, is_control)
        ]
        return means[0] - means[1]

    def variance_of_mean(in_group: Column) -> Column:
        return safe_ratio(var_samp(when(in_group, col("cents"))), count_if(in_group))

    metrics = members.groupBy("campaign_id").agg(
        count_if(is_treated).alias("treated_customers"),
        count_if(is_control).alias("control_customers"),
        count_if(is_treated & col("bought")).alias("treated_buyers"),
        count_if(is_control & col("bought")).alias("control_buyers"),
        difference_in_means(col("bought").cast("int")).alias("buyer_uplift"),
        from_cents(difference_in_means(col("cents"))).alias("spend_uplift"),
        from_cents(
            sqrt(variance_of_mean(is_treated) + variance_of_mean(is_control))
        ).alias("spend_standard_error"),
    )
    incremental_roas = safe_ratio(
        col("spend_uplift") * col("treated_customers"), "budget"
    )
    return (
        with_attribution_end(campaigns)
        .join(metrics, "campaign_id", "left")
        .select(*metrics.columns, incremental_roas.alias("incremental_roas"))
        .fillna(
            0,
            [
                "treated_customers",
                "control_customers",
                "treated_buyers",
                "control_buyers",
            ],
        )
    )
