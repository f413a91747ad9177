"""Detailed revenue reports: gross-to-net breakdown, daily revenue, top customers and transaction detail."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, pmod, unix_date, when

from funnelyard.functions import alias_columns
from funnelyard.functions.labels import first_matching_label
from funnelyard.functions.numbers import from_cents, safe_ratio, sum_cents, sum_money
from funnelyard.operators.joins import skew_join, materialize_if_large
from funnelyard.operators.ranking import top_k_per_group
from funnelyard.plans.measures import contacts, is_refund, revenue_measures
from funnelyard.schemas import CONTACT_KEY, CUSTOMER_ATTRIBUTES, RESPONSES
from funnelyard.sources.files import write_partitioned

NUM_DETAIL_BUCKETS = 32


def revenue_breakdown(transactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute gross-to-net revenue for every campaign id in `transactions`, even if it is not in `campaigns`."""
    measures = {
        "transaction_rows": count("*"),
        **revenue_measures("transactions", "purchasing_customers"),
        "refund_rows": count_if(is_refund()),
        "gross_total": sum_money("gross_amount"),
        "discount_total": sum_money("discount_amount"),
        "refund_total": sum_money(when(is_refund(), col("net_amount"))),
        **revenue_measures("net_revenue", "average_order_value"),
    }
    planned_ids = campaigns.select("campaign_id", lit(True).alias("planned")).distinct()
    return (
        transactions.groupBy("campaign_id")
        .agg(*alias_columns(measures))
        .join(planned_ids, "campaign_id", "left")
        .select("campaign_id", col("planned").isNotNull().alias("planned"), *measures)
    )


def daily_revenue_and_payback(
    transactions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute each campaign's daily, rolling 7-day and cumulative revenue, and the date it first covered its budget.

    The windows run over daily aggregates, so each window partition holds at most one row per day.
    """
    daily_totals = (
        transactions.groupBy("campaign_id", "transaction_date")
        .agg(sum_cents("net_amount").alias("cents"))
        .filter(col("transaction_date").isNotNull())
        .join(campaigns.select("campaign_id", "budget"), "campaign_id")
    )
    campaign_window = Window.partitionBy("campaign_id")
    date_window = campaign_window.orderBy(unix_date("transaction_date"))
    running_totals = daily_totals.withColumns(
        {
            "net_revenue": from_cents("cents"),
            "revenue_7d": from_cents(
                F.sum("cents").over(date_window.rangeBetween(-6, 0))
            ),
            "revenue_to_date": from_cents(F.sum("cents").over(date_window)),
        }
    )
    budget_covered_date = when(
        col("revenue_to_date") >= col("budget"), col("transaction_date")
    )
    payback_columns = {
        "roas_to_date": safe_ratio("revenue_to_date", "budget"),
        "payback_date": F.min(budget_covered_date).over(campaign_window),
    }
    return running_totals.withColumns(payback_columns).drop("cents", "budget")


def top_customers_per_campaign(transactions: DataFrame, top: int = 10) -> DataFrame:
    """Return each campaign's top customers by net revenue, breaking ties by customer id."""
    measures = revenue_measures("transactions", "net_revenue")
    buyers = (
        transactions.dropna(subset=CONTACT_KEY)
        .groupBy(*CONTACT_KEY)
        .agg(*alias_columns(measures))
    )
    top_buyers = top_k_per_group(
        buyers,
        "customer_rank",
        ["campaign_id"],
        [desc("net_revenue"), "customer_id"],
        top,
    )
    return top_buyers.select("campaign_id", "customer_rank", "customer_id", *measures)


def build_transaction_detail(
    transactions: DataFrame,
    campaigns: DataFrame,
    customers: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Enrich transactions with campaign, customer and furthest funnel stage, keeping each row exactly once."""
    furthest_stage = first_matching_label(
        {stage: col(stage) for stage in reversed(RESPONSES)}, otherwise="sent"
    )
    contact_stages = contacts(events).select(
        *CONTACT_KEY, furthest_stage.alias("furthest_stage")
    )
    campaign_totals = transactions.groupBy("campaign_id").agg(
        sum_money("net_amount").alias("campaign_revenue")
    )

    lookups = [
        (contact_stages, CONTACT_KEY),
        (customers.select("customer_id", *CUSTOMER_ATTRIBUTES), ["customer_id"]),
        (campaigns.select("campaign_id", "campaign_name", "channel"), ["campaign_id"]),
        (materialize_if_large(campaign_totals), ["campaign_id"]),
    ]
    detail = transactions
    for lookup, join_keys in lookups:
        detail = skew_join(detail, lookup, join_keys, like=transactions)
    lookup_columns = [
        "campaign_name",
        "channel",
        *CUSTOMER_ATTRIBUTES,
        "furthest_stage",
        "campaign_revenue",
    ]
    return detail.select(*transactions.columns, *lookup_columns)


def write_transaction_detail(detail: DataFrame, path: str) -> DataFrame:
    """Write the detail table for `read_campaign_detail` and return the stored data.

    Rows are hash-partitioned by campaign id into a fixed number of buckets and sorted by it. Partitioning by
    the id itself would create small files for mistyped ids and could not distinguish empty ids from null ones.
    """
    bucketed = detail.withColumn(
        "campaign_folder", _campaign_bucket(col("campaign_id"))
    )
    return write_partitioned(
        bucketed, path, "campaign_folder", sort_by=["campaign_id"]
    ).drop("campaign_folder")


def read_campaign_detail(spark: SparkSession, path: str, campaign_id: str) -> DataFrame:
    """Read one campaign's detail rows, using partition pruning and row group skipping."""
    campaign_id_lit = lit(campaign_id)
    bucket_rows = spark.read.parquet(path).filter(
        col("campaign_folder") == _campaign_bucket(campaign_id_lit)
    )
    return bucket_rows.filter(col("campaign_id") == campaign_id_lit).drop(
        "campaign_folder"
    )


def _campaign_bucket(campaign_id: Column) -> Column:
    return pmod(F.hash(campaign_id), lit(NUM_DETAIL_BUCKETS))
