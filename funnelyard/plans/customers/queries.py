"""Entry points that run the customer analyses on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelyard.plans.customers import history, loyalty, retention
from funnelyard.sources.dataset import Dataset
from funnelyard.sources.files import write_parquet
from funnelyard.workspace import resolve_output_path


def customer_loyalty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact, response, purchase and revenue metrics for each customer."""
    data = Dataset(spark, data_dir)
    return loyalty.build_customer_profile(
        data.valid_customers, data.events, data.transactions
    )


def loyalty_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loyalty members with non-members in each segment."""
    data = Dataset(spark, data_dir)
    return loyalty.loyalty_comparison(
        data.valid_customers, data.events, data.transactions
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return loyalty.compute_rfm_scores(Dataset(spark, data_dir).transactions)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase cohort."""
    return retention.cohort_retention(Dataset(spark, data_dir).transactions)


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between purchases by segment and loyalty membership."""
    data = Dataset(spark, data_dir)
    return retention.repeat_purchase_gaps(data.transactions, data.valid_customers)


def second_purchase_curve(
    spark: SparkSession, data_dir: str, as_of: date | str | None = None
) -> DataFrame:
    """Estimate the cumulative repeat purchase rate by day and loyalty membership, accounting for right-censoring."""
    data = Dataset(spark, data_dir)
    return retention.compute_second_purchase_curve(
        data.transactions, data.valid_customers, as_of
    )


def acquisition_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's new buyers, cost per new buyer and lifetime revenue from those buyers."""
    data = Dataset(spark, data_dir)
    return retention.compute_acquisition_value(data.transactions, data.valid_campaigns)


def customer_segment_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each customer's segment and membership history as validity periods (SCD Type 2)."""
    data = Dataset(spark, data_dir)
    periods = history.segment_history(data.valid_customers, data.customer_updates)
    return write_parquet(
        periods, resolve_output_path(spark, out_dir, "segment_history")
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who join, leave or move between target segments each month."""
    data = Dataset(spark, data_dir)
    return history.compute_segment_migration(
        data.valid_customers, data.customer_updates
    )


def revenue_by_segment_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by each customer's segment and membership as of the purchase date."""
    data = Dataset(spark, data_dir)
    return history.revenue_by_segment_at_purchase(
        data.transactions, data.valid_customers, data.customer_updates
    )
