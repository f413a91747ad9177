"""Data quality reports that run on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from funnelyard.plans.quality import audits, checks
from funnelyard.plans.quality.profile import profile_columns
from funnelyard.sources.dataset import Dataset


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and skew for every column of the four source tables."""
    return profile_columns(Dataset(spark, data_dir).source_tables())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, campaign and transaction ids that occur in more than one row."""
    dataset = Dataset(spark, data_dir)
    id_columns = {
        "customers": "customer_id",
        "campaigns": "campaign_id",
        "campaign_transactions": "transaction_id",
    }
    return checks.find_duplicate_ids(
        {name: (dataset.table(name), key) for name, key in id_columns.items()}
    )


def duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign-customer pairs with more than one event row."""
    return checks.duplicate_contacts(Dataset(spark, data_dir).events)


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events whose customer or campaign does not exist."""
    dataset = Dataset(spark, data_dir)
    return checks.find_orphan_events(
        dataset.events, dataset.customers, dataset.campaigns
    )


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and campaign ids referenced by events or transactions but missing from the dimension tables."""
    dataset = Dataset(spark, data_dir)
    fact_tables = {
        "campaign_events": dataset.events,
        "campaign_transactions": dataset.transactions,
    }
    return checks.find_missing_ids(
        fact_tables,
        {"customer_id": dataset.customers, "campaign_id": dataset.campaigns},
    )


def reconcile_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between funnel conversions and transaction buyers for each campaign."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_conversions(dataset.events, dataset.transactions)


def transaction_lag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each campaign's revenue is booked inside and outside the week after it ends."""
    dataset = Dataset(spark, data_dir)
    return audits.transaction_lag_audit(dataset.transactions, dataset.valid_campaigns)


def audience_targeting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each campaign's contacts were in its target segment, and how off-target contacts converted."""
    dataset = Dataset(spark, data_dir)
    return audits.audience_targeting_audit(
        dataset.events, dataset.valid_campaigns, dataset.valid_customers
    )


def automated_accounts(
    spark: SparkSession, data_dir: str, implausible: float = audits.P_VALUE_THRESHOLD
) -> DataFrame:
    """Detect accounts, such as link scanners, that inflate click rates by clicking very often and never converting."""
    return audits.detect_automated_accounts(
        Dataset(spark, data_dir).touches, implausible
    )
