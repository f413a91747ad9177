"""Entry points that run settlement, the pricing audit and the correction impact analysis on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from funnelyard.plans.ledger import restatement
from funnelyard.plans.ledger.pricing import audit_pricing
from funnelyard.plans.ledger.settlement import settle_and_export
from funnelyard.sources.dataset import Dataset
from funnelyard.workspace import create_scratch_folder


def settle_conversions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Convert each paid checkout into a transaction with an ID, booking date and price, and export the results."""
    data = Dataset(spark, data_dir)
    export_dir = out_dir or create_scratch_folder(spark, "settlement")
    return settle_and_export(
        data.checkouts, data.table("campaigns"), data.customers, export_dir, strict
    )


def audit_transaction_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose discount or net amount violates the loyalty and refund rules."""
    data = Dataset(spark, data_dir)
    return audit_pricing(data.transactions, data.valid_customers)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how pending corrections would change each campaign's revenue and whether it meets its ROAS target."""
    data = Dataset(spark, data_dir)
    return restatement.correction_impact(
        data.valid_transactions, data.corrections, data.valid_campaigns
    )
