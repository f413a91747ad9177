"""Standalone checks that run on a data folder without publishing any output."""

from pyspark.sql import DataFrame, SparkSession

from funnelyard import schemas
from funnelyard.functions.dates import parse_date
from funnelyard.operators.frames import count_table_rows
from funnelyard.operators.joins import find_orphan_rows
from funnelyard.operators.keys import count_duplicate_keys
from funnelyard.plans.quality.checks import build_validation_report
from funnelyard.sources.dataset import Dataset


def key_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results of the six key checks as a dry run."""
    return build_validation_report(Dataset(spark, data_dir).preparation_inputs())


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every table."""
    dataset = Dataset(spark, data_dir)
    return count_table_rows({name: dataset.table(name) for name in schemas.TABLES})


def repeated_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer ids that would break a many-to-one join to the customer master."""
    return count_duplicate_keys(Dataset(spark, data_dir).customers, ["customer_id"])


def contacts_with_several_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign-customer pairs with more than one checkout."""
    return count_duplicate_keys(Dataset(spark, data_dir).checkouts, schemas.CONTACT_KEY)


def unplanned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose campaign id is null or missing from the campaigns table."""
    dataset = Dataset(spark, data_dir)
    return find_orphan_rows(dataset.transactions, dataset.campaigns, "campaign_id")


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw transaction date string with its row count and parsed date, if any."""
    raw_date_counts = (
        Dataset(spark, data_dir)
        .table("campaign_transactions")
        .groupBy("transaction_date")
        .count()
    )
    return raw_date_counts.toDF("as_typed", "row_count").withColumn(
        "read_as", parse_date("as_typed")
    )
