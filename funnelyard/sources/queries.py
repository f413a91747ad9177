"""Queries that load source files and feed lines from a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelyard.sources import feeds
from funnelyard.sources.dataset import Dataset
from funnelyard.sources.inference import infer_schemas
from funnelyard.workspace import create_scratch_folder


def read_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all customer CSV files into a typed DataFrame."""
    return Dataset(spark, data_dir).archive.customers()


def read_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all transaction CSV files into a typed DataFrame. Invalid dates become null."""
    return Dataset(spark, data_dir).archive.transactions()


def read_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all JSON Lines funnel event files into a typed DataFrame."""
    return Dataset(spark, data_dir).archive.events()


def read_plan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of every campaign plan workbook into a typed DataFrame."""
    return Dataset(spark, data_dir).archive.campaigns()


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the CSV and JSON Lines files, each with a type inferred from all its values."""
    return infer_schemas(
        Dataset(spark, data_dir).archive,
        ["customers", "transactions"],
        ["campaign_events"],
    )


def ingest_event_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid event feed lines, quarantine the rest, and return each line's validation result."""
    lines_df = (
        Dataset(spark, data_dir)
        .table("feed_lines")
        .filter(col("feed") == "campaign_events")
    )
    folder = out_dir or create_scratch_folder(spark, "event_lines")
    return feeds.write_validated_lines(feeds.validate_event_lines(lines_df), folder)


def ingest_transaction_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid transaction feed lines, quarantine the rest, and return each line's validation result."""
    lines_df = (
        Dataset(spark, data_dir)
        .table("feed_lines")
        .filter(col("feed") == "transactions")
    )
    folder = out_dir or create_scratch_folder(spark, "transaction_lines")
    return feeds.write_validated_lines(
        feeds.validate_transaction_lines(lines_df), folder
    )
