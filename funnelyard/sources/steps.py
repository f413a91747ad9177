"""Standalone read, write and catalog steps that run on a data folder to smoke-test a format or a cluster."""

from pyspark.sql import DataFrame, SparkSession

from funnelyard.operators.frames import count_table_rows
from funnelyard.sources.catalog import (
    Warehouse,
    create_view,
    register_temp_views,
    run_sql,
)
from funnelyard.sources.dataset import Dataset
from funnelyard.sources.files import write_csv, write_jsonl, write_parquet
from funnelyard.sources.landing import LandingFolder
from funnelyard.sources.restore import restore_files
from funnelyard.workspace import create_scratch_folder, make_unique_name


def _restore_landing_folder(
    spark: SparkSession, data_dir: str, dataset: str
) -> LandingFolder:
    return restore_files(
        Dataset(spark, data_dir).archive,
        create_scratch_folder(spark, "landing"),
        [dataset],
    )


def restored_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archived transaction CSV files to a landing folder and read them."""
    return _restore_landing_folder(spark, data_dir, "transactions").transactions()


def restored_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archived JSON Lines funnel event files to a landing folder and read them."""
    return _restore_landing_folder(spark, data_dir, "campaign_events").events()


def read_archived_plan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archived campaign plan workbooks to a landing folder and read them."""
    return _restore_landing_folder(spark, data_dir, "campaigns").campaigns()


def round_trip_corrections_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corrections, including free-text notes, as CSV with a header and read them back."""
    corrections_df = Dataset(spark, data_dir).table("transaction_corrections")
    return write_csv(corrections_df, create_scratch_folder(spark, "corrections"))


def round_trip_touches_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the touch log as JSON Lines and read it back."""
    return write_jsonl(
        Dataset(spark, data_dir).touches, create_scratch_folder(spark, "touches")
    )


def round_trip_transactions_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions with parsed dates as Parquet and read them back."""
    return write_parquet(
        Dataset(spark, data_dir).transactions,
        create_scratch_folder(spark, "transactions"),
    )


def store_and_count_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the four sources as catalog tables without validation and return their row counts."""
    warehouse = Warehouse(
        spark, create_scratch_folder(spark, "staging"), make_unique_name("staging")
    )
    tables = Dataset(spark, data_dir).source_tables()
    warehouse.replace_tables(tables)
    return count_table_rows({name: warehouse.table(name) for name in tables})


def count_baskets_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register checkouts and campaigns as temp views, and count started and paid baskets per channel in SQL."""
    dataset = Dataset(spark, data_dir)
    register_temp_views(
        {"checkouts": dataset.checkouts, "valid_campaigns": dataset.valid_campaigns}
    )
    query = """
        SELECT channel, count(*) AS baskets, count_if(converted) AS paid_baskets
        FROM checkouts JOIN valid_campaigns USING (campaign_id)
        GROUP BY channel
    """
    return run_sql(spark, query)


def create_refunds_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace a non-materialized view of the refunded transactions."""
    register_temp_views(
        {"refundable_transactions": Dataset(spark, data_dir).transactions}
    )
    return create_view(
        spark,
        "refunds",
        "SELECT * FROM refundable_transactions WHERE status = 'Refunded'",
    )
