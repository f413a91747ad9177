"""Entry points for running batch jobs on a data folder. Output goes to `out_dir`, or to a scratch folder by default.

Preparation jobs also register their tables in `database`, which defaults to a new database unique to the run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelyard.jobs import erasure, exports, partners
from funnelyard.jobs.merges import Contacts, CorrectedTransactions, CustomerMaster
from funnelyard.jobs.prepare import DEFAULT_DATABASE, Preparation
from funnelyard.jobs.refresh import RevenueRefresh
from funnelyard.sources.dataset import Dataset
from funnelyard.sources.restore import restore_files
from funnelyard.workspace import (
    resolve_output_path,
    create_scratch_folder,
    make_unique_name,
)


def _build_preparation_job(
    spark: SparkSession, out_dir: str | None, database: str | None, **options: bool
) -> Preparation:
    folder = out_dir or create_scratch_folder(spark, "prepared")
    return Preparation(
        spark, folder, database or make_unique_name(DEFAULT_DATABASE), **options
    )


def prepare_campaign_performance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the main job: load the archived raw files, validate keys, store the tables and export the curated report."""
    return _build_preparation_job(spark, out_dir, database).run(
        Dataset(spark, data_dir).archive
    )


def prepare_from_landing_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Extract the archived raw files to a landing folder and run the main job on it, as the CLI does."""
    landing = restore_files(
        Dataset(spark, data_dir).archive, create_scratch_folder(spark, "landing")
    )
    return _build_preparation_job(spark, out_dir, database).run(landing)


def prepare_validation_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the six key checks on the unvalidated sources and return the results. Publish only if all pass."""
    return _build_preparation_job(spark, out_dir, database).run_gated(
        Dataset(spark, data_dir).preparation_inputs()
    )


def prepare_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the curated report from unvalidated sources, quarantining rows that would fail the key checks."""
    return _build_preparation_job(spark, out_dir, database).run_with_quarantine(
        Dataset(spark, data_dir).preparation_inputs()
    )


def reload_source_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the four stored tables, including any partial output from a failed run, and return control totals."""
    job = _build_preparation_job(spark, out_dir, database)
    job.load(Dataset(spark, data_dir).archive)
    return job.control_totals()


def prepare_partner_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Validate partner files, quarantine any delivery with an invalid file, and publish the report from the rest."""
    files_df = Dataset(spark, data_dir).table("partner_files")
    return partners.prepare_deliveries(
        files_df, _build_preparation_job(spark, out_dir, database, single_files=True)
    )


def load_evolving_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load partner transaction files with any column order or date format into one table, keeping extra columns."""
    files_df = Dataset(spark, data_dir).table("partner_files")
    return partners.load_transactions(
        files_df, out_dir or create_scratch_folder(spark, "partners")
    )


def erase_deleted_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propagate customer deletions to the six stored tables with customer IDs, and return post-erasure totals."""
    dataset = Dataset(spark, data_dir)
    tables = erasure.ErasableTables(
        spark, out_dir or create_scratch_folder(spark, "erasable")
    )
    tables.open({name: dataset.table(name) for name in erasure.TABLES})
    tables.erase(dataset.customer_updates)
    return tables.totals()


def export_source_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the four sources losslessly as CSV and JSON Lines, then read them back and return control totals."""
    sources = Dataset(spark, data_dir).source_tables()
    return exports.compute_control_totals(
        exports.export_sources(
            sources, out_dir or create_scratch_folder(spark, "handover")
        )
    )


def publish_dashboard_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    channels: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
) -> DataFrame:
    """Refresh the five dashboard datasets from a consistent snapshot of the sources, and return control totals."""
    dataset = Dataset(spark, data_dir)
    folder = out_dir or create_scratch_folder(spark, "dashboard")
    return exports.publish_dashboard(
        dataset.valid_campaigns,
        dataset.events,
        dataset.transactions,
        folder,
        channels,
        segments,
    )


def store_transactions_by_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the transactions partitioned by month, and return totals for each partition."""
    partitioned_df = exports.write_monthly_partitions(
        Dataset(spark, data_dir).transactions,
        resolve_output_path(spark, out_dir, "months"),
    )
    return exports.compute_monthly_totals(partitioned_df)


def upsert_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all customer updates in batches, in arrival order, and return the customer master table."""
    dataset = Dataset(spark, data_dir)
    customers = CustomerMaster(
        spark, out_dir or create_scratch_folder(spark, "customers")
    )
    customers.open(dataset.valid_customers)
    customers.merge(dataset.customer_updates)
    return customers.read()


def merge_transaction_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all corrections in batches, in arrival order, and return the corrected transactions."""
    dataset = Dataset(spark, data_dir)
    transactions = CorrectedTransactions(
        spark, out_dir or create_scratch_folder(spark, "corrected")
    )
    transactions.open(dataset.table("campaign_transactions"))
    transactions.merge(dataset.corrections)
    return transactions.read()


def merge_touches_into_contacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all touches and return one row per contact, labelled as inserted, updated or unchanged."""
    dataset = Dataset(spark, data_dir)
    contacts = Contacts(spark, out_dir or create_scratch_folder(spark, "contacts"))
    contacts.open(dataset.events)
    contacts.merge(dataset.touches)
    return contacts.read()


def refresh_revenue_incrementally(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply corrections incrementally and return revenue per campaign as of each monthly refresh."""
    dataset = Dataset(spark, data_dir)
    revenue = RevenueRefresh(
        spark, out_dir or create_scratch_folder(spark, "refreshes")
    )
    revenue.open(dataset.valid_transactions)
    revenue.refresh(dataset.corrections)
    return revenue.summaries()
