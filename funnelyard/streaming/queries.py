"""Entry points that run the streaming jobs until all available input in a data directory is processed.

Output tables and checkpoints are written to `out_dir`, so a later run processes only new data.
Without `out_dir`, a scratch directory is used.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelyard.sources.dataset import Dataset
from funnelyard.sources.landing import FileArchive
from funnelyard.streaming.intake import EventValidationJob, FileIngestionJob
from funnelyard.streaming.replay import build_backfill_schedule
from funnelyard.streaming.runner import await_all
from funnelyard.streaming.totals import DailyRevenueJob, LivePerformanceJob
from funnelyard.streaming.touches import (
    ClickOutcomes,
    ContactProgressJob,
    EngagementSessions,
    HourlyEngagementJob,
)
from funnelyard.workspace import create_scratch_folder


def stream_campaign_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the campaign performance table incrementally from the event and transaction streams."""
    dataset = Dataset(spark, data_dir)
    job = LivePerformanceJob(
        dataset.valid_campaigns,
        out_dir or create_scratch_folder(spark, "live_performance"),
    )
    streams = dataset.stream("campaign_events"), dataset.stream("campaign_transactions")
    job.start(
        *streams, build_backfill_schedule(dataset.transactions)
    ).awaitTermination()
    return job.read()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily revenue per campaign from a transaction stream with duplicate and late rows."""
    dataset = Dataset(spark, data_dir)
    job = DailyRevenueJob(
        spark, out_dir or create_scratch_folder(spark, "daily_revenue")
    )
    job.start(
        dataset.stream("campaign_transactions"),
        build_backfill_schedule(dataset.transactions),
    ).awaitTermination()
    return job.read()


def stream_file_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming event and transaction file exactly once, and return totals per campaign."""
    landing_zone = FileArchive(Dataset(spark, data_dir).stream("raw_files"))
    job = FileIngestionJob(
        spark, landing_zone, out_dir or create_scratch_folder(spark, "deliveries")
    )
    await_all(job.start())
    return job.totals()


def stream_validate_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Accept one streamed event per known contact, quarantine orphans and duplicates, and count rows by status."""
    dataset = Dataset(spark, data_dir)
    job = EventValidationJob(
        dataset.customers,
        dataset.campaigns,
        out_dir or create_scratch_folder(spark, "validated"),
    )
    job.start(
        dataset.stream("campaign_events"), build_backfill_schedule(dataset.events)
    ).awaitTermination()
    return job.totals()


def stream_contact_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each contact's funnel progress from touches that may arrive out of order."""
    job = ContactProgressJob(spark, out_dir or create_scratch_folder(spark, "progress"))
    job.start(Dataset(spark, data_dir).stream("touch_log")).awaitTermination()
    return job.read()


def stream_hourly_engagement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count sends, opens, clicks and conversions per channel and hour as touches arrive."""
    dataset = Dataset(spark, data_dir)
    job = HourlyEngagementJob(
        dataset.valid_campaigns, out_dir or create_scratch_folder(spark, "hourly")
    )
    job.follow(lambda: dataset.touches)
    return job.read()


def stream_click_to_conversion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each streamed click to the conversion that followed within a day, if any."""
    job = ClickOutcomes(spark, out_dir or create_scratch_folder(spark, "clicks"))
    job.follow(lambda: Dataset(spark, data_dir).touches)
    return job.read()


def stream_engagement_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's streamed opens, clicks and conversions."""
    job = EngagementSessions(spark, out_dir or create_scratch_folder(spark, "sessions"))
    job.follow(lambda: Dataset(spark, data_dir).touches)
    return job.read()
