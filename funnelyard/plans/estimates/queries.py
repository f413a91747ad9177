"""Entry points that compute the approximate metrics on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from funnelyard.plans.estimates import bootstrap, sketches
from funnelyard.sources.dataset import Dataset
from funnelyard.sources.files import write_parquet
from funnelyard.workspace import resolve_output_path


def approx_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write per-campaign sketches and use them to estimate reach for every dashboard filter combination."""
    data = Dataset(spark, data_dir)
    reach_sketches = write_parquet(
        sketches.build_reach_sketches(data.events),
        resolve_output_path(spark, out_dir, "reach"),
    )
    return sketches.estimate_reach_by_filters(reach_sketches, data.valid_campaigns)


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month, over the trailing three months and to date."""
    return sketches.estimate_monthly_buyers(Dataset(spark, data_dir).transactions)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per campaign."""
    return sketches.estimate_order_value_quantiles(
        Dataset(spark, data_dir).transactions
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap of every pair of campaigns."""
    return sketches.estimate_audience_overlap(Dataset(spark, data_dir).events)


def approx_frequent_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with enough transactions to skew customer metrics."""
    return sketches.find_frequent_buyers(Dataset(spark, data_dir).transactions)


def roas_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each campaign's return on ad spend."""
    data = Dataset(spark, data_dir)
    return bootstrap.bootstrap_roas_interval(data.transactions, data.valid_campaigns)
