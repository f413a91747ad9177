"""Entry points that run the attribution, journey and delay queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from funnelyard.plans.attribution import credit, delays, journeys, uplift
from funnelyard.sources.dataset import Dataset


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each transaction to the customer's latest click, alongside its recorded campaign."""
    dataset = Dataset(spark, data_dir)
    return credit.attribute_last_touch(
        dataset.valid_transactions, dataset.touches, like=dataset.transactions
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per campaign under the first-touch, last-touch, linear and time-decay models."""
    dataset = Dataset(spark, data_dir)
    return credit.attribute_multi_touch(dataset.valid_transactions, dataset.touches)


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequences of channels that customers click before converting."""
    dataset = Dataset(spark, data_dir)
    return journeys.conversion_paths(dataset.touches, dataset.valid_campaigns)


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to channels in proportion to their Markov chain removal effect."""
    dataset = Dataset(spark, data_dir)
    return journeys.compute_markov_attribution(dataset.touches, dataset.valid_campaigns)


def late_touch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and duplicate deliveries of funnel messages per day."""
    return delays.late_touch_report(Dataset(spark, data_dir).touches)


def funnel_stage_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time customers take between consecutive funnel stages in each campaign."""
    return delays.funnel_stage_delays(Dataset(spark, data_dir).touches)


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's purchase rate and spend uplift over its holdout group, and its incremental ROAS."""
    dataset = Dataset(spark, data_dir)
    members = uplift.build_trial_members(
        dataset.valid_campaigns, dataset.events, dataset.holdouts, dataset.transactions
    )
    return uplift.compute_campaign_uplift(dataset.valid_campaigns, members)
