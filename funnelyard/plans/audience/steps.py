"""Individual audience selection steps, each runnable on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from funnelyard.functions.labels import map_lookup
from funnelyard.functions.numbers import capped_size
from funnelyard.operators.grouping import aggregate_partitioned
from funnelyard.operators.joins import skew_join
from funnelyard.operators.sampling import (
    sample_per_group,
    flag_stratified_sample,
    assign_by_weight,
)
from funnelyard.plans.audience.selection import (
    AUDIENCE_CAP,
    SEGMENT_SAMPLE_RATES,
    count_customers_by_segment,
)
from funnelyard.schemas import CONTACT_KEY
from funnelyard.sources.dataset import Dataset

HOLDOUT_WEIGHTS = {"send": 0.92, "hold_out": 0.08}
FEEDBACK_RATES = {"Email": 0.05, "SMS": 0.02, "Push": 0.02}


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose segment is exactly "High Value"."""
    return Dataset(spark, data_dir).valid_customers.filter(
        col("customer_segment") == "High Value"
    )


def one_off_send_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-value customers, marked as sent for a one-off mailing outside the campaign plan."""
    send_columns = {"campaign_id": lit("ONE-OFF"), "sent": lit(True)}
    return (
        high_value_customers(spark, data_dir)
        .select("customer_id")
        .withColumns(send_columns)
    )


def capped_segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size before and after applying the audience cap."""
    segment_sizes = count_customers_by_segment(Dataset(spark, data_dir).valid_customers)
    return segment_sizes.withColumn(
        "capped_size", capped_size("eligible", AUDIENCE_CAP)
    )


def segment_sample_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size and sampling rate, which is null if none is configured."""
    segment_sizes = count_customers_by_segment(Dataset(spark, data_dir).valid_customers)
    return segment_sizes.withColumn(
        "sample_rate", map_lookup("customer_segment", SEGMENT_SAMPLE_RATES)
    )


def contact_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of up to 120 contacted customers per campaign."""
    contacted = aggregate_partitioned(
        Dataset(spark, data_dir).events.select(*CONTACT_KEY).dropna(), CONTACT_KEY
    )
    return sample_per_group(contacted, ["campaign_id"], "customer_id", AUDIENCE_CAP)


def holdout_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the send or holdout (control) arm using a reproducible weighted split."""
    return assign_by_weight(
        Dataset(spark, data_dir).valid_customers, "arm", "customer_id", HOLDOUT_WEIGHTS
    )


def feedback_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every contact with a reproducible feedback request flag, set at its channel's sampling rate."""
    dataset = Dataset(spark, data_dir)
    channels = dataset.valid_campaigns.select("campaign_id", "channel")
    contacts = aggregate_partitioned(
        dataset.events.select(*CONTACT_KEY).dropna(), CONTACT_KEY
    )
    contacts = skew_join(contacts, channels, ["campaign_id"], like=dataset.events)
    return flag_stratified_sample(
        contacts, "channel", struct(*CONTACT_KEY), FEEDBACK_RATES
    )
