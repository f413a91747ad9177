"""Entry points that run the audience selection and analysis queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from funnelyard.functions.draws import DEFAULT_SEED
from funnelyard.operators.sampling import flag_stratified_sample, assign_by_weight
from funnelyard.plans.audience import (
    affinity,
    overlap,
    pressure,
    selection,
    suppression,
)
from funnelyard.sources.dataset import Dataset
from funnelyard.sources.files import write_jsonl
from funnelyard.workspace import resolve_output_path


def eligible_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each campaign with every customer in its target segment."""
    dataset = Dataset(spark, data_dir)
    return selection.build_eligible_audience(
        dataset.valid_customers, dataset.valid_campaigns
    )


def build_send_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cap: int = selection.AUDIENCE_CAP,
    seed: int = DEFAULT_SEED,
    suppress: bool = False,
) -> DataFrame:
    """Sample and write a reproducible random audience for each campaign, capped at 120 customers by default."""
    dataset = Dataset(spark, data_dir)
    customers = (
        suppression.exclude_suppressed(dataset.valid_customers, dataset.touches)
        if suppress
        else dataset.valid_customers
    )
    send_list = selection.build_send_list(customers, dataset.valid_campaigns, cap, seed)
    return write_jsonl(send_list, resolve_output_path(spark, out_dir, "send_list"))


def suppression_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers to exclude from sends because they unsubscribed or their messages bounce."""
    return suppression.build_suppression_list(Dataset(spark, data_dir).touches)


def audience_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's eligible and capped audience sizes, and the share of eligible customers contacted."""
    dataset = Dataset(spark, data_dir)
    return selection.audience_coverage(
        dataset.valid_customers, dataset.valid_campaigns, dataset.events
    )


def weighted_customer_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each customer ID to one of four weighted cells, for experiments and staged sends."""
    customer_ids = (
        Dataset(spark, data_dir).customers.select("customer_id").dropna().distinct()
    )
    return assign_by_weight(
        customer_ids, "cell", "customer_id", selection.CELL_WEIGHTS, seed
    )


def stratified_customer_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, strict: bool = False
) -> DataFrame:
    """Return every customer with a reproducible sample flag, set at their segment's sampling rate."""
    customers = Dataset(spark, data_dir).valid_customers.select(
        "customer_id", "customer_segment"
    )
    return flag_stratified_sample(
        customers,
        "customer_segment",
        "customer_id",
        selection.SEGMENT_SAMPLE_RATES,
        seed,
        strict,
    )


def union_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the contact lists from the batch export and the tracking log, keeping duplicates."""
    dataset = Dataset(spark, data_dir)
    return selection.union_audiences(dataset.events, dataset.touches)


def retargeting_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the retargeting list of customers who engaged with a campaign but made no purchase from it."""
    dataset = Dataset(spark, data_dir)
    non_converters = selection.retargeting_list(
        dataset.events,
        dataset.transactions,
        dataset.valid_campaigns,
        dataset.valid_customers,
    )
    return write_jsonl(
        non_converters, resolve_output_path(spark, out_dir, "retargeting")
    )


def contact_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent campaigns targeting each customer."""
    dataset = Dataset(spark, data_dir)
    return pressure.contact_pressure(dataset.events, dataset.valid_campaigns)


def response_by_contact_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how response varies with the number of campaigns a customer has already received."""
    dataset = Dataset(spark, data_dir)
    return pressure.response_by_contact_number(dataset.events, dataset.valid_campaigns)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of contacted customers shared by each pair of campaigns."""
    return overlap.compute_audience_overlap(Dataset(spark, data_dir).events)


def campaign_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns whose audiences overlap, directly or transitively."""
    return overlap.group_campaigns_by_overlap(Dataset(spark, data_dir).events)


def lookalike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score non-converting customers by their proximity to converters in the click graph."""
    return affinity.compute_lookalike_scores(Dataset(spark, data_dir).events)


def audience_adjusted_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's conversion rate, adjusted for its customers' overall propensity to convert."""
    return affinity.compute_adjusted_conversion(Dataset(spark, data_dir).events)
