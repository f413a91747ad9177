"""Audience selection for campaign sends."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, posexplode

from funnelyard.functions.draws import DEFAULT_SEED
from funnelyard.functions.labels import first_matching_label
from funnelyard.functions.numbers import capped_size, safe_ratio
from funnelyard.operators.frames import union_all, union_labelled
from funnelyard.operators.grouping import aggregate_partitioned
from funnelyard.operators.joins import skew_join
from funnelyard.operators.ranking import count_group_rows, with_group_row_number
from funnelyard.operators.sampling import sample_positions
from funnelyard.plans.measures import contacts
from funnelyard.schemas import CONTACT_KEY, CUSTOMER_ATTRIBUTES
from funnelyard.sizes import fits_broadcast

AUDIENCE_CAP = 120

# Default weights of the four test cells and default sampling rate per segment.
CELL_WEIGHTS = {"A": 0.25, "B": 0.40, "C": 0.15, "D": 0.20}
SEGMENT_SAMPLE_RATES = {
    "New": 0.10,
    "Active": 0.40,
    "High Value": 0.75,
    "At Risk": 0.30,
}


def _select_target_segments(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        "campaign_id", col("target_segment").alias("customer_segment")
    )


def count_customers_by_segment(customers: DataFrame) -> DataFrame:
    """Return the number of customers in each segment as `eligible`."""
    return customers.groupBy("customer_segment").agg(count("*").alias("eligible"))


def build_eligible_audience(customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Pair each campaign with every customer in its target segment."""
    eligible = skew_join(
        customers, _select_target_segments(campaigns), ["customer_segment"], "inner"
    )
    return eligible.select(*CONTACT_KEY, "loyalty_member")


def build_send_list(
    customers: DataFrame,
    campaigns: DataFrame,
    cap: int = AUDIENCE_CAP,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to `cap` customers from each campaign's target segment, independently and reproducibly.

    Customers are numbered once within each segment, and each campaign samples row numbers. This takes
    a single pass over the customers instead of one for every campaign that targets their segment.
    """
    if cap < 0:
        raise ValueError("the cap must not be negative")
    positions = sample_positions(col("eligible"), cap, seed, drawer=col("campaign_id"))
    sampled_positions = (
        _select_target_segments(campaigns)
        .join(
            count_group_rows(
                customers, "eligible", by="customer_segment", key="customer_id"
            ),
            "customer_segment",
        )
        .select(
            "campaign_id",
            "customer_segment",
            posexplode(positions).alias("draw", "position"),
        )
    )
    if fits_broadcast(_select_target_segments(campaigns), times=cap):
        sampled_positions = broadcast(sampled_positions)
    numbered_customers = with_group_row_number(
        customers, "position", by="customer_segment", key="customer_id"
    )
    return numbered_customers.join(
        sampled_positions, ["customer_segment", "position"]
    ).select(
        "campaign_id",
        (col("draw") + 1).alias("draw_no"),
        "customer_id",
        lit(True).alias("sent"),
    )


def audience_coverage(
    customers: DataFrame,
    campaigns: DataFrame,
    events: DataFrame,
    cap: int = AUDIENCE_CAP,
) -> DataFrame:
    """Return each campaign's eligible and capped audience sizes, and the share of eligible customers contacted."""
    contacted = aggregate_partitioned(events.select(*CONTACT_KEY), CONTACT_KEY)
    segments = customers.select("customer_id", "customer_segment")
    reached = (
        skew_join(contacted, segments, ["customer_id"], "inner", like=events)
        .groupBy("campaign_id", "customer_segment")
        .agg(count("*").alias("reached"))
    )
    return (
        _select_target_segments(campaigns)
        .join(count_customers_by_segment(customers), "customer_segment", "left")
        .join(reached, ["campaign_id", "customer_segment"], "left")
        .fillna(0, subset=["eligible", "reached"])
        .select(
            "campaign_id",
            col("customer_segment").alias("target_segment"),
            "eligible",
            capped_size("eligible", cap).alias("capped_size"),
            "reached",
            (col("eligible") - col("reached")).alias("unreached"),
            safe_ratio("reached", "eligible").alias("coverage"),
        )
    )


def retargeting_list(
    events: DataFrame,
    transactions: DataFrame,
    campaigns: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Return the contacts who opened or clicked but neither converted nor purchased from that campaign.

    Purchases are unioned in as conversions, so a single aggregation determines each contact's status.
    """
    responses = events.filter(col("opened") | col("clicked") | col("converted"))
    purchases = transactions.select(*CONTACT_KEY, lit(True).alias("converted"))
    last_stage = first_matching_label({"clicked": col("clicked")}, otherwise="opened")
    non_converters = contacts(union_all([responses, purchases])).filter(
        ~col("converted")
    )
    non_converters = skew_join(
        non_converters,
        campaigns.select("campaign_id", "channel"),
        ["campaign_id"],
        "inner",
        like=events,
    )
    return non_converters.join(customers, "customer_id").select(
        *CONTACT_KEY, last_stage.alias("last_stage"), "channel", *CUSTOMER_ATTRIBUTES
    )


def union_audiences(events: DataFrame, touches: DataFrame) -> DataFrame:
    """Union the contacts from the batch export with the sends from the tracking log, keeping duplicates."""
    id_cols = ["customer_id", "campaign_id"]
    sends = touches.filter(col("stage") == "sent")
    audiences_by_source = {
        "export": events.select(*id_cols, "sent"),
        "log": sends.select(
            *id_cols, lit(True).alias("sent"), col("occurred_at").alias("sent_at")
        ),
    }
    return union_labelled(audiences_by_source, "origin")
