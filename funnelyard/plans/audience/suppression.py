"""Send suppression based on unsubscribes and bounces in the touch log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from funnelyard.functions.labels import first_matching_label, is_true
from funnelyard.operators.joins import skew_join
from funnelyard.schemas import RESPONSES

UNSUBSCRIBED = "unsubscribed"
BOUNCED = "bounced"


def build_suppression_list(touches: DataFrame) -> DataFrame:
    """Return one row per customer to exclude from all sends, with the `reason` and its start time, `since`.

    Unsubscribes are permanent. Bounce suppression starts at the first bounce since the customer last opened, clicked
    or converted. A null `occurred_at` falls back to `received_at`, so that no opt-out is missed.
    """

    def event_time_for(*stages: str) -> Column:
        return when(col("stage").isin(*stages), coalesce("occurred_at", "received_at"))

    customer_touches = touches.dropna(subset="customer_id")
    responses = customer_touches.filter(col("stage").isin(*RESPONSES)).groupBy(
        "customer_id"
    )
    last_responses = responses.agg(F.max(event_time_for(*RESPONSES)).alias("responded"))
    unsubscribed_at = F.min(event_time_for(UNSUBSCRIBED))
    bounced_at = F.min(
        when(
            ~is_true(col("responded") > event_time_for(BOUNCED)),
            event_time_for(BOUNCED),
        )
    )
    reasons = {
        UNSUBSCRIBED: unsubscribed_at.isNotNull(),
        BOUNCED: bounced_at.isNotNull(),
    }
    return (
        skew_join(
            customer_touches.filter(col("stage").isin(UNSUBSCRIBED, BOUNCED)),
            last_responses,
            ["customer_id"],
        )
        .groupBy("customer_id")
        .agg(
            first_matching_label(reasons).alias("reason"),
            coalesce(unsubscribed_at, bounced_at).alias("since"),
        )
        .filter(col("reason").isNotNull())
    )


def exclude_suppressed(customers: DataFrame, touches: DataFrame) -> DataFrame:
    """Filter out suppressed customers. Applying this before sampling keeps audiences at their full size."""
    return customers.join(build_suppression_list(touches), "customer_id", "left_anti")
