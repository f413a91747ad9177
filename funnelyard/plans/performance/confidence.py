"""Test whether a campaign's conversion rate differs significantly from its target."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sqrt

from funnelyard.functions.labels import first_matching_label
from funnelyard.functions.numbers import safe_ratio
from funnelyard.plans.measures import with_ratios

CONFIDENCE_LEVEL = 0.95


def compare_conversion_to_target(
    performance: DataFrame, confidence: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Return each campaign's conversion rate, its Wilson score interval and a `verdict` against the target.

    The verdict is `above` or `below` if the entire interval is on that side of the target, and `undecided`
    otherwise. It is null for campaigns with no target or no sends.
    """
    if not 0 < confidence < 1:
        raise ValueError("the confidence must lie between 0 and 1")
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    sent = col("customers_sent")
    converted = col("customers_converted")
    target = col("conversion_target")
    low = _wilson_lower_bound(converted, sent, z)
    high = 1 - _wilson_lower_bound(sent - converted, sent, z)
    verdict_conditions = {
        "above": low > target,
        "below": high < target,
        "undecided": target.between(low, high),
    }
    return with_ratios(performance, "conversion_rate").select(
        "campaign_id",
        "customers_sent",
        "conversion_rate",
        low.alias("rate_low"),
        high.alias("rate_high"),
        "conversion_target",
        first_matching_label(verdict_conditions).alias("verdict"),
    )


def _wilson_lower_bound(successes: Column, trials: Column, z: float) -> Column:
    """Return the Wilson lower bound. This form avoids catastrophic cancellation, so zero successes give exactly 0."""
    rate = safe_ratio(successes, trials)
    return (
        2
        * successes
        * rate
        / (2 * successes + z**2 + z * sqrt(z**2 + 4 * successes * (1 - rate)))
    )
