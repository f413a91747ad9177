"""Event arrival latency and delays between funnel stages."""

from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from funnelyard.functions import alias_columns
from funnelyard.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
)
from funnelyard.operators.keys import count_row_occurrences
from funnelyard.operators.ranking import exact_quantiles
from funnelyard.schemas import CONTACT_KEY, STAGES

# Delays are in microseconds, so this gives blocks of about 17 seconds nested in blocks of about 200 days.
DELAY_BLOCK_BITS = (24, 20)


def late_touch_report(touches: DataFrame) -> DataFrame:
    """Report distinct touches, redeliveries and arrival latency for each day on which touches were received."""
    delay = col("delay")
    delay_buckets = {
        "undated": delay.isNull(),
        "clock_ahead": delay < 0,
        "within_hour": delay.between(0, MICROS_PER_HOUR),
        "within_day": (delay > MICROS_PER_HOUR) & (delay <= MICROS_PER_DAY),
        "over_day": delay > MICROS_PER_DAY,
    }
    return (
        count_row_occurrences(touches.select("touch_id", "occurred_at", "received_at"))
        .withColumn("delay", micros_between("occurred_at", "received_at"))
        .groupBy(col("received_at").cast("date").alias("received_day"))
        .agg(
            count("*").alias("touches"),
            F.sum(col("copies") - 1).alias("redeliveries"),
            *(
                count_if(condition).alias(name)
                for name, condition in delay_buckets.items()
            ),
            (F.max(delay) / MICROS_PER_SECOND).alias("max_delay_seconds"),
        )
    )


def get_stage_timestamps(touches: DataFrame) -> DataFrame:
    """Return one row per contact with the earliest timestamp of each stage: `sent_at`, `opened_at` and so on."""
    stage_aggs = {
        f"{stage}_at": F.min(when(col("stage") == stage, col("occurred_at")))
        for stage in STAGES
    }
    valid_touches = touches.filter(col("stage").isin(*STAGES)).dropna(
        subset=[*CONTACT_KEY, "occurred_at"]
    )
    return valid_touches.groupBy(*CONTACT_KEY).agg(*alias_columns(stage_aggs))


def funnel_stage_delays(touches: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 delay since the previous stage, per campaign and stage."""
    delays = {
        stage: micros_between(f"{prev_stage}_at", f"{stage}_at")
        for prev_stage, stage in pairwise(STAGES)
    }
    histogram = (
        get_stage_timestamps(touches)
        .select("campaign_id", *alias_columns(delays))
        .unpivot("campaign_id", None, "stage", "delay")
        .filter(col("delay") >= 0)
        .groupBy("campaign_id", "stage", "delay")
        .count()
    )
    total_delay = F.sum(col("delay").cast("decimal(19,0)") * col("count")).cast(
        "double"
    )
    extra_aggs = [
        F.sum("count").alias("contacts"),
        (total_delay / F.sum("count")).alias("mean_seconds"),
    ]
    quantiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    stats_micros = exact_quantiles(
        histogram,
        ["campaign_id", "stage"],
        "delay",
        quantiles,
        extra_aggs,
        DELAY_BLOCK_BITS,
    )
    return stats_micros.withColumns(
        {name: col(name) / MICROS_PER_SECOND for name in ("mean_seconds", *quantiles)}
    )
