"""Contact pressure: how many campaigns each customer receives, and how response varies with that number.

Events are first reduced to one row per customer and planned campaign, so the size of each customer's
window partition is bounded by the number of campaigns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    inline,
    lit,
    min_by,
    row_number,
    struct,
)

from funnelyard.functions import alias_columns
from funnelyard.functions.numbers import safe_ratio
from funnelyard.operators.joins import skew_join
from funnelyard.plans.measures import contacts, response_counts


def contact_pressure(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return each customer's peak number of concurrent campaigns and the first date of that peak.

    Uses a sweep line: each campaign emits +1 on its start date and -1 on the day after its end date, and
    the peak is the maximum of the running sum.
    """
    periods = campaigns.select("campaign_id", "start_date", "end_date").filter(
        "start_date <= end_date"
    )
    deltas = array(
        struct(col("start_date").alias("day"), lit(1).alias("step")),
        struct(date_add("end_date", 1).alias("day"), lit(-1).alias("step")),
    )
    peak_sort_key = struct(-col("running"), "day")
    return (
        skew_join(contacts(events), periods, ["campaign_id"], "inner", like=events)
        # Repartition before exploding, so the shuffle moves one row per contact instead of two.
        .repartition("customer_id")
        .select("customer_id", inline(deltas))
        .withColumn(
            "running",
            F.sum("step").over(Window.partitionBy("customer_id").orderBy("day")),
        )
        .filter(col("step") > 0)
        .groupBy("customer_id")
        .agg(
            count("*").alias("campaign_count"),
            F.max("running").alias("peak_concurrent"),
            min_by("day", peak_sort_key).alias("peak_date"),
        )
    )


def response_by_contact_number(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count opens, clicks and conversions by contact number, ordering each customer's campaigns by start date."""
    start_dates = campaigns.select("campaign_id", "start_date").filter(
        col("start_date").isNotNull()
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        "start_date", "campaign_id"
    )
    return (
        skew_join(contacts(events), start_dates, ["campaign_id"], "inner", like=events)
        .withColumn("contact_number", row_number().over(customer_window))
        .groupBy("contact_number")
        .agg(*alias_columns(response_counts()))
        .withColumn("conversion_rate", safe_ratio("converted", "contacts"))
    )
