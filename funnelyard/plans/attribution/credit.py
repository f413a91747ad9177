"""Revenue attribution to the campaigns that a customer clicked before purchasing.

`transactions` has one row per transaction. Clicks are aggregated by day, then joined to purchases on the
customer and a date block. This avoids a many-to-many join explosion between a link scanner's clicks and
a guest account's purchases.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lead,
    least,
    sequence,
    struct,
    unix_date,
)

from funnelyard.functions import alias_columns
from funnelyard.functions.numbers import from_cents, sum_cents
from funnelyard.operators.frames import union_all
from funnelyard.operators.joins import skew_join
from funnelyard.operators.keys import latest_per_key
from funnelyard.schemas import CONTACT_KEY

LOOKBACK_DAYS = 90
HALF_LIFE_DAYS = 7


def _select_clicks(touches: DataFrame) -> DataFrame:
    clicks = touches.filter(col("stage") == "clicked").dropna(
        subset=[*CONTACT_KEY, "occurred_at"]
    )
    return clicks.select(
        "touch_id",
        *CONTACT_KEY,
        "occurred_at",
        col("occurred_at").cast("date").alias("day")
    )


def _block(day: Column, lookback_days: int) -> Column:
    return floor(unix_date(day) / (lookback_days + 1))


def _explode_lookback_blocks(
    clicks: DataFrame, last_day: Column, lookback_days: int
) -> DataFrame:
    """Explode daily clicks into the one or two date blocks that their attribution window overlaps."""
    blocks = sequence(
        _block(col("day"), lookback_days), _block(col("last_day"), lookback_days)
    )
    return clicks.withColumn("last_day", last_day).withColumn("block", explode(blocks))


def _is_in_attribution_window() -> Column:
    return col("transaction_date").between(col("day"), col("last_day"))


def attribute_last_touch(
    transactions: DataFrame,
    touches: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each transaction to the customer's latest click in the lookback window and flag if the campaigns match.

    Clicks on the transaction date count. If given, `like` is a cheaper-to-scan source of transactions used to
    detect hot keys.
    """
    daily_clicks = latest_per_key(
        _select_clicks(touches), ["customer_id", "day"], ["occurred_at", "touch_id"]
    )
    next_click_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    last_day = least(date_sub(next_click_day, 1), date_add("day", lookback_days))
    click_blocks = _explode_lookback_blocks(
        daily_clicks.withColumnRenamed("campaign_id", "touch_campaign_id"),
        last_day,
        lookback_days,
    )
    block = _block(col("transaction_date"), lookback_days)
    purchases, skew_source = (
        df.withColumn("block", block) for df in (transactions, like or transactions)
    )
    return skew_join(
        purchases,
        click_blocks,
        ["customer_id", "block"],
        also=_is_in_attribution_window(),
        like=skew_source,
    ).select(
        "transaction_id",
        col("campaign_id").alias("recorded_campaign_id"),
        "net_amount",
        "touch_id",
        "touch_campaign_id",
        col("occurred_at").alias("touched_at"),
        (col("campaign_id") == col("touch_campaign_id")).alias("agrees"),
    )


def attribute_multi_touch(
    transactions: DataFrame,
    touches: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Compute revenue per campaign under the first-touch, last-touch, linear and time-decay attribution models.

    Revenue with no preceding click is attributed to a null campaign, so all four columns have the same total.
    """
    sort_key = struct("occurred_at", "touch_id")
    daily_clicks = (
        _select_clicks(touches)
        .distinct()
        .groupBy("customer_id", "day", "campaign_id")
        .agg(
            count("*").alias("clicks"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    click_blocks = _explode_lookback_blocks(
        daily_clicks, date_add("day", lookback_days), lookback_days
    )
    purchases = (
        transactions.filter(col("net_amount").isNotNull())
        .groupBy("customer_id", "transaction_date")
        .agg(sum_cents("net_amount").alias("cents"))
        .withColumn("block", _block(col("transaction_date"), lookback_days))
    )
    skew_source = _select_clicks(touches).withColumn(
        "block", _block(col("day"), lookback_days)
    )
    matched_df = skew_join(
        click_blocks,
        purchases,
        ["customer_id", "block"],
        "inner",
        _is_in_attribution_window(),
        like=skew_source,
    )
    purchase_window = Window.partitionBy("customer_id", "transaction_date")

    def normalize_weight(weight: Column) -> Column:
        """Normalize `weight` per purchase. A purchase's extra no-click row gets full credit if it is the only row."""
        total_weight = F.sum(weight).over(purchase_window)
        return coalesce(weight / total_weight, total_weight.isNull().cast("double"))

    decay = F.pow(0.5, datediff("transaction_date", "day") / half_life_days)
    model_weights = {
        "first_touch_revenue": col("first")
        .eqNullSafe(F.min("first").over(purchase_window))
        .cast("int"),
        "last_touch_revenue": col("last")
        .eqNullSafe(F.max("last").over(purchase_window))
        .cast("int"),
        "linear_revenue": normalize_weight(col("clicks")),
        "time_decay_revenue": normalize_weight(col("clicks") * decay),
    }
    return (
        union_all([matched_df, purchases])
        .select("campaign_id", "cents", *alias_columns(model_weights))
        .filter(col("linear_revenue") > 0)
        .groupBy("campaign_id")
        .agg(
            *(
                from_cents(F.sum(col("cents") * col(model))).alias(model)
                for model in model_weights
            )
        )
    )
