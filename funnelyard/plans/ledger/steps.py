"""Individual settlement steps, each runnable on a data directory to inspect booking dates, prices and IDs."""

from pyspark.sql import DataFrame, SparkSession

from funnelyard.functions.dates import add_days
from funnelyard.functions.labels import format_id
from funnelyard.operators.joins import lookup_join, skew_join
from funnelyard.operators.ranking import with_sequence_ids
from funnelyard.plans.ledger.pricing import (
    loyalty_discount,
    net_amount,
    negate_refunds,
    with_membership,
)
from funnelyard.plans.ledger.settlement import ID_DIGITS, ID_PREFIX
from funnelyard.sources.dataset import Dataset


def checkouts_with_lookups(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Enrich checkouts with campaign end date and loyalty membership. With `strict`, fail on duplicate lookup keys."""
    data = Dataset(spark, data_dir)
    if strict:
        with_end_date = lookup_join(
            data.checkouts, data.campaigns, "campaign_id", ["end_date"]
        )
        return lookup_join(
            with_end_date, data.customers, "customer_id", ["loyalty_member"]
        )
    with_end_date = skew_join(
        data.checkouts,
        data.valid_campaigns.select("campaign_id", "end_date"),
        ["campaign_id"],
    )
    membership = data.valid_customers.select("customer_id", "loyalty_member")
    return skew_join(with_end_date, membership, ["customer_id"], like=data.checkouts)


def checkout_booking_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each checkout's booking date as the campaign end date plus `lag_days`."""
    data = Dataset(spark, data_dir)
    with_end_date = skew_join(
        data.checkouts,
        data.valid_campaigns.select("campaign_id", "end_date"),
        ["campaign_id"],
    )
    return with_end_date.select(
        "checkout_id", add_days("end_date", "lag_days").alias("transaction_date")
    )


def checkout_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each checkout's loyalty discount, rounded to cents."""
    data = Dataset(spark, data_dir)
    enriched_checkouts = with_membership(data.checkouts, data.valid_customers)
    return enriched_checkouts.select(
        "checkout_id",
        "status",
        "gross_amount",
        loyalty_discount().alias("discount_amount"),
    )


def checkout_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each checkout's price as the gross amount minus the rounded discount."""
    return checkout_discounts(spark, data_dir).withColumn(
        "price", net_amount("discount_amount")
    )


def checkout_net_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each checkout's net amount: its price, negated for refunds."""
    return checkout_prices(spark, data_dir).withColumn(
        "net_amount", negate_refunds("price")
    )


def transaction_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a gapless sequential transaction ID to each paid checkout."""
    paid_checkouts = (
        Dataset(spark, data_dir).checkouts.filter("converted").select("checkout_id")
    )
    return with_sequence_ids(
        paid_checkouts, "transaction_id", "checkout_id", ID_PREFIX, ID_DIGITS
    )


def basket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each checkout ID as a prefixed, zero-padded label without truncating long IDs."""
    label = format_id("BSK-", "checkout_id", ID_DIGITS)
    return Dataset(spark, data_dir).checkouts.select(
        "checkout_id", label.alias("basket_label")
    )
