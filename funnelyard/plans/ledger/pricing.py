"""Loyalty discount and refund rules, and an audit of recorded prices against those rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from funnelyard.functions import ColumnOrName, as_column
from funnelyard.functions.labels import first_matching_label
from funnelyard.functions.numbers import round_half_even, to_cents
from funnelyard.operators.joins import skew_join
from funnelyard.plans.measures import is_refund

LOYALTY_DISCOUNT_RATE = 0.10


def loyalty_discount(discount_rate: float = LOYALTY_DISCOUNT_RATE) -> Column:
    """Return the member discount on the gross amount, rounded to cents, or 0 if `loyalty_member` is false or null."""
    return when(
        col("loyalty_member"), round_half_even(col("gross_amount") * discount_rate, 2)
    ).otherwise(0.0)


def net_amount(discount: ColumnOrName) -> Column:
    """Subtract the already rounded discount from the gross amount and round the result to cents."""
    return round_half_even(col("gross_amount") - as_column(discount), 2)


def negate_refunds(amount: ColumnOrName) -> Column:
    """Negate the amount on refund rows. Subtracts from zero because unary negation can produce -0.0."""
    return when(is_refund(), 0.0 - as_column(amount)).otherwise(as_column(amount))


def with_membership(
    df: DataFrame, customers: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add `loyalty_member`, which is true for members and null otherwise. `like` is passed to `skew_join`."""
    members = customers.filter("loyalty_member").select("customer_id", "loyalty_member")
    return skew_join(df, members, ["customer_id"], like=like)


def audit_pricing(
    transactions: DataFrame,
    customers: DataFrame,
    discount_rate: float = LOYALTY_DISCOUNT_RATE,
) -> DataFrame:
    """Return transactions whose discount or net amount is null or off by a cent or more, with the reason in `fault`."""
    priced = (
        with_membership(transactions.filter(col("gross_amount").isNotNull()), customers)
        .withColumn("expected_discount", loyalty_discount(discount_rate))
        .withColumn("expected_net", negate_refunds(net_amount("expected_discount")))
    )
    net_cents = to_cents("net_amount")
    expected_net_cents = to_cents("expected_net")
    fault_conditions = {
        "missing": col("discount_amount").isNull() | net_cents.isNull(),
        "discount": to_cents("discount_amount") != to_cents("expected_discount"),
        "sign": (net_cents != expected_net_cents) & (net_cents == -expected_net_cents),
        "net": net_cents != expected_net_cents,
    }
    source_columns = [
        "transaction_id",
        "customer_id",
        "status",
        "gross_amount",
        "discount_amount",
        "net_amount",
    ]
    audited = priced.select(
        *source_columns,
        "expected_discount",
        "expected_net",
        first_matching_label(fault_conditions).alias("fault")
    )
    return audited.filter(col("fault").isNotNull())
