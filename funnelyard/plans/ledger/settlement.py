"""Convert paid checkouts into transactions with sequential IDs, booking dates and prices."""

from pyspark.sql import DataFrame

from funnelyard import schemas
from funnelyard.functions.dates import add_days, parse_date_columns
from funnelyard.operators.joins import skew_join
from funnelyard.operators.keys import check_many_to_one, deduplicate_and_drop_conflicts
from funnelyard.operators.ranking import with_sequence_ids
from funnelyard.plans.ledger.pricing import (
    LOYALTY_DISCOUNT_RATE,
    loyalty_discount,
    net_amount,
    negate_refunds,
    with_membership,
)
from funnelyard.plans.quality.checks import find_duplicate_ids
from funnelyard.sources.files import write_csv, write_parquet
from funnelyard.workspace import run_concurrently

# Transaction IDs are formatted as TRX-000001. Numbers longer than six digits are not truncated.
ID_PREFIX = "TRX-"
ID_DIGITS = 6


def settle(
    checkouts: DataFrame,
    campaigns: DataFrame,
    customers: DataFrame,
    discount_rate: float = LOYALTY_DISCOUNT_RATE,
) -> DataFrame:
    """Return one transaction per paid checkout, numbered in checkout order and dated `lag_days` after campaign end."""
    paid_checkouts = checkouts.filter("converted")
    with_ids = with_sequence_ids(
        paid_checkouts, "transaction_id", "checkout_id", ID_PREFIX, ID_DIGITS
    )
    with_end_date = skew_join(
        with_ids,
        campaigns.select("campaign_id", "end_date"),
        ["campaign_id"],
        like=paid_checkouts,
    )
    return (
        with_membership(with_end_date, customers, like=paid_checkouts)
        .withColumns(
            {
                "transaction_date": add_days("end_date", "lag_days"),
                "discount_amount": loyalty_discount(discount_rate),
            }
        )
        .withColumn("net_amount", negate_refunds(net_amount("discount_amount")))
        .select(*schemas.TRANSACTIONS.names, "checkout_id")
    )


def settle_and_export(
    checkouts: DataFrame,
    campaigns: DataFrame,
    customers: DataFrame,
    out_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Settle checkouts against unvalidated lookup tables, write the results and return the ledger.

    IDs with conflicting lookup rows are treated as unmatched. With `strict`, any duplicate ID fails the job
    before it writes. The outputs are `repeated_ids` (duplicate IDs in either lookup table), `ledger` (each
    transaction with its checkout ID) and `transactions` (the same rows as CSV in the eight-column source schema).
    """
    lookups = {
        "campaigns": (campaigns, "campaign_id"),
        "customers": (customers, "customer_id"),
    }
    if strict:
        for table, key in lookups.values():
            check_many_to_one(table, key)
    settled = settle(
        checkouts,
        *(
            parse_date_columns(deduplicate_and_drop_conflicts(table, key))
            for table, key in lookups.values()
        ),
    )
    ledger, _ = run_concurrently(
        checkouts.sparkSession,
        [
            lambda: write_parquet(settled, f"{out_dir}/ledger"),
            lambda: write_csv(find_duplicate_ids(lookups), f"{out_dir}/repeated_ids"),
        ],
    )
    write_csv(ledger.drop("checkout_id"), f"{out_dir}/transactions")
    return ledger
