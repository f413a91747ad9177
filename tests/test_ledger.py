import pytest

from funnelyard import schemas
from funnelyard.cli import main
from funnelyard.plans.ledger import queries
from tests.support import day, collect_sorted_rows

CAMPAIGNS = [
    ("K1", "Spring", "Email", "2026-03-01", "2026-3-21", 400.0, "New", 0.1, 2.0)
]
CUSTOMERS = [("member", "New", True), ("guest", "New", False)]


def test_discounts_are_rounded_half_even_before_computing_net_amount(spark, dataset):
    orders = [
        ("member", 186.85, "Completed"),
        ("member", 54.95, "Completed"),
        ("member", 41.25, "refunded"),
        ("member", 197.73, "Refunded"),
        ("guest", 169.03, "Refunded"),
        ("member", -0.0, "Refunded"),
        ("member", None, "Completed"),
        ("stranger", None, "Completed"),
    ]
    checkouts = [
        (10 * n, customer_id, "K1", True, gross, n, status)
        for n, (customer_id, gross, status) in enumerate(orders)
    ]
    unpaid_checkout = (5, "member", "K1", None, 1.0, 0, None)
    data = dataset(
        campaigns=CAMPAIGNS,
        customers=CUSTOMERS,
        checkouts=[unpaid_checkout, *reversed(checkouts)],
    )
    ledger_df = queries.settle_conversions(spark, data.folder)
    assert collect_sorted_rows(
        ledger_df.selectExpr(
            "transaction_id", "string(discount_amount)", "string(net_amount)"
        )
    ) == [
        ("TRX-000001", "18.68", "168.17"),
        ("TRX-000002", "5.5", "49.45"),
        ("TRX-000003", "4.12", "37.13"),
        ("TRX-000004", "19.77", "-177.96"),
        ("TRX-000005", "0.0", "-169.03"),
        ("TRX-000006", "0.0", "0.0"),
        ("TRX-000007", None, None),
        ("TRX-000008", "0.0", None),
    ]
    assert collect_sorted_rows(ledger_df, "transaction_date")[-1] == (
        day("2026-03-28"),
    )


@pytest.mark.parametrize("strict", [False, True])
def test_duplicate_lookup_key_is_reported_or_fails_in_strict_mode(
    spark, dataset, tmp_path, strict
):
    checkouts = [(1, "member", "K1", True, 10.0, 0, "Completed")]
    data = dataset(
        campaigns=CAMPAIGNS, customers=[*CUSTOMERS, CUSTOMERS[1]], checkouts=checkouts
    )
    output_dir = tmp_path / "out"
    assert (
        main(
            [
                "settle",
                "--data",
                data.folder,
                "--out",
                str(output_dir),
                *["--strict"] * strict,
            ]
        )
        == strict
    )
    assert output_dir.exists() != strict
    if not strict:
        assert collect_sorted_rows(
            spark.read.csv(f"{output_dir}/repeated_ids", header=True)
        ) == [("customers", "guest", "2", "1")]
        exported_df = spark.read.csv(f"{output_dir}/transactions", header=True)
        assert (exported_df.columns, exported_df.count()) == (
            schemas.TRANSACTIONS.names,
            1,
        )
