"""Test customer-level reports against hand-calculated results."""

import pytest

from funnelyard.plans.customers import queries
from funnelyard.plans.quality.queries import automated_accounts
from tests.support import at, day, collect_sorted_rows, read_source_rows


def make_transaction(customer_id, campaign_id, date, net=10.0):
    return None, customer_id, campaign_id, date, net, 0.0, "Completed", net


def test_second_purchase_curve_censors_recent_buyers(spark, dataset):
    purchase_days = {
        "quick": [1, 1, 3, 4],
        "slow": [1, 11],
        "never": [1],
        "recent": [7],
    }
    data = dataset(
        customers=[(key, "New", True) for key in purchase_days],
        campaign_transactions=[
            make_transaction(key, None, f"2026-1-{day_of_month}")
            for key in purchase_days
            for day_of_month in purchase_days[key]
        ],
    )
    curve = collect_sorted_rows(
        queries.second_purchase_curve(spark, data.folder, as_of=day("2026-01-11"))
    )
    assert curve == [(True, 2, 4, 1, 1 / 4), (True, 10, 2, 1, 1 - 3 / 4 * 1 / 2)]


def test_second_purchase_curve_ignores_far_future_date_outlier(
    spark, dataset, small_dir
):
    tables = {
        name: read_source_rows(small_dir, name)
        for name in ("customers", "campaign_transactions")
    }
    tables["campaign_transactions"].append(
        make_transaction(tables["customers"][0][0], None, "2062-1-1")
    )
    curves = [
        collect_sorted_rows(queries.second_purchase_curve(spark, data_dir))
        for data_dir in (small_dir, dataset(**tables).folder)
    ]
    assert curves[0] == curves[1] != []


def test_acquisition_value_attributes_all_spend_to_acquiring_campaign(spark, dataset):
    transactions = [
        make_transaction("U1", "K1", "2026-1-1"),
        make_transaction("U1", "K2", "2026-2-1", 80.0),
        make_transaction("U2", "K1", "2026-1-9"),
    ]
    transactions += [
        make_transaction("U3", None, "2026-1-1"),
        make_transaction("U3", "K2", "2026-1-1"),
        make_transaction("U4", "K2", "tbd"),
    ]
    campaigns = [(key, *[None] * 4, 50.0, *[None] * 3) for key in ("K1", "K2")]
    acquisition_df = queries.acquisition_value(
        spark, dataset(campaigns=campaigns, campaign_transactions=transactions).folder
    )
    assert collect_sorted_rows(acquisition_df) == [
        ("K1", 50, 2, 1, 100, 25, 2),
        ("K2", 50, 0, 0, 0, None, 0),
    ]


def test_segment_migration_counts_only_segment_changes_inserts_and_deletes(
    spark, dataset
):
    changes = [("upsert", "New", True), ("upsert", "Active", True)]
    changes += [
        (change_type, None, None) for change_type in ("delete", "delete", "upsert")
    ]
    updates = [
        (n, "U1", *change, at(f"2026-0{n}-15"), at("2026-06-01"))
        for n, change in enumerate(changes, start=1)
    ]
    data = dataset(customers=[("U1", "New", False)], customer_updates=updates * 2)
    assert collect_sorted_rows(queries.segment_migration(spark, data.folder)) == [
        (day("2026-02-01"), "moved", "New", "Active", 1, 1),
        (day("2026-03-01"), "left", "Active", None, 1, 1),
        (day("2026-05-01"), "joined", None, None, 1, 1),
    ]


def test_segment_migration_counts_customer_once_per_direction(spark, dataset):
    updates = [
        (n, "U1", "upsert", ("New", "Active")[n % 2], None, *[at(f"2026-01-0{n}")] * 2)
        for n in range(1, 6)
    ]
    migration_df = queries.segment_migration(
        spark, dataset(customers=[("U1", "New", None)], customer_updates=updates).folder
    )
    assert collect_sorted_rows(migration_df, "to_segment", "customers", "changes") == [
        ("Active", 1, 3),
        ("New", 1, 2),
    ]


def test_automated_accounts_require_many_clicks_and_no_conversions(spark, dataset):
    touches = [("scanner", "clicked")] * 45 + [("browser", "clicked")] * 5
    touches += [("fan", "clicked"), ("fan", "converted")] * 50
    touch_log = [
        (n, customer_id, "K1", stage, None, at("2026-01-01"))
        for n, (customer_id, stage) in enumerate(touches)
    ]
    flagged_df = automated_accounts(
        spark, dataset(touch_log=touch_log + touch_log[45:50] * 20).folder
    )
    assert collect_sorted_rows(flagged_df) == [
        ("scanner", 45, 0.45, pytest.approx(0.5**45, abs=0))
    ]
