"""Boundary-condition tests for the reports, with hand-computed expected results."""

import pytest

from funnelyard import schemas
from funnelyard.errors import DuplicateKeyError
from funnelyard.registry import discover_queries
from tests.support import at, day, collect_sorted_rows


def row(schema, **values):
    return tuple(values.get(name) for name in schema.names)


def make_campaign(campaign_id, start=None, end=None, **fields):
    return row(
        schemas.CAMPAIGNS,
        campaign_id=campaign_id,
        start_date=start,
        end_date=end,
        **fields,
    )


def make_event(customer_id, campaign_id, *stages):
    return row(
        schemas.EVENTS,
        customer_id=customer_id,
        campaign_id=campaign_id,
        **dict.fromkeys(stages, True),
    )


def make_transaction(
    transaction_id, customer_id, campaign_id=None, date=None, net=None, status=None
):
    return transaction_id, customer_id, campaign_id, date, None, None, status, net


def touches(*steps):
    """Build touch log rows from (customer, campaign, stage, time) tuples, duplicating each to simulate redelivery."""
    return [
        (touch_id, *step[:3], at(step[3]), at("2026-12-01"))
        for touch_id, step in enumerate(steps)
    ] * 2


@pytest.fixture
def report(spark, dataset):
    return lambda name, *columns, **tables: collect_sorted_rows(
        discover_queries()[name](spark, dataset(**tables).folder), *columns
    )


def test_last_touch_lookback_includes_day_90_and_breaks_ties_by_larger_id(report):
    touch_log = touches(
        ("U", "A", "clicked", "2026-01-01 23:59"),
        ("U", "B", "clicked", "2026-01-01 23:59"),
    )
    dates = {
        "day before": "2025-12-31",
        "same day": "2026-1-1",
        "day 90": "2026-4-1",
        "day 91": "2026-4-2",
    }
    transactions = [
        make_transaction(transaction_id, "U", "A", date)
        for transaction_id, date in dates.items()
    ]
    columns = "transaction_id", "touch_campaign_id", "agrees"
    assert report(
        "last_touch_attribution",
        *columns,
        touch_log=touch_log,
        campaign_transactions=transactions,
    ) == [
        ("day 90", "B", False),
        ("day 91", None, None),
        ("day before", None, None),
        ("same day", "B", False),
    ]


def test_conversion_paths_collapse_repeated_channels_and_end_at_each_conversion(report):
    steps = [
        ("U", campaign, "converted" if campaign == "!" else "clicked", "2026-01-01")
        for campaign in "EE?S!!ES!SE"
    ]
    campaigns = [
        make_campaign("E", channel="Email"),
        make_campaign("S", channel="SMS"),
        make_campaign("?"),
    ]
    assert report(
        "conversion_paths", touch_log=touches(*steps), campaigns=campaigns
    ) == [("Email > SMS", 2, 1, 2.5)]


def test_cohorts_use_calendar_months(report):
    purchases = [
        ("A", "2025-12-31", 5.0),
        ("A", "2026-1-1", -5.0),
        ("B", "2025-12-1", None),
        (None, "2026-1-1", 9.0),
    ]
    transactions = [
        make_transaction(None, customer, None, date, net)
        for customer, date, net in [*purchases, ("C", "soon", 9.0)]
    ]
    assert report("cohort_retention", campaign_transactions=transactions) == [
        (day("2025-12-01"), 0, 2, 2, 1, 5),
        (day("2025-12-01"), 1, 2, 1, 0.5, -5),
    ]


def test_tied_values_get_equal_rfm_scores(report):
    transactions = [
        make_transaction(f"T{n}", f"U{n}", None, f"2026-1-{n}", net)
        for n, net in enumerate([-1.0, 7.0, 7.0, 9.0], 1)
    ]
    columns = "recency_score", "frequency_score", "money_score"
    scores = report(
        "customer_value_scores", *columns, campaign_transactions=transactions
    )
    assert scores == [(1, 1, 1), (2, 1, 2), (3, 1, 2), (4, 1, 4)]


def test_refund_does_not_reset_payback_date_and_rolling_window_spans_seven_days(report):
    transactions = [
        make_transaction(None, None, "K", f"2026-1-{n}", net)
        for n, net in [(1, 4.0), (7, 6.0), (8, -5.0), (99, 50.0)]
    ]
    actual = report(
        "daily_revenue_and_payback",
        campaigns=[make_campaign("K", budget=10.0)],
        campaign_transactions=transactions,
    )
    assert [metrics[2:6] for metrics in actual] == [
        (4, 4, 4, 0.4),
        (6, 10, 10, 1),
        (-5, 1, 5, 0.5),
    ]
    assert {metrics[6] for metrics in actual} == {day("2026-01-07")}


def test_null_channel_is_distinct_from_rollup_total_and_buyers_are_counted_once(report):
    tables = {
        "campaigns": [
            make_campaign("K", channel="SMS", budget=8.0),
            make_campaign("L"),
        ],
        "campaign_transactions": [
            make_transaction("T1", "U", "K", net=4.0),
            make_transaction("T2", "U", "L", net=12.0),
        ],
    }
    assert report(
        "kpi_by_filter_choice",
        "all_channels",
        "channel",
        "purchasing_customers",
        "roas",
        **tables,
    ) == [
        *[(False, None, 1, None)] * 2,
        *[(False, "SMS", 1, 0.5)] * 2,
        *[(True, None, 1, 2)] * 2,
    ]


def test_filtered_dashboard_includes_only_transactions_of_matching_campaigns(
    spark, dataset
):
    transactions = [
        make_transaction("T1", "U", "K", net=4.0),
        make_transaction("T2", "U", "L", net=12.0),
    ]
    data = dataset(
        campaigns=[make_campaign("K", channel="SMS"), make_campaign("L")],
        campaign_transactions=transactions,
    )
    totals_df = discover_queries()["publish_dashboard_datasets"](
        spark, data.folder, channels=["SMS"]
    )
    assert (
        dict(collect_sorted_rows(totals_df, "dataset", "net_revenue"))["kpi_summary"]
        == 4
    )


def test_strict_lookup_rejects_exact_duplicate_rows(spark, dataset):
    with pytest.raises(DuplicateKeyError, match="customer_id"):
        discover_queries()["checkouts_with_lookups"](
            spark, dataset(customers=[("U", None, None)] * 2).folder, strict=True
        )


def test_campaigns_overlap_on_shared_day_but_not_on_adjacent_days(report):
    periods = {
        "A": (1, 5),
        "B": (6, 9),
        "C": (9, 12),
        "D": (12, 12),
        "swapped": (12, 1),
    }
    campaigns = [
        make_campaign(campaign, f"2026-1-{start}", f"2026-1-{end}")
        for campaign, (start, end) in periods.items()
    ]
    actual = report(
        "contact_pressure",
        campaigns=campaigns,
        campaign_events=[make_event("U", campaign) for campaign in periods] * 2,
    )
    assert actual == [("U", 4, 2, day("2026-01-09"))]


def test_funnel_row_is_out_of_order_only_when_gating_clears_a_flag(report):
    assert report(
        "gate_funnel",
        campaign_events=[
            make_event("A", None, "sent", "clicked"),
            make_event("B", None),
        ],
    ) == [
        ("A", None, True, False, False, False, True),
        ("B", None, False, False, False, False, False),
    ]


def test_pricing_audit_reports_faults_by_precedence_and_rounds_half_to_even(report):
    prices = {
        "right": (18.68, -168.17),
        "missing": (1.0, None),
        "discount": (18.69, 168.17),
        "sign": (18.68, 168.17),
    }
    transactions = [
        (transaction_id, "U", None, None, 186.85, discount, "Refunded", net)
        for transaction_id, (discount, net) in prices.items()
    ]
    transactions.append(("net", "stranger", None, None, 10.0, 0.0, "refunded", 9.0))
    tables = {"customers": [("U", None, True)], "campaign_transactions": transactions}
    assert report(
        "audit_transaction_pricing", "transaction_id", "fault", "expected_net", **tables
    ) == [
        ("discount", "discount", -168.17),
        ("missing", "missing", -168.17),
        ("net", "net", 10),
        ("sign", "sign", -168.17),
    ]


def test_stage_delay_is_non_negative_and_requires_previous_stage(report):
    opens = [
        ("A", "10:00:00"),
        ("B", "10:00:01.5"),
        ("B", "11:00:00"),
        ("C", "09:59:59"),
    ]
    steps = [(customer, "K", "sent", "2026-01-01 10:00") for customer in "ABCD"] + [
        ("D", "K", "clicked", "2026-01-02")
    ]
    steps += [
        (customer, "K", "opened", f"2026-01-01 {time}") for customer, time in opens
    ]
    assert report("funnel_stage_delays", touch_log=touches(*steps)) == [
        ("K", "opened", 2, 0.75, 0, 1.5)
    ]


def test_latest_correction_reassigns_revenue_and_updates_roas_target_status(report):
    timestamp = at("2026-01-01")
    corrections = [
        (
            n,
            *make_transaction("T", None, campaign, net=10.0),
            "upsert",
            None,
            timestamp,
            timestamp,
        )
        for n, campaign in enumerate("KL")
    ]
    tables = {
        "campaigns": [
            make_campaign(campaign, budget=10.0, roas_target=1.0) for campaign in "KL"
        ],
        "transaction_corrections": corrections,
    }
    assert report(
        "correction_impact",
        campaign_transactions=[make_transaction("T", None, "K", net=10.0)],
        **tables,
    ) == [
        ("K", 10, 0, 1, 0, 1, "lost"),
        ("L", 0, 10, 0, 1, 1, "gained"),
    ]


def test_transaction_lag_is_expected_from_end_date_through_seven_days_after(report):
    transactions = [
        make_transaction(None, None, "K", f"2026-1-{day_of_month}")
        for day_of_month in (4, 5, 9, 10, 17, 18, 32)
    ]
    tables = {
        "campaigns": [make_campaign("K", "2026-1-5", "2026-1-10")],
        "campaign_transactions": transactions,
    }
    actual = report(
        "transaction_lag_audit", "timing", "transaction_rows", "mean_lag_days", **tables
    )
    assert actual == [
        ("during", 2, -3),
        ("early", 1, -6),
        ("expected", 2, 3.5),
        ("late", 1, 8),
        ("undated", 1, None),
    ]


def test_top_ten_customers_break_ties_by_code_point_order(report):
    transactions = [
        make_transaction(None, customer, "K", net=float(customer == "z"))
        for customer in "abcdefghiZz"
    ]
    actual = report(
        "top_customers_per_campaign",
        "customer_rank",
        "customer_id",
        campaign_transactions=transactions,
    )
    assert actual == list(enumerate("zZabcdefgh", 1))


def test_retargeting_excludes_refunded_buyers_but_not_buyers_from_other_campaigns(
    report,
):
    events = [
        make_event(customer, "K", stage)
        for customer, stage in zip("ABCC", ["clicked", "opened", "opened", "converted"])
    ]
    tables = {
        "customers": [(customer, None, None) for customer in "ABCD"],
        "campaigns": [make_campaign("K")],
        "campaign_events": [*events, make_event("D", "K", "sent")],
        "campaign_transactions": [
            make_transaction("T1", "A", "L"),
            make_transaction("T2", "B", "K", status="Refunded"),
        ],
    }
    assert report("retargeting_list", "customer_id", "last_stage", **tables) == [
        ("A", "clicked")
    ]
    assert report("reconcile_conversions", **tables) == [
        ("K", 0, 1, 1, 0),
        ("L", 0, 0, 0, 1),
    ]


def test_same_day_purchases_add_no_gap_and_null_attributes_form_a_group(report):
    transactions = [
        make_transaction(f"T{n}", "U", None, f"2026-1-{n}", 0.1) for n in (1, 1, 2, 12)
    ]
    tables = {
        "customers": [("U", None, None), ("V", None, None)],
        "campaign_transactions": transactions,
    }
    assert report("repeat_purchase_gaps", **tables) == [(None, None, 1, 2, 5.5, 1, 10)]
    assert report("loyalty_comparison", **tables) == [
        (None, None, 2, 1, 1, None, 0, 0.4, 0.2)
    ]
    profiles = report(
        "customer_loyalty_profile",
        "transactions",
        "net_revenue",
        "last_purchase",
        **tables,
    )
    assert profiles == [(0, 0, None), (3, 0.4, day("2026-01-12"))]


def test_lateness_buckets_include_their_one_hour_and_one_day_upper_bounds(report):
    times = [
        "02 12:00:00.000001",
        "02 12:00",
        "02 11:00",
        "02 10:59:59.999999",
        "01 12:00",
        "01 11:59:59.5",
    ]
    event_times = [None, *(at(f"2026-01-{time}") for time in times)]
    touch_log = [
        (n, None, None, None, event_time, at("2026-01-02 12:00"))
        for n, event_time in enumerate(event_times)
    ]
    assert report("late_touch_report", touch_log=touch_log + touch_log[:2]) == [
        (day("2026-01-02"), 7, 2, 1, 1, 2, 2, 1, 86_400.5)
    ]


def test_transactions_without_campaign_do_not_join_to_null_campaign_id(report):
    transactions = [make_transaction("T", "U", net=-3.0, status="Refunded")] * 2 + [
        make_transaction(None, None, net=9.0),
        make_transaction("S", "U"),
    ]
    actual = report(
        "revenue_breakdown",
        campaigns=[make_campaign(None)],
        campaign_transactions=transactions,
    )
    assert actual == [(None, False, 4, 2, 1, 2, 0, 0, -6, 3, 1)]


def test_same_day_contacts_are_ordered_by_campaign_id_and_null_segments_never_match(
    report,
):
    tables = {
        "customers": [
            ("A", "New", None),
            ("B", "new", None),
            ("C", None, None),
            ("D", "New", None),
        ],
        "campaigns": [
            make_campaign("K9", "2026-1-1", target_segment="New"),
            make_campaign("K10", "2026-01-01"),
        ],
        "campaign_events": [
            make_event("A", "K9", "converted"),
            *(make_event(customer, "K9") for customer in "ABC"),
            make_event("A", "K10"),
        ],
    }
    responses = report(
        "response_by_contact_number",
        "contact_number",
        "contacts",
        "converted",
        **tables,
    )
    assert responses == [(1, 3, 0), (2, 1, 1)]
    assert report("audience_coverage", **tables) == [
        ("K10", None, 0, 0, 0, 0, None),
        ("K9", "New", 2, 2, 1, 1, 0.5),
    ]
    assert report("audience_targeting_audit", **tables) == [
        ("K10", 0, 0, 1, None, None),
        ("K9", 2, 1, 1, 0.5, 0),
    ]


def test_last_update_per_timestamp_wins_and_purchases_join_as_of_end_of_day(report):
    changes = [
        ("upsert", "New", "01"),
        ("delete", None, "02 23:59"),
        ("upsert", "Active", "02 23:59"),
    ]
    changes.append(("delete", None, "04"))
    tables = {
        "customers": [("U", "New", None)],
        "customer_updates": [
            (update_id, "U", operation, segment, None, *[at(f"2026-01-{time}")] * 2)
            for update_id, (operation, segment, time) in enumerate(changes)
        ],
        "campaign_transactions": [
            make_transaction(None, "U", None, f"2026-1-{n}", float(n))
            for n in range(1, 5)
        ],
    }
    assert report("customer_segment_history", **tables) == [
        ("U", 1, "New", None, None, at("2026-01-02 23:59")),
        ("U", 2, "Active", None, at("2026-01-02 23:59"), at("2026-01-04")),
    ]
    actual = report(
        "revenue_by_segment_at_purchase",
        "known",
        "customer_segment",
        "net_revenue",
        **tables,
    )
    assert actual == [(False, None, 4), (True, "Active", 5), (True, "New", 1)]
