"""Test campaign performance metrics and reports against hand-calculated values."""

import re

import pytest
from pyspark.errors import PySparkException

from funnelyard.jobs.exports import publish_dashboard
from funnelyard.plans.measures import RATIOS
from funnelyard.plans.performance import campaigns, dashboard, funnel, queries, revenue
from funnelyard.sources.catalog import register_temp_views
from funnelyard.sources.dataset import Dataset
from funnelyard.sources.files import read_csv
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    write_dataset,
)

# Six campaigns of 120 sends each: channel, budget, conversion target, ROAS target, opens, clicks, conversions, revenue.
SEASON_METRICS = {
    "CMP-001": ("Email", 400.0, 0.08, 4.0, 81, 28, 13, 1458.00),
    "CMP-002": ("Paid Social", 1200.0, 0.04, 2.5, 93, 21, 3, 102.50),
    "CMP-003": ("SMS", 500.0, 0.07, 2.0, 98, 32, 13, 1098.66),
    "CMP-004": ("Push", 300.0, 0.09, 4.5, 85, 28, 9, 1057.66),
    "CMP-005": ("Email", 350.0, 0.10, 5.0, 66, 30, 10, 872.59),
    "CMP-006": ("Paid Search", 900.0, 0.05, 3.0, 91, 31, 7, 1231.75),
}


def make_campaign(
    campaign_id, budget, channel="Email", conversion_target=None, roas_target=None
):
    return (
        campaign_id,
        "name",
        channel,
        "2026-03-01",
        "2026-03-21",
        budget,
        "New",
        conversion_target,
        roas_target,
    )


def make_transaction(transaction_id, customer_id, campaign_id, net):
    return (
        transaction_id,
        customer_id,
        campaign_id,
        "2026-03-25",
        net,
        0.0,
        "Completed",
        net,
    )


@pytest.fixture(scope="module")
def season_dir(tmp_path_factory):
    campaign_rows, events, transactions = [], [], []
    for key, (
        channel,
        budget,
        *targets,
        opens,
        clicks,
        conversions,
        net_revenue,
    ) in SEASON_METRICS.items():
        campaign_rows.append(make_campaign(key, budget, channel, *targets))
        events += [
            (f"U{n}", key, True, n < opens, n < clicks, n < conversions)
            for n in range(120)
        ]
        amounts = [
            round(net_revenue - 50 * (conversions - 1), 2),
            *[50.0] * (conversions - 1),
        ]
        transactions += [
            make_transaction(f"{key}-{n}", f"U{n}", key, amount)
            for n, amount in enumerate(amounts)
        ]
    folder = tmp_path_factory.mktemp("season")
    return write_dataset(
        folder,
        campaigns=campaign_rows,
        campaign_events=events,
        campaign_transactions=transactions,
    )


def test_curated_report_matches_expected_metrics(spark, season_dir):
    report = queries.curated_performance(spark, season_dir).select(
        "campaign_id", "average_order_value", *RATIOS
    )
    assert [tuple(row) for row in report.collect()] == [
        ("CMP-001", 112.15, 0.675, 0.3457, 0.1083, 0.4643, 3.645, 30.77),
        ("CMP-006", 175.96, 0.7583, 0.3407, 0.0583, 0.2258, 1.3686, 128.57),
        ("CMP-003", 84.51, 0.8167, 0.3265, 0.1083, 0.4062, 2.1973, 38.46),
        ("CMP-004", 117.52, 0.7083, 0.3294, 0.075, 0.3214, 3.5255, 33.33),
        ("CMP-005", 87.26, 0.55, 0.4545, 0.0833, 0.3333, 2.4931, 35.0),
        ("CMP-002", 34.17, 0.775, 0.2258, 0.025, 0.1429, 0.0854, 400.0),
    ]


def test_dashboard_matches_expected_metrics(spark, season_dir):
    kpis = queries.kpi_summary(spark, season_dir).first()
    assert (kpis.budget, kpis.net_revenue) == (3650, 5821.16)
    assert (round(kpis.roas, 4), round(kpis.conversion_rate, 4)) == (1.5948, 0.0764)
    overall_funnel = queries.funnel_progression(spark, season_dir).filter(
        "campaign_id IS NULL"
    )
    assert collect_sorted_rows(overall_funnel, "stage_count", "drop_off") == [
        (55, 115),
        (170, 344),
        (514, 206),
        (720, None),
    ]
    statuses = dict(
        collect_sorted_rows(
            queries.target_performance(spark, season_dir),
            "campaign_id",
            "target_status",
        )
    )
    assert list(statuses.values()) == [
        "conversion_only",
        "neither",
        "both",
        "neither",
        "neither",
        "conversion_only",
    ]
    assert collect_sorted_rows(
        queries.roas_vs_target(spark, season_dir), "roas_rank", "campaign_id"
    )[0] == (1, "CMP-001")


def test_missing_facts_default_to_zero_and_undefined_ratios_are_null(spark, dataset):
    yes, no = True, False
    data = dataset(
        campaigns=[
            make_campaign("K1", 100.0),
            make_campaign("K2", 0.0),
            make_campaign("K3", 50.0),
            make_campaign("K4", 80.0),
            make_campaign("K5", 40.0),
        ],
        campaign_events=[
            ("U1", "K1", yes, yes, yes, yes),
            ("U2", "K1", yes, yes, yes, no),
            ("U3", "K1", yes, yes, no, no),
            ("U4", "K1", no, None, no, no),
            ("U1", "K2", yes, yes, yes, yes),
            ("U2", "K4", yes, no, no, no),
        ],
        campaign_transactions=[
            make_transaction("1", "U1", "K1", 90.0),
            make_transaction("2", "U1", "K1", 50.0),
            make_transaction("3", "U2", "K1", -40.0),
            make_transaction("4", "U1", "K2", 18.0),
            make_transaction("5", "U3", "K5", None),
            make_transaction("6", "U3", "K5", 10.0),
            make_transaction("7", "U1", "K9", 99.0),
        ],
    )
    assert collect_sorted_rows(
        queries.curated_performance(spark, data.folder).drop(
            *campaigns.PLAN_COLUMNS[1:]
        )
    ) == [
        ("K1", 4, 3, 2, 1, 3, 2, 100, 33.33, 0.75, 0.6667, 0.25, 0.5, 1, 100),
        ("K2", 1, 1, 1, 1, 1, 1, 18, 18, 1, 1, 1, 1, None, 0),
        ("K3", 0, 0, 0, 0, 0, 0, 0, 0, None, None, None, None, 0, None),
        ("K4", 1, 0, 0, 0, 0, 0, 0, 0, 0, None, 0, None, 0, None),
        ("K5", 0, 0, 0, 0, 2, 1, 10, 10, None, None, None, None, 0.25, None),
    ]


def test_sql_view_matches_dataframe_api_after_tables_are_reloaded(
    spark, season_dir, awkward_dir
):
    queries.campaign_performance(spark, season_dir)
    data = Dataset(spark, awkward_dir)
    register_temp_views(
        {
            "campaigns": data.campaigns,
            "campaign_events": data.events,
            "transactions": data.transactions,
        }
    )
    expected = campaigns.campaign_performance(
        data.campaigns, data.events, data.transactions
    )
    assert collect_sorted_rows(
        spark.table("campaign_performance")
    ) == collect_sorted_rows(expected)


def test_reports_prune_unused_columns(spark, season_dir):
    def get_scanned_columns(query):
        scans = re.findall(
            r"(\w+)\.parquet\].*ReadSchema: struct<(.*)>",
            get_physical_plan(query(spark, season_dir)),
        )
        return {name: re.findall(r"(\w+):", columns) for name, columns in scans}

    assert get_scanned_columns(queries.target_performance)["campaign_events"] == [
        "campaign_id",
        "converted",
    ]
    assert get_scanned_columns(queries.revenue_ranking)["campaign_transactions"] == [
        "campaign_id",
        "net_amount",
    ]


def test_top_n_revenue_ranking_keeps_ties_and_reports_share_of_overall_total(dataset):
    revenue_by_campaign = {"A": 50.0, "B": 30.0, "C": 30.0, "D": -10.0}
    data = dataset(
        campaigns=[make_campaign(key, 1.0) for key in revenue_by_campaign],
        campaign_transactions=[
            make_transaction(key, "U1", key, net)
            for key, net in revenue_by_campaign.items()
        ],
    )
    top = dashboard.revenue_ranking(
        campaigns.join_revenue(data.campaigns, data.transactions), top=2
    )
    assert collect_sorted_rows(top, "campaign_id", "revenue_rank", "revenue_share") == [
        ("A", 1, 0.5),
        ("B", 2, 0.3),
        ("C", 2, 0.3),
    ]


def test_unset_filter_matches_all_and_empty_filter_matches_nothing(spark, season_dir):
    campaigns_df = Dataset(spark, season_dir).campaigns
    filter_cases = [
        (None, None),
        (["Email"], None),
        (["Email"], ["Active"]),
        ([], None),
    ]
    assert [
        dashboard.filter_campaigns(campaigns_df, *filters).count()
        for filters in filter_cases
    ] == [6, 2, 0, 0]


def test_strict_mode_raises_for_channel_without_planning_rates(spark, season_dir):
    data = Dataset(spark, season_dir)
    funnels = campaigns.join_funnel(data.campaigns, data.events)
    assert (
        funnel.compare_funnel_to_channel_rates(
            funnels, funnel.PLANNING_RATES, strict=True
        ).count()
        == 6
    )
    with pytest.raises(PySparkException, match="no planning rates for channel 'Email'"):
        funnel.compare_funnel_to_channel_rates(
            funnels, funnel.PLANNING_RATES[1:], strict=True
        ).collect()
    with pytest.raises(ValueError):
        funnel.compare_funnel_to_channel_rates(funnels, funnel.PLANNING_RATES * 2)


def test_published_parquet_and_csv_match_reports(spark, season_dir, tmp_path):
    data = Dataset(spark, season_dir)
    sources = data.valid_campaigns, data.events, data.transactions
    filtered = publish_dashboard(*sources, str(tmp_path), channels=["Email"])
    assert ("kpi_summary", 1, 2330.59, 240) in collect_sorted_rows(filtered)
    for (name,) in collect_sorted_rows(
        publish_dashboard(*sources, str(tmp_path)), "dataset"
    ):
        report = getattr(queries, name)(spark, season_dir)
        assert_same_table(
            spark.read.parquet(f"{tmp_path}/{name}.parquet").toArrow(), report.toArrow()
        )
        assert_same_table(
            read_csv(spark, f"{tmp_path}/{name}.csv", report.schema).toArrow(),
            report.toArrow(),
        )


def test_read_campaign_detail_uses_partition_pruning(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    detail = revenue.build_transaction_detail(
        data.transactions, data.valid_campaigns, data.valid_customers, data.events
    )
    written_rows = collect_sorted_rows(
        revenue.write_transaction_detail(detail, str(tmp_path))
    )
    for campaign_id in ("CMP-1", "cmp-1", "", "a/b=c"):
        campaign_detail = revenue.read_campaign_detail(
            spark, str(tmp_path), campaign_id
        )
        assert (
            collect_sorted_rows(campaign_detail)
            == [row for row in written_rows if row[2] == campaign_id]
            != []
        )
        assert re.search(
            r"PartitionFilters: \[.*campaign_folder.*EqualTo\(campaign_id",
            get_physical_plan(campaign_detail),
        )
