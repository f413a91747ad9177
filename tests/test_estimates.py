"""Compare estimates with exact results, using the largest sample so that sketches run in estimation mode."""

from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from funnelyard.plans.estimates import bootstrap, queries, sketches
from funnelyard.sources.dataset import Dataset
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir"])
def data(spark, request):
    return Dataset(spark, request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def events(data):
    return collect_sorted_rows(data.events, "campaign_id", "customer_id", "converted")


@pytest.fixture(scope="module")
def amounts(data):
    by_campaign = defaultdict(list)
    for campaign, amount in collect_sorted_rows(
        data.transactions.dropna(subset="net_amount"), "campaign_id", "net_amount"
    ):
        by_campaign[campaign].append(amount)
    return by_campaign


def approx_distinct_count(customers):
    return pytest.approx(len(set(customers) - {None}), rel=0.05, abs=2)


def test_approx_reach_for_every_filter_combination(spark, data, events):
    dimensions = {
        key: values
        for key, *values in collect_sorted_rows(
            data.valid_campaigns, "campaign_id", "channel", "target_segment"
        )
    }
    reached = defaultdict(list)
    converted = defaultdict(list)
    for campaign, customer, is_converted in events:
        if campaign in dimensions:
            for channel, segment in product(
                *([(False, value), (True, None)] for value in dimensions[campaign])
            ):
                reached[channel + segment].append(customer)
                converted[channel + segment].append(customer if is_converted else None)
    assert {
        row[:4]: row[4:]
        for row in collect_sorted_rows(queries.approx_reach(spark, data.folder))
    } == {
        group: (
            len(reached[group]),
            approx_distinct_count(reached[group]),
            approx_distinct_count(converted[group]),
        )
        for group in reached
    }


def test_combined_reach_for_campaign_subset(data, events):
    campaign_ids = sorted({campaign for campaign, *_ in events} - {None})[::7]
    combined_reach = sketches.estimate_combined_reach(
        sketches.build_reach_sketches(data.events), campaign_ids
    ).first()
    assert combined_reach.reached_customers == approx_distinct_count(
        customer for campaign, customer, _ in events if campaign in campaign_ids
    )


def test_approx_monthly_rolling_and_cumulative_buyers(spark, data):
    buyers = defaultdict(list)
    for customer, date in collect_sorted_rows(
        data.transactions.select("customer_id", "transaction_date").dropna()
    ):
        buyers[12 * date.year + date.month].append(customer)

    def count_buyers(end_month, window_months):
        return approx_distinct_count(
            buyer
            for month in buyers
            if end_month - window_months < month <= end_month
            for buyer in buyers[month]
        )

    estimates = collect_sorted_rows(queries.approx_monthly_buyers(spark, data.folder))
    assert {12 * month.year + month.month: counts for month, *counts in estimates} == {
        month: [
            len(buyers[month]),
            count_buyers(month, 1),
            count_buyers(month, 3),
            count_buyers(month, month),
        ]
        for month in buyers
    }


def test_order_value_quantiles_are_observed_values_within_rank_error(
    spark, data, amounts
):
    estimates = collect_sorted_rows(
        queries.approx_order_value_quantiles(spark, data.folder)
    )
    assert [(campaign, count) for campaign, count, *_ in estimates] == [
        (k, len(v)) for k, v in amounts.items()
    ]
    for campaign, count, *quantiles in estimates:
        for probability, quantile in zip(
            sketches.ORDER_VALUE_QUANTILES.values(), quantiles, strict=True
        ):
            ranks = np.flatnonzero(np.array(amounts[campaign]) == quantile) + 1
            assert np.abs(ranks - probability * count).min() <= 0.005 * count + 1


def test_audience_overlap_approximates_jaccard_for_every_pair(data, events):
    audiences = defaultdict(set)
    for campaign, customer, _ in events:
        if None not in (campaign, customer):
            audiences[campaign].add(customer)
    estimates = collect_sorted_rows(sketches.estimate_audience_overlap(data.events))
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for left, right, jaccard in estimates:
        intersection_size = len(audiences[left] & audiences[right])
        assert (
            abs(
                jaccard
                - intersection_size
                / (len(audiences[left]) + len(audiences[right]) - intersection_size)
            )
            <= 0.02
        )
    assert (
        collect_sorted_rows(
            sketches.estimate_audience_overlap(
                data.events.union(data.events).repartition(5)
            )
        )
        == estimates
    )


def test_audience_overlap_for_large_overlapping_audiences(spark):
    customer_id_expr = "string(id % 200000 + id DIV 200000 * 60000)"
    events_df = spark.range(600_000).selectExpr(
        "string(id DIV 200000) AS campaign_id", f"{customer_id_expr} AS customer_id"
    )
    estimates = [
        jaccard
        for *_, jaccard in collect_sorted_rows(
            sketches.estimate_audience_overlap(events_df)
        )
    ]
    assert estimates == pytest.approx([14 / 26, 8 / 32, 14 / 26], abs=0.02)


def test_finds_frequent_buyers_in_long_tailed_data(spark):
    customer_id_expr = "if(id % 3 = 1, 'guest', if(id % 498 = 0, 'trade', if(id < 400, 'rare', string(id))))"
    transactions_df = spark.range(0, 300_000, 1, 7).selectExpr(
        f"{customer_id_expr} AS customer_id"
    )
    assert collect_sorted_rows(sketches.find_frequent_buyers(transactions_df)) == [
        ("guest", 100_000, 300_000),
        ("trade", 603, 300_000),
    ]


def test_roas_interval_bounds_fall_in_tails_of_numpy_bootstrap(spark, data, amounts):
    budgets = dict(
        collect_sorted_rows(
            data.valid_campaigns.filter("budget > 0"), "campaign_id", "budget"
        )
    )
    intervals = collect_sorted_rows(queries.roas_bootstrap_interval(spark, data.folder))
    assert {row[0] for row in intervals} == budgets.keys() & amounts.keys()
    rng = np.random.default_rng(0)
    for campaign, count, roas, low, high in intervals:
        cents = np.rint(np.array(amounts[campaign]) * 100)
        assert (count, roas) == (len(cents), cents.sum() / 100 / budgets[campaign])
        resampled_totals = np.concatenate(
            [rng.choice(cents, (500, count)).sum(axis=1) for _ in range(10)]
        )
        bounds = (
            np.quantile(
                resampled_totals, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf"
            )
            / 100
            / budgets[campaign]
        )
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_roas_interval_matches_normal_approximation_for_large_campaign(spark, table):
    amounts_df = spark.range(600_000).selectExpr(
        "'K1' AS campaign_id", "double(id % 3000) AS net_amount"
    )
    interval = bootstrap.bootstrap_roas_interval(
        amounts_df, table([("K1", 1.0)], "campaign_id string, budget double")
    ).first()
    standard_error = np.arange(3_000).std() * 600_000**0.5
    z_scores = [
        (bound - interval.roas) / standard_error
        for bound in (interval.roas_low, interval.roas_high)
    ]
    assert z_scores == pytest.approx([-1.96, 1.96], abs=0.3)


def test_roas_interval_depends_on_seed_but_not_row_order(spark, small_dir, monkeypatch):
    monkeypatch.setattr(bootstrap, "AMOUNTS_PER_SHARD", 4)
    data = Dataset(spark, small_dir)
    intervals = collect_sorted_rows(
        bootstrap.bootstrap_roas_interval(data.transactions, data.valid_campaigns)
    )
    assert (
        collect_sorted_rows(
            bootstrap.bootstrap_roas_interval(
                data.transactions.repartition(5), data.valid_campaigns
            )
        )
        == intervals
    )
    assert (
        collect_sorted_rows(
            bootstrap.bootstrap_roas_interval(
                data.transactions, data.valid_campaigns, seed=1
            )
        )
        != intervals
    )
