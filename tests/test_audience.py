import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from funnelyard.cli import main
from funnelyard.crosscheck import build_crosscheck_sql
from funnelyard.operators import baskets
from funnelyard.plans.audience import overlap, queries, selection, steps
from funnelyard.sources.dataset import Dataset
from funnelyard.workspace import configured
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    at,
    collect_sorted_rows,
    count_executed_scans,
    read_source_rows,
)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def is_within_binomial_tolerance(count, trials, probability):
    return (
        abs(count - trials * probability)
        <= 1 + 5 * (trials * probability * (1 - probability)) ** 0.5
    )


@pytest.fixture
def draw(spark):
    """Return a function that builds a send list for campaigns that all target the same segment."""

    def collect_send_list(num_customers, num_campaigns, **options):
        customers_df = spark.range(num_customers).selectExpr(
            "string(id) AS customer_id", "'New' AS customer_segment"
        )
        campaigns_df = spark.range(num_campaigns).selectExpr(
            "string(id) AS campaign_id", "'New' AS target_segment"
        )
        return collect_sorted_rows(
            selection.build_send_list(customers_df, campaigns_df, **options)
        )

    return collect_send_list


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "awkward_dir"])
def test_each_campaign_samples_distinct_eligible_customers_up_to_cap(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    eligible = group_by_key(
        collect_sorted_rows(
            queries.eligible_audience(spark, data_dir), "campaign_id", "customer_id"
        )
    )
    sampled = group_by_key(
        (campaign, rest)
        for campaign, *rest in collect_sorted_rows(
            queries.build_send_list(spark, data_dir)
        )
    )
    assert sampled.keys() == eligible.keys()
    for campaign, draws in sampled.items():
        draw_numbers, customers, sent = zip(*draws, strict=True)
        assert list(draw_numbers) == list(
            range(1, min(120, len(eligible[campaign])) + 1)
        )
        assert len(set(customers) & set(eligible[campaign])) == len(customers) and all(
            sent
        )


@pytest.mark.parametrize("customers", [12, 60], ids=["shuffled pool", "large pool"])
def test_sampling_is_uniform_and_independent_across_campaigns(draw, customers):
    send_list = draw(customers, 3_000, cap=5)
    sample_counts = Counter(customer for _, _, customer, _ in send_list)
    assert len(sample_counts) == customers
    assert all(
        is_within_binomial_tolerance(count, 3_000, 5 / customers)
        for count in sample_counts.values()
    )
    audiences = group_by_key(
        (int(campaign), customer) for campaign, _, customer, _ in send_list
    )
    overlap_count = sum(
        len(set(audiences[n]) & set(audiences[n + 1])) for n in range(0, 3_000, 2)
    )
    assert is_within_binomial_tolerance(overlap_count, 1_500 * 5, 5 / customers)


def test_send_list_depends_on_seed_but_not_on_spark_config(spark, draw):
    send_list = draw(900, 3)
    with configured(spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert draw(900, 3) == send_list
    assert draw(900, 3, seed=43) != send_list


def test_send_list_scans_customers_and_campaigns_once_each(spark, small_dir):
    data = Dataset(spark, small_dir)
    assert (
        count_executed_scans(
            selection.build_send_list(data.valid_customers, data.valid_campaigns)
        )
        == 2
    )


def test_send_list_command_applies_cap_and_overwrites_output(
    spark, small_dir, tmp_path
):
    for cap in ("3", "2"):
        assert (
            main(
                [
                    "send-list",
                    "--data",
                    small_dir,
                    "--out",
                    str(tmp_path),
                    "--cap",
                    cap,
                    "--seed",
                    "1",
                ]
            )
            == 0
        )
    lines = [
        line
        for part in tmp_path.glob("send_list/part-*")
        for line in part.read_text().splitlines()
    ]
    assert {json.loads(line)["draw_no"] for line in lines} == {1, 2}


def test_split_matches_cell_weights_within_each_segment(spark, medium_dir):
    segments = {
        customer: segment
        for customer, segment, _ in read_source_rows(medium_dir, "customers")
        if customer is not None
    }
    assignments = collect_sorted_rows(
        queries.weighted_customer_split(spark, medium_dir)
    )
    assert [customer for customer, _ in assignments] == sorted(segments)
    for cells in group_by_key(
        (segments[customer], cell) for customer, cell in assignments
    ).values():
        assert all(
            is_within_binomial_tolerance(cells.count(cell), len(cells), w)
            for cell, w in selection.CELL_WEIGHTS.items()
        )


@pytest.mark.parametrize(
    "query, stratum, rates",
    [
        (
            queries.stratified_customer_sample,
            "customer_segment",
            selection.SEGMENT_SAMPLE_RATES,
        ),
        (steps.feedback_sample, "channel", steps.FEEDBACK_RATES),
    ],
)
def test_strata_are_sampled_at_configured_rates(
    spark, medium_dir, query, stratum, rates
):
    rows = collect_sorted_rows(
        query(spark, medium_dir), "customer_id", stratum, "sample_rate", "sampled"
    )
    for (label, rate), flags in group_by_key(
        ((label, rate), sampled) for _, label, rate, sampled in rows
    ).items():
        assert rate == rates.get(label)
        assert (
            is_within_binomial_tolerance(sum(flags), len(flags), rate)
            if rate
            else set(flags) == {False}
        )


def test_feedback_sample_evaluates_each_contact_once_and_independently(
    spark, medium_dir
):
    rows = collect_sorted_rows(
        steps.feedback_sample(spark, medium_dir),
        "customer_id",
        "campaign_id",
        "sampled",
    )
    contacts = {
        row[:2]
        for row in read_source_rows(medium_dir, "campaign_events")
        if None not in row[:2]
    }
    assert [row[:2] for row in rows] == sorted(contacts)
    assert (
        max(Counter(customer for customer, _, sampled in rows if sampled).values()) <= 5
    )


def test_holdout_and_spot_check_have_expected_sizes(spark, medium_dir):
    arm_counts = Counter(
        collect_sorted_rows(steps.holdout_assignment(spark, medium_dir), "arm")
    )
    assert is_within_binomial_tolerance(
        arm_counts["hold_out",], arm_counts.total(), steps.HOLDOUT_WEIGHTS["hold_out"]
    )
    contacts = {
        row[:2]
        for row in read_source_rows(medium_dir, "campaign_events")
        if None not in row[:2]
    }
    sample = collect_sorted_rows(
        steps.contact_spot_check(spark, medium_dir), "customer_id", "campaign_id"
    )
    assert set(sample) <= contacts
    audience_sizes = Counter(campaign for _, campaign in contacts)
    assert Counter(campaign for _, campaign in sample) == {
        campaign: min(size, 120) for campaign, size in audience_sizes.items()
    }


def test_overlap_groups_are_transitive_and_ten_percent_threshold_is_inclusive(
    spark, dataset
):
    audiences = {
        f"chain{(7 * n) % 20:02d}": range(5 * n, 5 * n + 10) for n in range(20)
    }
    audiences |= {
        "tenth": range(500, 505),
        "of": range(504, 510),
        "eleventh": range(600, 606),
        "off": range(605, 611),
    }
    events = [
        (str(n), campaign, *[None] * 4)
        for campaign, members in audiences.items()
        for n in members
    ]
    data_dir = dataset(campaign_events=events).folder
    groups = queries.campaign_overlap_groups(spark, data_dir).toArrow()
    assert set(groups["group_id"].to_pylist()) == {"chain00", "of", "eleventh", "off"}
    assert_matches_sql(
        groups, build_crosscheck_sql(queries.campaign_overlap_groups), data_dir
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct campaigns passed to each `shared_owners` call."""
    counts = []

    def spy_shared_owners(df, *columns):
        counts.append(df.select("campaign_id").distinct().count())
        assert counts[-1] < 100
        return baskets.shared_owners(df, *columns)

    monkeypatch.setattr(overlap, "shared_owners", spy_shared_owners)
    return counts


def test_scanner_account_in_many_campaigns_avoids_pair_explosion(
    spark, dataset, compared
):
    audiences = {f"scanned{n:05d}": ["scanner"] for n in range(40_000)}
    audiences |= {
        "small": ["scanner", *"abcdefghi"],
        "large": ["scanner", *"ABCDEFGHIJ"],
    }
    events = [
        (customer, campaign, *[None] * 4)
        for campaign, members in audiences.items()
        for customer in members
    ]
    groups_df = queries.campaign_overlap_groups(
        spark, dataset(campaign_events=events).folder
    ).drop("campaign_id")
    assert Counter(collect_sorted_rows(groups_df)) == {
        ("scanned00000", 40_001, 10): 40_001,
        ("large", 1, 11): 1,
    }
    assert sum(compared) == 3


def test_scanner_account_avoids_pair_explosion_when_all_audiences_differ(
    spark, dataset, monkeypatch
):
    def checked_shared_owners(df, *columns):
        assert df.filter("customer_id = 'scanner'").count() <= 1
        return baskets.shared_owners(df, *columns)

    audiences = {
        f"c{n:05d}": ["scanner", *(f"{n}-{i}" for i in range((1, 8, 9)[n % 3]))]
        for n in range(3_000)
    }
    events = [
        (customer, campaign, *[None] * 4)
        for campaign, members in audiences.items()
        for customer in members
    ]
    monkeypatch.setattr(overlap, "shared_owners", checked_shared_owners)
    groups_df = queries.campaign_overlap_groups(
        spark, dataset(campaign_events=events).folder
    )
    expected = [
        (campaign, "c00000" if len(members) < 10 else campaign)
        for campaign, members in audiences.items()
    ]
    assert collect_sorted_rows(groups_df, "campaign_id", "group_id") == expected


@pytest.mark.parametrize(
    "scanner_events, settings", [(0, {}), (2, {}), (8, NO_BROADCAST_CONF)]
)
def test_overlap_groups_are_independent_of_scanner_threshold(
    spark, dataset, monkeypatch, scanner_events, settings
):
    rng, events = random.Random(0), []
    for i in range(80):
        members = rng.sample(range(4), rng.randint(0, 3)) + rng.sample(
            range(4, 700), rng.randint(3, 22)
        )
        events += [(str(member), f"c{i}", *[None] * 4) for member in members]
    data_dir = dataset(campaign_events=events + events[:50]).folder
    monkeypatch.setattr(overlap, "SCANNER_EVENTS", scanner_events)
    with configured(spark, settings):
        groups = queries.campaign_overlap_groups(spark, data_dir).toArrow()
    assert 10 < len(set(groups["group_id"].to_pylist())) < 70
    assert_matches_sql(
        groups, build_crosscheck_sql(queries.campaign_overlap_groups), data_dir
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_adjusted_rates_match_closed_form_ridge_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events = group_by_key(
        (row[:2], row[5]) for row in read_source_rows(data_dir, "campaign_events")
    )
    outcomes = {pair: any(flags) for pair, flags in events.items() if None not in pair}
    feature_index = {
        feature: n
        for n, feature in enumerate(
            sorted({feature for pair in outcomes for feature in enumerate(pair)})
        )
    }
    design = np.zeros((len(outcomes), len(feature_index)))
    for row, pair in zip(design, outcomes, strict=True):
        row[[feature_index[feature] for feature in enumerate(pair)]] = 1
    converted = np.array(list(outcomes.values()), dtype=float)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(feature_index)),
        design.T @ (converted - converted.mean()),
    )

    adjusted = collect_sorted_rows(
        queries.audience_adjusted_conversion(spark, data_dir)
    )
    assert [row[0] for row in adjusted] == sorted(
        {campaign for _, campaign in outcomes}
    )
    for campaign, contacts, rate, adjusted_rate in adjusted:
        campaign_outcomes = converted[design[:, feature_index[1, campaign]] == 1]
        assert (contacts, rate) == (len(campaign_outcomes), campaign_outcomes.mean())
        assert adjusted_rate == pytest.approx(
            converted.mean() + effects[feature_index[1, campaign]], abs=1e-12
        )


@pytest.mark.parametrize("query", [queries.lookalike_scores, queries.audience_overlap])
def test_results_are_unchanged_when_large_baskets_are_split(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(baskets, "MAX_BASKET", 2)
    assert_matches_sql(
        query(spark, awkward_dir).toArrow(), build_crosscheck_sql(query), awkward_dir
    )


def test_unsubscribe_suppresses_permanently_and_bounce_until_next_response(
    spark, dataset
):
    histories = {
        "gone": ["unsubscribed", "clicked", "bounced", "unsubscribed"],
        "bouncing": ["bounced", "opened", "bounced", "sent", "bounced"],
        "back": ["bounced", "opened"],
        "odd label": ["Unsubscribed"],
        None: ["unsubscribed"],
    }
    touches = [
        (customer, stage, day)
        for customer, stages in histories.items()
        for day, stage in enumerate(stages, start=1)
    ]
    data_dir = dataset(
        touch_log=[
            (n, customer, "K1", stage, None, at(f"2026-01-0{day}"))
            for n, (customer, stage, day) in enumerate(touches)
        ]
        * 2,
        customers=[(customer, "New", None) for customer in histories],
        campaigns=[("K1", *[None] * 5, "New", None, None)],
    ).folder
    suppressed_df = queries.suppression_list(spark, data_dir)
    assert collect_sorted_rows(suppressed_df) == [
        ("bouncing", "bounced", at("2026-01-03")),
        ("gone", "unsubscribed", at("2026-01-01")),
    ]
    assert_matches_sql(
        suppressed_df.toArrow(),
        build_crosscheck_sql(queries.suppression_list),
        data_dir,
    )
    send_list_df = queries.build_send_list(spark, data_dir, cap=2, suppress=True)
    assert collect_sorted_rows(send_list_df, "customer_id") == [
        ("back",),
        ("odd label",),
    ]
