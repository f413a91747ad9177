from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from funnelyard.crosscheck import build_crosscheck_sql
from funnelyard.models.queries import order_value_model, refund_risk_model
from funnelyard.operators import joins
from funnelyard.plans.attribution import queries
from funnelyard.sources.dataset import Dataset
from funnelyard.workspace import configured
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    at,
    get_physical_plan,
    collect_sorted_rows,
    read_source_rows,
)

START, WON, LOST = range(3)


def make_campaign(campaign_id, channel):
    return campaign_id, None, channel, *[None] * 6


def touches(*steps):
    return [
        (n, "U1", campaign, stage, at(time), at(time))
        for n, (campaign, stage, time) in enumerate(steps)
    ]


def count_transitions(touch_log, channels):
    """Split each customer's time-ordered touches into journeys and count the state transitions."""
    histories = defaultdict(list)
    for touch_id, customer, campaign, stage, occurred_at, _ in set(touch_log):
        if customer is not None and occurred_at is not None:
            histories[customer].append(
                (occurred_at, touch_id, stage, channels.get(campaign))
            )
    transitions = Counter()
    for history in histories.values():
        journey = []
        for *_, stage, channel in [*sorted(history), (LOST, None)]:
            if stage == "clicked" and channel is not None:
                journey.append(channel)
            elif stage in ("converted", LOST) and journey:
                transitions.update(
                    pairwise([START, *journey, WON if stage == "converted" else LOST])
                )
                journey = []
    return transitions


def compute_conversion_probability(transitions, removed_channel=None):
    outgoing_counts = Counter(source for source, _ in transitions.elements())
    probabilities = Counter({WON: 1})
    for _ in range(2_000):
        updated = Counter({WON: 1})
        for (source, target), count in transitions.items():
            updated[source] += (
                (target != removed_channel)
                * probabilities[target]
                * count
                / outgoing_counts[source]
            )
        probabilities = updated
    return probabilities[START]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_removal_effects_match_reference_markov_chain(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    channels = dict(
        collect_sorted_rows(
            Dataset(spark, data_dir).valid_campaigns, "campaign_id", "channel"
        )
    )
    transitions = count_transitions(read_source_rows(data_dir, "touch_log"), channels)
    incoming_counts = Counter(target for _, target in transitions.elements())
    baseline = compute_conversion_probability(transitions)
    effects = {
        channel: 1 - compute_conversion_probability(transitions, channel) / baseline
        for channel in incoming_counts.keys() - {WON, LOST}
    }
    assert {
        channel: metrics
        for channel, *metrics in collect_sorted_rows(
            queries.markov_channel_attribution(spark, data_dir)
        )
    } == {
        channel: pytest.approx(
            [
                incoming_counts[channel],
                effect,
                incoming_counts[WON] * effect / sum(effects.values()),
            ],
            rel=1e-9,
        )
        for channel, effect in effects.items()
    }


def test_removal_effect_is_null_without_converted_journeys(spark, dataset):
    touch_log = touches(
        ("K1", "converted", "2026-01-01"), ("K1", "clicked", "2026-01-02")
    )
    data = dataset(campaigns=[make_campaign("K1", "SMS")], touch_log=touch_log)
    assert collect_sorted_rows(
        queries.markov_channel_attribution(spark, data.folder)
    ) == [("SMS", 1, None, None)]


def test_markov_attribution_scales_to_thousands_of_channels(spark, dataset):
    steps = [
        (f"K{n}", stage, "2026-01-01")
        for n in range(2_500)
        for stage in ("clicked", "converted")
    ]
    data = dataset(
        campaigns=[make_campaign(f"K{n}", f"channel {n}") for n in range(2_500)],
        touch_log=touches(*steps),
    )
    actual = collect_sorted_rows(
        queries.markov_channel_attribution(spark, data.folder).drop("channel")
    )
    assert actual == [pytest.approx((1, 1 / 2_500, 1))] * 2_500


@pytest.mark.parametrize(
    "query", [queries.last_touch_attribution, order_value_model, refund_risk_model]
)
def test_hot_key_detection_does_not_recompute_upstream_shuffles(
    spark, awkward_dir, monkeypatch, query
):
    physical_plans = []
    monkeypatch.setattr(
        joins,
        "find_hot_keys",
        lambda df, keys: physical_plans.append(get_physical_plan(df.select(*keys))),
    )
    with configured(spark, NO_BROADCAST_CONF):
        query(spark, awkward_dir)
    assert physical_plans and not any("Exchange" in plan for plan in physical_plans)


def test_uplift_compares_all_in_period_purchases_between_treatment_and_control(
    spark, dataset
):
    transactions = [
        ("A", "3-1", 30.0),
        ("A", "3-17", 10.0),
        ("B", "3-18", 99.0),
        ("B", "2-28", 99.0),
        ("C", "3-5", None),
    ]
    data = dataset(
        campaigns=[
            ("K", None, None, "2026-3-1", "2026-3-10", 20.0, *[None] * 3),
            make_campaign("undated", None),
        ],
        campaign_events=[(customer, "K", *[None] * 4) for customer in "AABC"],
        campaign_holdouts=[
            (customer, "K") for customer in ["C", "D", "E", "F", "F", None]
        ],
        campaign_transactions=[
            (None, customer, None, f"2026-{date}", None, None, None, net)
            for customer, date, net in transactions
        ],
    )
    assert collect_sorted_rows(queries.campaign_uplift(spark, data.folder)) == [
        ("K", 2, 4, 1, 1, 0.25, 20, 20, 2)
    ]


def test_uplift_matches_crosscheck_sql_on_sample_data(spark, medium_dir):
    query = queries.campaign_uplift
    assert_matches_sql(
        query(spark, medium_dir).toArrow(), build_crosscheck_sql(query), medium_dir
    )


def test_multi_touch_attribution_credits_purchase_under_all_four_models(spark, dataset):
    touch_log = touches(
        ("too old", "clicked", "2025-12-31 23:59"),
        ("A", "clicked", "2026-03-18"),
        ("B", "clicked", "2026-03-25"),
        ("C", "clicked", "2026-04-01 23:59"),
        ("too late", "clicked", "2026-04-02"),
    )
    purchases = [
        (transaction_id, customer, "A", "2026-4-1", None, None, None, 21.0)
        for transaction_id, customer in [("T1", "U1"), ("T2", "U2")]
    ]
    data = dataset(touch_log=touch_log * 2, campaign_transactions=purchases)
    assert {
        campaign: credits
        for campaign, *credits in collect_sorted_rows(
            queries.multi_touch_attribution(spark, data.folder)
        )
    } == {
        None: [21, 21, 21, 21],
        "A": pytest.approx([21, 0, 7, 3]),
        "B": pytest.approx([0, 0, 7, 6]),
        "C": pytest.approx([0, 21, 7, 12]),
    }
