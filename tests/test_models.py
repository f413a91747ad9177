"""Evaluate the models on held-out data."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import avg, col, desc, lit, pmod, xxhash64

from funnelyard.cli import main
from funnelyard.models import queries, recommendations
from funnelyard.models.base import with_campaign_and_customer_features
from funnelyard.models.budget import reallocate_budget
from funnelyard.models.clusters import BEHAVIOUR_FEATURES, cluster_customers
from funnelyard.models.propensity import enrich_contacts
from funnelyard.models.purchases import OrderValueModel, RefundModel
from funnelyard.models.queries import DEFAULT_CUTOFF
from funnelyard.plans.measures import is_refund
from funnelyard.plans.performance.campaigns import campaign_performance
from funnelyard.sources.dataset import Dataset
from tests.support import collect_sorted_rows, read_source_rows


@pytest.fixture(scope="module")
def large(spark, large_dir):
    return Dataset(spark, large_dir)


@pytest.fixture(scope="module")
def medium(spark, medium_dir):
    return Dataset(spark, medium_dir)


def area_under_roc(scored, label_col):
    positives = scored[label_col].sum()
    rank_sum = scored.probability.rank()[scored[label_col]].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(scored) - positives)
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_conversion_propensity_beats_historical_rate_baseline(spark, medium):
    scored = queries.conversion_propensity(spark, medium.folder).toPandas()
    contacts = enrich_contacts(
        medium.events, medium.valid_campaigns, medium.valid_customers
    )
    baseline_rate = (
        contacts.where(col("start_date") < DEFAULT_CUTOFF).toPandas().converted.mean()
    )
    assert area_under_roc(scored, "converted") >= 0.65
    assert log_loss(scored.converted, scored.probability) < 0.97 * log_loss(
        scored.converted, baseline_rate
    )


def test_order_value_model_beats_median_baseline(spark, medium):
    scored = queries.order_value_model(spark, medium.folder).toPandas()
    history = medium.valid_transactions.where(
        (col("transaction_date") < DEFAULT_CUTOFF) & (col("gross_amount") > 0)
    )
    median = history.toPandas().gross_amount.median()
    errors = [
        (scored.gross_amount - prediction).abs().mean()
        for prediction in (scored.predicted_gross, median)
    ]
    assert errors[0] <= 0.8 * errors[1]


def test_refund_risk_model_meets_auc_threshold(spark, large):
    assert (
        area_under_roc(
            queries.refund_risk_model(spark, large.folder).toPandas(), "refunded"
        )
        >= 0.60
    )


def test_repeat_purchase_model_meets_auc_threshold(spark, medium):
    assert (
        area_under_roc(
            queries.repeat_purchase_model(spark, medium.folder).toPandas(),
            "bought_again",
        )
        >= 0.65
    )


@pytest.mark.parametrize("scale", ["medium", "large"])
def test_revenue_forecast_beats_revenue_per_contact_baseline(spark, request, scale):
    data = request.getfixturevalue(scale)
    scored = queries.campaign_revenue_forecast(spark, data.folder).toPandas()
    performance = campaign_performance(
        data.valid_campaigns, data.events, data.transactions
    )
    history = performance.where(
        (col("start_date") < DEFAULT_CUTOFF) & (col("customers_sent") > 0)
    ).toPandas()
    baseline = (
        scored.customers_sent * history.net_revenue.sum() / history.customers_sent.sum()
    )
    errors = [
        (scored.net_revenue - prediction).abs().sum()
        for prediction in (scored.predicted_revenue, baseline)
    ]
    assert errors[0] <= 0.7 * errors[1]


@pytest.fixture
def with_other_outcomes(spark, dataset, small_dir):
    """Return a factory that writes the small sample twice: unchanged, and with a model's holdout labels altered."""
    sample = Dataset(spark, small_dir)
    holdout_ids = {
        key
        for (key,) in collect_sorted_rows(
            sample.valid_campaigns.where(col("start_date") >= DEFAULT_CUTOFF),
            "campaign_id",
        )
    }
    events = read_source_rows(small_dir, "campaign_events")
    transactions = [
        (*row[:3], str(row[3]), *row[4:])
        for row in collect_sorted_rows(sample.valid_transactions.dropna())
    ]

    def modify_transactions(predicate, transform):
        return {
            "campaign_transactions": [
                transform(row) if predicate(row) else row for row in transactions
            ]
        }

    def is_holdout(transaction):
        return transaction[3] >= str(DEFAULT_CUTOFF)

    flipped_events = {
        "campaign_events": [
            (
                (*row[:2], *(not flag for flag in row[2:]))
                if row[1] in holdout_ids
                else row
            )
            for row in events
        ]
    }
    opposite_status = {"Completed": "Refunded", "Refunded": "Completed"}
    overrides = {
        "conversion_propensity": flipped_events,
        "order_value_model": modify_transactions(
            is_holdout, lambda row: (*row[:4], 3 * row[4], 0.0, "Refunded", -1.0)
        ),
        "refund_risk_model": modify_transactions(
            is_holdout, lambda row: (*row[:6], opposite_status.get(row[6]), -row[7])
        ),
        "repeat_purchase_model": modify_transactions(
            is_holdout, lambda row: (row[0], "someone else", *row[2:])
        ),
        "campaign_revenue_forecast": flipped_events
        | modify_transactions(
            lambda row: row[2] in holdout_ids, lambda row: (*row[:7], 1e4)
        ),
    }
    tables = {
        name: read_source_rows(small_dir, name) for name in ("customers", "campaigns")
    }
    tables |= {"campaign_events": events, "campaign_transactions": transactions}
    return lambda name: (
        dataset(**tables).folder,
        dataset(**tables | overrides[name]).folder,
    )


SUPERVISED_MODELS = [
    "conversion_propensity",
    "order_value_model",
    "refund_risk_model",
    "repeat_purchase_model",
    "campaign_revenue_forecast",
]


@pytest.mark.parametrize("name", SUPERVISED_MODELS)
def test_holdout_labels_do_not_leak_into_predictions(spark, with_other_outcomes, name):
    original, modified = (
        collect_sorted_rows(getattr(queries, name)(spark, folder))
        for folder in with_other_outcomes(name)
    )
    assert [row[-2] for row in modified] != [row[-2] for row in original]
    assert [(*row[:-2], row[-1]) for row in modified] == [
        (*row[:-2], row[-1]) for row in original
    ]


@pytest.mark.parametrize("name", SUPERVISED_MODELS)
def test_edge_case_rows_get_one_finite_prediction_reproducible_from_saved_model(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    scored = collect_sorted_rows(
        getattr(queries, name)(spark, awkward_dir, str(tmp_path))
    )
    assert len({row[:-2] for row in scored}) == len(scored) > 0
    assert all(0 < row[-1] < np.inf for row in scored)
    monkeypatch.delattr(Estimator, "fit")
    assert (
        collect_sorted_rows(
            getattr(queries, name)(spark, awkward_dir, model_dir=str(tmp_path))
        )
        == scored
    )


def test_cli_trains_model_and_scores_new_data(spark, dataset, tmp_path):
    def write_transaction(key, date, gross):
        return dataset(
            campaign_transactions=[
                (key, "U1", None, date, gross, 0.0, "Completed", gross)
            ]
        ).folder

    model_args = ["order_value_model", "--model", f"{tmp_path}/saved"]
    assert (
        main(
            [
                "train",
                *model_args,
                "--data",
                write_transaction("T1", "2024-01-05", 50.0),
                "--before",
                "2024-02-01",
            ]
        )
        == 0
    )
    score_args = [
        "--data",
        write_transaction("T2", "2024-03-01", 9.0),
        "--since",
        "2024-03-01",
        "--out",
        str(tmp_path),
    ]
    assert main(["score", *model_args, *score_args]) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/order_value_model")) == [
        ("T2", 9, 50)
    ]


@pytest.mark.parametrize("past_sales", [0, 1])
def test_models_handle_zero_or_one_training_row(spark, dataset, past_sales):
    dates = ["2026-02-01", *["2026-01-31"] * past_sales]
    data = dataset(
        campaign_transactions=[
            (date, "U1", None, date, 50.0, 0.0, "Completed", 50.0) for date in dates
        ]
    )
    assert collect_sorted_rows(queries.order_value_model(spark, data.folder)) == [
        (dates[0], 50, 50 if past_sales else None)
    ]
    assert collect_sorted_rows(queries.refund_risk_model(spark, data.folder)) == [
        (dates[0], False, 1e-6 if past_sales else None)
    ]
    assert (
        collect_sorted_rows(queries.repeat_purchase_model(spark, data.folder))
        == [("U1", 1, True, 0.5)] * past_sales
    )


@pytest.mark.parametrize("earned, forecast", [(None, None), (-5.0, 0.0), (30.0, 60.0)])
def test_revenue_forecast_handles_zero_or_one_training_campaign(
    spark, dataset, earned, forecast
):
    start_dates = {"later": "2026-02-01"} | ({"past": "2026-01-31"} if earned else {})
    data = dataset(
        campaigns=[
            (key, None, None, start, *[None] * 5) for key, start in start_dates.items()
        ],
        campaign_events=[
            (None, key, *[None] * 4) for key in ("past", "later", "later")
        ],
        campaign_transactions=[(None, None, "past", *[None] * 4, earned)],
    )
    assert collect_sorted_rows(
        queries.campaign_revenue_forecast(spark, data.folder)
    ) == [("later", 2, 0, forecast)]


@pytest.mark.parametrize("kind", [OrderValueModel, RefundModel])
def test_loaded_model_scores_match_trained_model(spark, small_dir, tmp_path, kind):
    data = Dataset(spark, small_dir)
    transactions = data.valid_transactions.where(
        "gross_amount > 0 AND status IS NOT NULL"
    ).withColumn("refunded", is_refund())
    purchases = with_campaign_and_customer_features(
        transactions, data.valid_campaigns, data.valid_customers
    )
    model = kind.train(purchases, str(tmp_path))
    assert collect_sorted_rows(
        kind.load(spark, str(tmp_path)).score(purchases)
    ) == collect_sorted_rows(model.score(purchases))


def test_clusters_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, medium
):
    clustered = queries.customer_clusters(spark, medium.folder).toPandas()
    assert (
        len(clustered)
        == medium.events.select("customer_id").dropna().distinct().count()
    )
    points = np.log1p(clustered[BEHAVIOUR_FEATURES].clip(lower=0).to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [
            points[clustered.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(4)
        ]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clustered.cluster_no).mean() >= 0.99
    assert (
        distances[np.arange(len(points)), clustered.cluster_no].sum()
        <= 0.35 * (points**2).sum()
    )


@pytest.mark.parametrize("different, debtors", [(1, 0), (3, 500), (4, 500)])
def test_few_distinct_feature_vectors_get_one_cluster_each(
    spark, table, tmp_path, different, debtors
):
    rows = [(1, 0, 0, 0, -float(debt)) for debt in range(debtors)] + [
        (n + 1, 0, 0, 0, 0.0) for n in range(different)
    ]
    behaviour = table(
        rows,
        "contacts long, opened long, clicked long, converted long, net_revenue double",
    )
    clustered = cluster_customers(behaviour, str(tmp_path))
    assignments = set(collect_sorted_rows(clustered, "cluster_no", "contacts"))
    assert len(assignments) == len(dict(assignments)) == different
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "customers") == [
        *[(1,)] * (different - 1),
        (debtors + 1,),
    ]


def test_every_customer_is_recommended_unseen_open_campaigns_ranked_by_score(
    spark, medium
):
    received = set(collect_sorted_rows(medium.events, "customer_id", "campaign_id"))
    periods = collect_sorted_rows(
        medium.valid_campaigns.dropna(subset="end_date"),
        "campaign_id",
        "start_date",
        "end_date",
    )
    sent_campaigns = {campaign for _, campaign in received}
    as_of = max(
        start
        for campaign, start, end in periods
        if campaign in sent_campaigns and start and start <= end
    )
    open_campaigns = {campaign for campaign, _, end in periods if end >= as_of}
    scores_by_customer = defaultdict(list)
    for customer, rank, campaign, score in collect_sorted_rows(
        queries.campaign_recommendations(spark, medium.folder)
    ):
        scores_by_customer[customer].append(score)
        assert (
            (customer, campaign) not in received
            and campaign in open_campaigns
            and rank == len(scores_by_customer[customer])
        )
    assert all(
        scores == sorted(scores, reverse=True) for scores in scores_by_customer.values()
    )
    assert {
        customer: len(scores) for customer, scores in scores_by_customer.items()
    } == {
        customer: min(
            3, sum((customer, campaign) not in received for campaign in open_campaigns)
        )
        for (customer,) in collect_sorted_rows(medium.valid_customers, "customer_id")
    }


def test_predicted_uplift_tracks_observed_uplift(spark, large, tmp_path):
    def compute_observed_uplift(df):
        return df.bought[df.treated].mean() - df.bought[~df.treated].mean()

    predictions = queries.uplift_model(spark, large.folder, str(tmp_path))
    scored = predictions.orderBy(
        desc("predicted_uplift"), "campaign_id", "customer_id"
    ).toPandas()
    midpoint = len(scored) // 2
    assert (
        compute_observed_uplift(scored[:midpoint])
        - compute_observed_uplift(scored[midpoint:])
        >= 0.03
    )
    assert scored.predicted_uplift.mean() == pytest.approx(
        compute_observed_uplift(scored), abs=0.02
    )
    assert (
        queries.uplift_model(spark, large.folder, model_dir=str(tmp_path))
        .exceptAll(predictions)
        .isEmpty()
    )


def test_recommended_campaigns_have_higher_holdout_click_rate(large, tmp_path):
    is_holdout = pmod(xxhash64("customer_id", "campaign_id"), lit(4)) == 0
    sources = (
        large.events.where(~is_holdout),
        large.valid_campaigns,
        large.valid_customers,
    )
    rankings = recommendations.fit_peer_rankings(*sources, str(tmp_path))
    recommended = recommendations.recommend_campaigns(
        rankings, *sources, as_of="2000-01-01"
    )
    holdout = large.events.where(is_holdout).join(
        recommended, ["customer_id", "campaign_id"], "left"
    )
    click_rates = dict(
        collect_sorted_rows(
            holdout.groupBy(col("score").isNotNull()).agg(
                avg(col("clicked").cast("int"))
            )
        )
    )
    assert click_rates[True] > 1.25 * click_rates[False]


def test_budget_reallocation_equalises_marginal_returns(table):
    rows = [
        (channel, "New", budget, 100, round(coefficient * budget**0.5, 2))
        for channel, coefficient in (("Email", 110), ("Push", 100))
        for budget in (100.0, 400.0, 900.0)
    ]
    rows += [
        ("Rare", "New", 50.0, 10, 9_000.0),
        ("Unsent", "New", 70.0, 0, 0.0),
        ("Free", "New", None, 5, 1.0),
    ]
    schema = "channel string, target_segment string, budget double, customers_sent long, net_revenue double"
    allocations = reallocate_budget(table(rows, schema)).toPandas().set_index("channel")
    assert allocations.elasticity.to_numpy() == pytest.approx(0.5)
    expected = {"Email": 2800 * 121 / 221, "Push": 2800 * 100 / 221, "Rare": 50}
    assert dict(allocations.proposed_budget) == pytest.approx(expected)


def test_budget_reallocation_preserves_total_and_increases_expected_revenue(
    spark, medium
):
    allocations = queries.budget_reallocation(spark, medium.folder).toPandas()
    assert allocations.proposed_budget.sum() == pytest.approx(allocations.budget.sum())
    assert (allocations.proposed_budget / allocations.budget).between(0.5, 1.5).all()
    assert allocations.expected_revenue.sum() > 1.02 * allocations.net_revenue.sum()
