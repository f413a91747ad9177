"""Train and apply models on a data directory. Models are saved to `out_dir`, or to scratch space by default.

Supervised models train on data before `cutoff` and score data on or after it. Predictions are returned with
the actual outcomes for out-of-time evaluation. If `model_dir` points to an earlier run, the saved model is
loaded and training is skipped.
"""

from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelyard.models import clusters, recommendations
from funnelyard.models.base import SavedModel, with_campaign_and_customer_features
from funnelyard.models.budget import reallocate_budget
from funnelyard.models.forecast import RevenueForecast, build_audience_groups
from funnelyard.models.propensity import ConversionModel, enrich_contacts
from funnelyard.models.purchases import OrderValueModel, RefundModel
from funnelyard.models.repeat import RepeatPurchaseModel, build_buyer_features
from funnelyard.models.uplift import UpliftModel, enrich_trial_members
from funnelyard.plans.attribution.uplift import build_trial_members
from funnelyard.plans.measures import is_refund
from funnelyard.plans.performance.campaigns import campaign_performance, join_revenue
from funnelyard.schemas import COMPLETED, CONTACT_KEY, REFUNDED
from funnelyard.sources.dataset import Dataset
from funnelyard.workspace import materialize, resolve_output_path, create_scratch_folder

DEFAULT_CUTOFF = date(2026, 2, 1)

Model = TypeVar("Model", bound=SavedModel | UpliftModel)


def _split_at_cutoff(
    rows: DataFrame, date_column: str, cutoff: date, model_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Split dated rows into train and test sets. When training, materialize them first as they are read repeatedly."""
    row_date = col(date_column)
    if not model_dir:
        rows = materialize(rows.filter(row_date.isNotNull()), "described")
    return rows.filter(row_date < cutoff), rows.filter(row_date >= cutoff)


def _load_or_train_model(
    spark: SparkSession,
    kind: type[Model],
    out_dir: str | None,
    model_dir: str | None,
    *training: object
) -> Model:
    """Load the model from `model_dir` if given; otherwise train and save a new one."""
    if model_dir:
        return kind.load(spark, model_dir)
    return kind.train(*training, out_dir or create_scratch_folder(spark, "model"))


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the conversion probability of each contact in campaigns starting on or after the cutoff."""
    data = Dataset(spark, data_dir)
    contacts = enrich_contacts(data.events, data.valid_campaigns, data.valid_customers)
    train_df, test_df = _split_at_cutoff(contacts, "start_date", cutoff, model_dir)
    model = _load_or_train_model(spark, ConversionModel, out_dir, model_dir, train_df)
    return model.score(test_df).select(*CONTACT_KEY, "converted", "probability")


def order_value_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the order value of each purchase made on or after the cutoff."""
    data = Dataset(spark, data_dir)
    priced_df = data.valid_transactions.filter(col("gross_amount") > 0)
    enriched_df = with_campaign_and_customer_features(
        priced_df, data.valid_campaigns, data.valid_customers, like=data.transactions
    )
    train_df, test_df = _split_at_cutoff(
        enriched_df, "transaction_date", cutoff, model_dir
    )
    model = _load_or_train_model(spark, OrderValueModel, out_dir, model_dir, train_df)
    return model.score(test_df).select(
        "transaction_id", "gross_amount", "predicted_gross"
    )


def refund_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the refund probability of each purchase made on or after the cutoff."""
    data = Dataset(spark, data_dir)
    settled_df = data.valid_transactions.filter(col("status").isin(COMPLETED, REFUNDED))
    settled_df = settled_df.withColumn("refunded", is_refund())
    enriched_df = with_campaign_and_customer_features(
        settled_df, data.valid_campaigns, data.valid_customers, like=data.transactions
    )
    train_df, test_df = _split_at_cutoff(
        enriched_df, "transaction_date", cutoff, model_dir
    )
    model = _load_or_train_model(spark, RefundModel, out_dir, model_dir, train_df)
    return model.score(test_df).select("transaction_id", "refunded", "probability")


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each existing buyer purchases again within 90 days of the cutoff."""
    data = Dataset(spark, data_dir)
    model = _load_or_train_model(
        spark,
        RepeatPurchaseModel,
        out_dir,
        model_dir,
        data.transactions,
        data.valid_customers,
        cutoff,
    )
    buyers = build_buyer_features(data.transactions, data.valid_customers, cutoff)
    return model.score(buyers).select(
        "customer_id", "purchase_days", "bought_again", "probability"
    )


def campaign_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast the net revenue of each campaign starting on or after the cutoff from its attributes and audience."""
    data = Dataset(spark, data_dir)
    audience_groups = build_audience_groups(
        data.events, data.valid_campaigns, data.valid_customers
    )
    train_df, test_df = _split_at_cutoff(
        audience_groups, "start_date", cutoff, model_dir
    )
    model = _load_or_train_model(
        spark,
        RevenueForecast,
        out_dir,
        model_dir,
        train_df,
        data.transactions,
        data.valid_customers,
    )
    forecast_with_actuals = join_revenue(model.score(test_df), data.transactions)
    return forecast_with_actuals.select(
        "campaign_id", "customers_sent", "net_revenue", "predicted_revenue"
    )


def uplift_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each customer's purchase uplift for campaigns starting on or after the cutoff, using control groups."""
    data = Dataset(spark, data_dir)
    members = build_trial_members(
        data.valid_campaigns, data.events, data.holdouts, data.transactions
    )
    enriched_df = enrich_trial_members(
        members, data.valid_campaigns, data.valid_customers
    )
    train_df, test_df = _split_at_cutoff(enriched_df, "start_date", cutoff, model_dir)
    model = _load_or_train_model(
        spark,
        UpliftModel,
        out_dir,
        model_dir,
        train_df.filter(col("last_day") < cutoff),
    )
    return model.score(test_df).select(
        *CONTACT_KEY, "treated", "bought", "predicted_uplift"
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each contacted customer to one of four clusters based on responses and revenue."""
    data = Dataset(spark, data_dir)
    behaviour = clusters.build_behaviour_features(data.events, data.transactions)
    return clusters.cluster_customers(
        behaviour, resolve_output_path(spark, out_dir, "clusters")
    )


def campaign_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | str | None = None,
) -> DataFrame:
    """Recommend the top three open campaigns for each customer, based on the click rates of similar customers."""
    data = Dataset(spark, data_dir)
    sources = data.events, data.valid_campaigns, data.valid_customers
    rankings = recommendations.fit_peer_rankings(
        *sources, resolve_output_path(spark, out_dir, "peer_rankings")
    )
    return recommendations.recommend_campaigns(rankings, *sources, as_of=as_of)


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate the existing total budget across channels and segments to increase expected revenue."""
    data = Dataset(spark, data_dir)
    return reallocate_budget(
        campaign_performance(data.valid_campaigns, data.events, data.transactions)
    )
