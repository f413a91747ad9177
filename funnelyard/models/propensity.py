"""Conversion propensity model: predict the probability that a contact converts."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from funnelyard.functions import alias_columns
from funnelyard.models.base import (
    TARGETING_FEATURES,
    SavedModel,
    quantized_log1p,
    fit_classifier,
    predict_probability,
    with_targeting_features,
)
from funnelyard.operators.joins import skew_join
from funnelyard.plans.measures import contacts, response_counts
from funnelyard.sources.files import write_parquet

_HISTORY_MEASURES = ("contacts", "clicked", "converted")
_FEATURES = [*TARGETING_FEATURES, *(f"past_{name}" for name in _HISTORY_MEASURES)]


def enrich_contacts(
    events: DataFrame, campaigns: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per contact with its response flags, inner-joined to campaign and customer attributes."""
    campaign_attributes = campaigns.select(
        "campaign_id", "channel", "target_segment", "conversion_target", "start_date"
    )
    return skew_join(
        contacts(events), campaign_attributes, ["campaign_id"], "inner", like=events
    ).join(customers, "customer_id")


class ConversionModel(SavedModel):
    """Logistic regression on campaign attributes, customer attributes and the customer's response history."""

    keeps_customer_history = True

    @classmethod
    def train(cls, train_df: DataFrame, model_dir: str) -> Self:
        """Train on the output of `enrich_contacts`, using leave-one-out history features to avoid target leakage."""
        counts = {
            f"past_{name}": count
            for name, count in response_counts().items()
            if name in _HISTORY_MEASURES
        }
        history = write_parquet(
            train_df.groupBy("customer_id").agg(*alias_columns(counts)),
            f"{model_dir}/customers",
        )
        row_counts = {"contacts": lit(1)} | {
            stage: col(stage).cast("int") for stage in ("clicked", "converted")
        }
        leave_one_out_counts = {
            f"past_{name}": col(f"past_{name}") - row_counts[name]
            for name in _HISTORY_MEASURES
        }
        features_df = _with_features(
            train_df.join(history, "customer_id").withColumns(leave_one_out_counts)
        )
        return cls(
            fit_classifier(features_df, _FEATURES, "converted", model_dir), history
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability` to the output of `enrich_contacts`. The response flags are not used."""
        features_df = _with_features(
            df.join(self.customer_history, "customer_id", "left")
        )
        return predict_probability(self.fitted, features_df).select(
            *df.columns, "probability"
        )


def _with_features(df: DataFrame) -> DataFrame:
    history_features = {
        f"past_{name}": quantized_log1p(col(f"past_{name}"), steps=3)
        for name in _HISTORY_MEASURES
    }
    return with_targeting_features(df).withColumns(history_features)
