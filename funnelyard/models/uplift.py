"""Two-model (T-learner) uplift: the difference in predicted purchase probability between treatment and control."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from funnelyard.models.base import (
    TARGETING_FEATURES,
    fit_classifier,
    predict_probability,
    with_targeting_features,
)
from funnelyard.operators.joins import skew_join
from funnelyard.workspace import materialize


def enrich_trial_members(
    members: DataFrame, campaigns: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join campaign attributes and any known customer attributes to the output of `build_trial_members`.

    Only campaigns with both a treatment and a control group are kept.
    """
    members = materialize(members, "members")
    valid_trials = (
        members.groupBy("campaign_id")
        .agg((F.min("treated") < F.max("treated")).alias("both"))
        .filter("both")
    )
    campaign_attributes = campaigns.join(valid_trials, "campaign_id").select(
        "campaign_id", "channel", "target_segment", "conversion_target"
    )
    enriched_df = skew_join(
        members, materialize(campaign_attributes, "trials"), ["campaign_id"], "inner"
    )
    return enriched_df.join(customers, "customer_id", "left")


@dataclass(frozen=True)
class UpliftModel:
    """Two logistic regressions of purchase probability, saved in `<model_dir>/treated` and `<model_dir>/control`."""

    treated: PipelineModel
    control: PipelineModel

    @classmethod
    def train(cls, train_df: DataFrame, model_dir: str) -> Self:
        """Train on the output of `enrich_trial_members`."""
        features_df = with_targeting_features(train_df)
        groups = {
            "treated": features_df.filter("treated"),
            "control": features_df.filter("NOT treated"),
        }
        models = (
            fit_classifier(
                group_df, TARGETING_FEATURES, "bought", f"{model_dir}/{name}"
            )
            for name, group_df in groups.items()
        )
        return cls(*models)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a saved model to score new rows without retraining."""
        return cls(
            *(
                PipelineModel.load(f"{model_dir}/{name}/model")
                for name in ("treated", "control")
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted_uplift` to rows with campaign and customer attributes. Treatment and outcome are not used."""
        features_df = with_targeting_features(df)
        treated_probability = col("probability").alias("if_sent")
        features_df = predict_probability(self.treated, features_df).select(
            *features_df.columns, treated_probability
        )
        uplift = (col("if_sent") - col("probability")).alias("predicted_uplift")
        return predict_probability(self.control, features_df).select(
            *df.columns, uplift
        )
